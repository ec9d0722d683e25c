"""Rollups of events that already have a Spark schema, such as a Parquet table or an Avro stream.

There is no JSON to decode, so all work stays in the JVM. Metrics and dimensions are inferred from the
table's schema, so new columns are picked up automatically by the next rollup.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, MapType, NumericType, StructType

from tallyfold.functions.numbers import finite_or_null
from tallyfold.functions.statistics import (
    DEFAULT_AGGREGATIONS,
    DISTINCT_AGGREGATION,
    KNOWN_AGGREGATIONS,
    LOOSE_DISTINCT_ERROR,
    aggregate,
)


class ColumnRoles(NamedTuple):
    metrics: list[str]
    dimensions: list[str]


def _quoted_column(name: str) -> Column:
    """Reference a top-level column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _iter_leaf_columns(
    column: Column, data_type: DataType, name: str
) -> Iterator[tuple[str, Column]]:
    if not isinstance(data_type, StructType):
        yield name.replace(".", "_"), column
        return
    for field in data_type:
        yield from _iter_leaf_columns(
            column[field.name], field.dataType, f"{name}_{field.name}"
        )


def flatten_columns(df: DataFrame) -> DataFrame:
    """Flatten structs into leaf columns, named like JSON event fields. Arrays and maps are left unchanged."""
    leaves = [
        leaf
        for field in df.schema
        for leaf in _iter_leaf_columns(
            _quoted_column(field.name), field.dataType, field.name
        )
    ]
    name_counts = Counter(name.lower() for name, _ in leaves)
    if ambiguous_names := sorted(
        {name for name, _ in leaves if name_counts[name.lower()] > 1}
    ):
        raise ValueError(
            f"flattening gives ambiguous column names: {', '.join(ambiguous_names)}"
        )
    return df.select(*(column.alias(name) for name, column in leaves))


def infer_column_roles(
    schema: StructType, reserved: Collection[str] = ()
) -> ColumnRoles:
    """Classify numeric columns as metrics and the rest as dimensions.

    Decimals are treated as dimensions because they usually hold long IDs.
    """
    roles = ColumnRoles([], [])
    for field in schema:
        if field.name not in reserved:
            is_metric = isinstance(field.dataType, NumericType) and not isinstance(
                field.dataType, DecimalType
            )
            (roles.metrics if is_metric else roles.dimensions).append(field.name)
    return roles


def roll_up_columns(
    df: DataFrame,
    keys: Sequence[str],
    distinct: Sequence[str] = (),
    configured: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Group a flat table by ``keys`` and all its dimensions, with aggregates named like ``min(latency)``.

    Each metric gets the five summary statistics. Columns in ``distinct`` get a low-precision approximate
    distinct count instead, and columns in a ``configured`` (aggregation, column) pair get only that
    aggregation. Any such column missing from the table is treated as all null. Map columns are converted
    to sorted entry arrays for both grouping and output.
    """
    if unknown_aggregations := sorted(
        {name for name, _ in configured} - set(KNOWN_AGGREGATIONS)
    ):
        raise ValueError(f"unknown aggregations: {', '.join(unknown_aggregations)}")
    column_types = {field.name: field.dataType for field in df.schema}
    roles = infer_column_roles(
        df.schema, {*keys, *distinct, *(column for _, column in configured)}
    )

    def normalize_column(name: str) -> Column:
        if name not in column_types:
            return F.lit(None).cast("double")
        if isinstance(column_types[name], MapType):
            return F.sort_array(F.map_entries(_quoted_column(name)))
        return (
            finite_or_null(_quoted_column(name))
            if column_types[name].typeName() in ("float", "double")
            else _quoted_column(name)
        )

    default_specs = [
        (aggregation, metric)
        for metric in roles.metrics
        for aggregation in DEFAULT_AGGREGATIONS
    ]
    aggregates = {
        f"{name}({column})": aggregate(name, normalize_column(column))
        for name, column in (*default_specs, *configured)
    }
    for column in distinct:
        aggregates[f"{DISTINCT_AGGREGATION}({column})"] = F.approx_count_distinct(
            normalize_column(column), LOOSE_DISTINCT_ERROR
        )
    dimension_columns = [
        normalize_column(name).alias(name) for name in roles.dimensions
    ]
    return df.groupBy(*keys, *dimension_columns).agg(
        F.count("*").alias("count(*)"),
        *(agg_expr.alias(name) for name, agg_expr in aggregates.items()),
    )
