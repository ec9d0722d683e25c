"""Union daily targets with evolving schemas into one wide table per project."""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators.columns import DIMENSION_SUFFIX
from tallyfold.sinks.connector import ConnectorStore
from tallyfold.sinks.targets import project_of
from tallyfold.sinks.wide import distinct_names, literal, spark_type

TARGET_COLUMN = "rollup.target"
FIELD_SUMMARY_SCHEMA = """
    field_name string, field_role string, united_type string, targets bigint, documents bigint, sum_value double
"""


class Meaning(NamedTuple):
    """A column's logical identity, independent of any renaming caused by name collisions in a daily target."""

    role: str | None
    field: str
    aggregation: str | None

    @classmethod
    def of(cls, name: str, column: Row) -> "Meaning":
        return cls(
            column.role,
            name if column.field is None else column.field,
            column.aggregation,
        )

    @property
    def name(self) -> str:
        return f"{self.aggregation}({self.field})" if self.aggregation else self.field


@dataclass(frozen=True)
class UnionColumn:
    """A column of the unioned table. ``targets`` is the number of targets that contain it."""

    meaning: Meaning
    name: str
    type: str
    targets: int


def list_targets_by_project(spark: SparkSession, store: ConnectorStore) -> DataFrame:
    """Return one row per ``project_id`` with its ``targets`` mappings. Targets are daily, so the list is bounded."""
    mappings = store.read_mappings(spark).groupBy(
        project_of(F.col("target_name")).alias("project_id")
    )
    return mappings.agg(
        F.collect_list(F.struct("target_name", "properties")).alias("targets")
    )


def resolve_union_columns(targets: list[Row]) -> list[UnionColumn]:
    """Merge the targets' schemas. Conflicting types widen to double for aggregates and string for dimensions."""
    types = defaultdict(list)
    for target in targets:
        for name, column in target.properties.items():
            types[Meaning.of(name, column)].append(column.type)
    agg_names = {meaning.name for meaning in types if meaning.aggregation}
    meanings = {
        m.name + DIMENSION_SUFFIX * (not m.aggregation and m.name in agg_names): m
        for m in types
    }

    def resolve_column(meaning: Meaning, name: str) -> UnionColumn:
        col_types = types[meaning]
        widest_type = "double" if meaning.aggregation else "string"
        return UnionColumn(
            meaning,
            name,
            col_types[0] if len(set(col_types)) == 1 else widest_type,
            len(col_types),
        )

    return [
        resolve_column(meanings[name], alias)
        for name, alias in distinct_names(meanings).items()
    ]


def union_targets(
    spark: SparkSession, store: ConnectorStore, targets: list[Row]
) -> DataFrame:
    """Union one project's ``targets`` into one row per document: the merged columns, then the target name."""
    columns = resolve_union_columns(targets)

    def align_schema(target: Row) -> DataFrame:
        aliases = {
            Meaning.of(*column): f"column_{index}"
            for index, column in enumerate(target.properties.items())
        }
        casts = [
            f"CAST({aliases.get(column.meaning, 'NULL')} AS {spark_type(column.type)})"
            for column in columns
        ]
        return (
            store.read(spark, *target)
            .toDF(*aliases.values())
            .selectExpr(*casts, literal(target.target_name))
        )

    return reduce(DataFrame.union, map(align_schema, targets)).toDF(
        *(column.name for column in columns), TARGET_COLUMN
    )


def summarize_fields(union_df: DataFrame, targets: list[Row]) -> DataFrame:
    """Return a ``FIELD_SUMMARY_SCHEMA`` row per dimension and metric in the output of ``union_targets``."""
    columns = resolve_union_columns(targets)
    aliases = {
        column.meaning: f"column_{index}" for index, column in enumerate(columns)
    }

    def build_summary(column: UnionColumn) -> str:
        role, field, _ = column.meaning
        total_expr = "double(NULL)"
        if role == "metric":
            # An integer sum that overflows 64 bits is stored as null, so fall back to avg * count.
            sum_col, avg_col, count_col = (
                aliases[Meaning(role, field, agg)] for agg in ("sum", "avg", "count")
            )
            total_expr = f"sum(coalesce(double({sum_col}), {avg_col} * {count_col}))"
        literals = ", ".join(map(literal, (field, role, column.type)))
        return f"struct({literals}, {column.targets}L, count({aliases[column.meaning]}), {total_expr})"

    fields = (
        c
        for c in columns
        if (c.meaning.role, c.meaning.aggregation)
        in (("dimension", None), ("metric", "min"))
    )
    array_expr = f"CAST(array({', '.join(map(build_summary, fields))}) AS array<struct<{FIELD_SUMMARY_SCHEMA}>>) AS fields"
    return (
        union_df.toDF(*aliases.values(), "target")
        .selectExpr(array_expr)
        .selectExpr("inline(fields)")
    )
