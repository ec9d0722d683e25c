"""Schema inference for flattened events. Schemas are inferred for all projects at once and stored as rows.

A *scope* is the list of grouping columns whose events share a schema: project, or project and arrival day.
An event's *layout* is its field names and types. There are far fewer distinct layouts than events,
so events are aggregated by layout first and only the layouts are exploded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions import fields, times
from tallyfold.functions.numbers import double_text, finite_or_null
from tallyfold.operators.projects import Projects
from tallyfold.operators.skew import LookupTable

PER_PROJECT = ("project_id",)
PER_PROJECT_DAY = ("project_id", "arrival_day")


def layout_struct() -> Column:
    return F.struct("fields.names", "fields.types")


def layout_digest(fields_column: str) -> Column:
    """Return a 32-byte hash of the layout of a flattened fields column, for use as a compact join or grouping key.

    The result is non-nullable; otherwise a join would evaluate the hash a second time for its null check.
    """
    return F.expr(
        f"coalesce(unhex(sha2({fields_column}.types || ' ' || {fields_column}.names, 256)), X'')"
    )


def count_layouts(events: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return one row per scope and ``layout``, with its ``events`` count and ``first_arrival``."""
    return events.groupBy(*scope, layout_struct().alias("layout")).agg(
        F.count("*").alias("events"), F.min("arrived_at").alias("first_arrival")
    )


def explode_layout_fields(layouts: DataFrame) -> DataFrame:
    """Explode each layout into one row per field, with a zero-based ``position``, ``field_name`` and ``value_type``."""
    with_types = layouts.withColumn("_types", fields.split_on_dots("layout.types"))
    exploded = with_types.select(
        "*",
        F.posexplode(fields.split_on_dots("layout.names")).alias(
            "position", "field_name"
        ),
    )
    return exploded.withColumn("value_type", F.get("_types", "position")).drop("_types")


def count_field_types(layouts: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return one row per scope, ``field_name`` and observed ``value_type``, with ``events`` and ``first_arrival``."""
    return (
        explode_layout_fields(layouts)
        .groupBy(*scope, "field_name", "value_type")
        .agg(
            F.sum("events").alias("events"),
            F.min("first_arrival").alias("first_arrival"),
        )
    )


def infer_schema(
    observed_types: DataFrame, scope: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Infer a ``field_type`` per scope and ``field_name`` from the observed types, plus any extra ``aggregates``."""
    field_type = fields.narrowest_common_type("value_type").alias("field_type")
    return (
        observed_types.groupBy(*scope, "field_name")
        .agg(field_type, *aggregates)
        .filter("field_type IS NOT NULL")
    )


def _filter_first_batch(counts: DataFrame, batch_seconds: int) -> DataFrame:
    """Filter layout or field type counts to the first batch per project and day, which starts at ``pinned_at``.

    Spark also applies the rank limit before the shuffle, so each task only shuffles its own earliest batch.
    """
    batched = counts.withColumn(
        "pinned_at", times.batch_start(F.col("first_arrival"), batch_seconds)
    )
    batch_rank = F.rank().over(
        Window.partitionBy(*PER_PROJECT_DAY).orderBy("pinned_at")
    )
    return batched.withColumn("rank", batch_rank).filter("rank = 1")


def pin_daily_schema(
    observed_types: DataFrame, batch_seconds: int = times.BATCH_SECONDS
) -> DataFrame:
    """Infer the schema per project and arrival day from the first non-empty batch, which starts at ``pinned_at``."""
    return infer_schema(
        _filter_first_batch(observed_types, batch_seconds),
        [*PER_PROJECT_DAY, "pinned_at"],
    )


def pin_daily_schema_from_layouts(
    layouts: DataFrame, batch_seconds: int = times.BATCH_SECONDS
) -> DataFrame:
    """Like ``pin_daily_schema``, but takes layout counts and explodes only the first batch's layouts."""
    return infer_schema(
        explode_layout_fields(_filter_first_batch(layouts, batch_seconds)),
        [*PER_PROJECT_DAY, "pinned_at"],
    )


def with_field_roles(
    schema: DataFrame, projects: Projects, *settings: str
) -> DataFrame:
    """Add each field's ``field_role`` and the requested project ``settings``.

    Any Geohash field in the input is dropped, because the rollup replaces it with a derived one.
    """
    routed_fields = projects.route(
        schema.filter(f"field_name != '{fields.GEOHASH_FIELD}'"),
        "metric_keys",
        *settings,
    )
    role = fields.role(F.col("field_name"), F.col("field_type"), F.col("metric_keys"))
    return routed_fields.withColumn("field_role", role).drop("metric_keys")


def with_geohash_field(field_roles: DataFrame) -> DataFrame:
    """Add the Geohash dimension to each schema, emitting it with the routing field, which occurs once per schema."""
    return field_roles.selectExpr(
        "* EXCEPT (field_name, field_type, field_role)",
        f"""stack(2,
            field_name, field_type, field_role,
            if(field_role = 'routing', '{fields.GEOHASH_FIELD}', NULL), 'string', 'dimension'
        ) AS (field_name, field_type, field_role)""",
    ).filter("field_name IS NOT NULL")


def extract_schema_fields(
    events: DataFrame, schema: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return one row per event and schema field. ``field_text`` is null if the value is missing or incompatible."""
    with_arrays = events.withColumns(
        {
            "_names": fields.split_on_dots("fields.names"),
            "_types": fields.split_on_dots("fields.types"),
        }
    )
    joined = (
        LookupTable(schema, scope)
        .join(with_arrays)
        .withColumn("_at", F.expr("int(array_position(_names, field_name)) - 1"))
    )
    value_type = F.get("_types", "_at")
    text = F.get("fields.texts", "_at")
    field_type = F.col("field_type")
    needs_widening = (field_type == "double") & (value_type != "double")
    converted = F.when(
        needs_widening, double_text(finite_or_null(text.try_cast("double")))
    ).otherwise(text)
    extracted = joined.withColumn(
        "field_text",
        F.when(fields.is_compatible_type(value_type, field_type), converted),
    )
    return extracted.drop("_names", "_types", "_at", "fields")
