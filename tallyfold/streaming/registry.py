"""Streaming schema tracking: each project's pinned daily schemas and newly discovered fields."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.functions import fields, times
from tallyfold.operators import schemas
from tallyfold.operators.events import (
    FIELDS,
    PROJECT_ID,
    line_events,
    with_arrival_day,
    with_batch,
)
from tallyfold.operators.projects import Projects
from tallyfold.operators.schemas import PER_PROJECT_DAY
from tallyfold.operators.skew import repartition_if_small
from tallyfold.sinks.tables import StreamTable, get_partition_values
from tallyfold.streaming.runs import Run
from tallyfold.workspace import cached

SCHEMA_REGISTRY = StreamTable(
    "schemas",
    "project_id string, arrival_day date, field_name string, field_type string, pinned_at timestamp_ntz",
    partition_by=("arrival_day",),
)
FIELD_ANNOUNCEMENTS = StreamTable(
    "announcements",
    "project_id string, field_name string, field_type string, first_seen timestamp_ntz, first_line_id bigint",
)


def register_schemas(
    layouts: DataFrame,
    output_dir: str,
    batches: Batches,
    batch_seconds: int = times.BATCH_SECONDS,
) -> DataFrame:
    """Pin a schema for each project and arrival day in ``layouts`` that is not yet registered.

    A schema inferred from an open batch is pinned again when more of that batch arrives.
    Returns the active schemas for those days. Partitions for other days are neither listed nor read.
    """
    spark = layouts.sparkSession
    days = get_partition_values(layouts, "arrival_day")
    registered_df = SCHEMA_REGISTRY.read(spark, output_dir, batches.is_final, only=days)
    new_layouts = layouts.join(registered_df, list(PER_PROJECT_DAY), "left_anti")
    if batches.carried_part is not None:
        # Keep a provisional schema in its original batch so it is overwritten, even if an out-of-order
        # record has an earlier arrival time.
        provisional_df = SCHEMA_REGISTRY.read(
            spark, output_dir, lambda part: part == batches.carried_part, only=days
        )
        joined_df = new_layouts.join(
            provisional_df.select(*PER_PROJECT_DAY, "pinned_at").distinct(),
            list(PER_PROJECT_DAY),
            "left",
        )
        new_layouts = joined_df.withColumn(
            "first_arrival", F.greatest("first_arrival", "pinned_at")
        )
    SCHEMA_REGISTRY.append(
        schemas.pin_daily_schema_from_layouts(new_layouts, batch_seconds),
        output_dir,
        batches.part("pinned_at"),
    )
    return SCHEMA_REGISTRY.read(spark, output_dir, only=days)


def start_field_announcements(
    lines: DataFrame, projects: Projects, run: Run
) -> StreamingQuery:
    """Append each project's first occurrence of a custom field name and type to ``FIELD_ANNOUNCEMENTS``."""
    keys = ["project_id", "field_name", "field_type"]
    origin = F.struct(
        F.col("arrived_at").alias("first_seen"), F.col("line_id").alias("first_line_id")
    )

    def append_new_fields(batch_df: DataFrame, batch_id: int) -> None:
        events = projects.route(
            line_events(repartition_if_small(batch_df), PROJECT_ID, FIELDS)
        )
        layouts = events.groupBy(
            "project_id", schemas.layout_struct().alias("layout")
        ).agg(F.min(origin).alias("origin"))
        fields_df = schemas.explode_layout_fields(layouts).withColumnRenamed(
            "value_type", "field_type"
        )
        first_seen_df = fields_df.groupBy(keys).agg(F.min("origin").alias("origin"))
        custom_df = first_seen_df.filter(
            fields.is_custom_field(F.col("field_name"))
            & fields.has_value(F.col("field_type"))
        )
        existing_df = FIELD_ANNOUNCEMENTS.read(
            batch_df.sparkSession, run.output, lambda part: part < batch_id
        )
        FIELD_ANNOUNCEMENTS.append(
            custom_df.join(existing_df, keys, "left_anti").select(*keys, "origin.*"),
            run.output,
            batch_id,
        )

    return run.each_micro_batch(lines, append_new_fields)
