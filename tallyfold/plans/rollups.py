"""Batch rollups of JSON events, grouped by each project's inferred or configured dimensions."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyfold.files import Files
from tallyfold.functions import fields
from tallyfold.functions.statistics import summarize
from tallyfold.operators import rollup
from tallyfold.operators.columns import TARGETS_COLUMN, USERS_COLUMN, declare_columns
from tallyfold.operators.events import (
    EVENT_TIME,
    FIELDS,
    LATENCY,
    PROJECT_ID,
    assign_time_buckets,
    extract_record_events,
    with_batch,
)
from tallyfold.operators.pruning import prune_dimensions
from tallyfold.operators.reading import pinned_reading, project_reading, with_dimensions
from tallyfold.operators.schemas import PER_PROJECT
from tallyfold.operators.skew import LookupTable
from tallyfold.plans import inputs
from tallyfold.sinks.connector import ConnectorStore
from tallyfold.sinks.tables import write_and_read_back
from tallyfold.sinks.united import (
    FIELD_SUMMARY_SCHEMA,
    summarize_fields,
    list_targets_by_project,
    union_targets,
)
from tallyfold.sinks.wide import gathered, literal, side_by_side, write_wide_tables
from tallyfold.workspace import materialize, new_temp_path, staged

_MATCHED_SUM_SQL = (
    "aggregate(found.sum, double(NULL), (total, each) -> coalesce(total + each, each))"
)
_MATCHED_COUNT_SQL = "aggregate(found.count, 0L, (total, each) -> total + each)"


def rollup_dynamic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up all projects in one run, each by its own dimensions and metrics, and write one partition per project.

    Each project's schema is inferred from all its events, so no data is lost to schema pinning. Returns one row
    per project, bucket, dimension label and project metric, including metrics with no values in that group.
    """
    output = output or new_temp_path(spark, "rollups")
    projects = inputs.projects(spark, data_dir)
    events_df = inputs.load_logged_events(spark, data_dir, *rollup.MEMBERS)
    with project_reading(events_df, projects) as parsed:
        documents_df = rollup.roll_up(
            parsed, inputs.load_address_index(spark, data_dir)
        )
        documents_df = write_and_read_back(
            documents_df, f"{output}/rollups", PER_PROJECT
        )
        field_roles_df = write_and_read_back(
            parsed.schema.select(
                "project_id", "field_name", "field_type", "field_role"
            ),
            f"{output}/schemas",
        )

    metrics_lookup = LookupTable(
        field_roles_df.filter("field_role = 'metric'").selectExpr(
            "project_id", "field_name AS metric"
        ),
        PER_PROJECT,
    )
    # Labels are not escaped, so different dimensions can collide on one. Merge them before the join fans out by metric.
    grouped_by_label = documents_df.groupBy(
        "project_id", "bucket_start", rollup.dimension_label().alias("dims")
    )
    per_metric_df = metrics_lookup.join(
        grouped_by_label.agg(F.flatten(F.collect_list("metrics")).alias("metrics"))
    )
    return per_metric_df.withColumn(
        "found", F.expr("filter(metrics, each -> each.name = metric)")
    ).selectExpr(
        "project_id",
        "bucket_start",
        "dims",
        "metric",
        "array_min(found.min) AS min_value",
        "array_max(found.max) AS max_value",
        f"{_MATCHED_SUM_SQL} / nullif({_MATCHED_COUNT_SQL}, 0) AS avg_value",
        f"{_MATCHED_SUM_SQL} AS sum_value",
        f"{_MATCHED_COUNT_SQL} AS value_count",
    )


def project_rollup_wide(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each project's rollup as a wide table with one column per dimension and aggregate, for SQL tools.

    Reads the tables back and returns their union: one row per project, bucket and combination of dimensions, with
    the columns common to all tables and the full source row as a JSON ``document``.
    """
    output = output or new_temp_path(spark, "wide-rollups")
    projects = inputs.projects(spark, data_dir)
    events_df = extract_record_events(inputs.records(spark, data_dir), *rollup.MEMBERS)
    with project_reading(events_df, projects) as parsed:
        documents_df = rollup.roll_up(
            parsed, inputs.load_address_index(spark, data_dir)
        )
        write_wide_tables(
            documents_df, declare_columns(parsed.schema, projects, PER_PROJECT), output
        )

    def read_project_table(project_id: str) -> DataFrame:
        return spark.read.parquet(f"{output}/{project_id}").selectExpr(
            f"{literal(project_id)} AS project_id",
            f"{fields.TIME_FIELD} AS bucket_start",
            f"{fields.GEOHASH_FIELD} AS geohash",
            f"`{USERS_COLUMN}` AS users",
            f"`{TARGETS_COLUMN}` AS targets",
            "to_json(struct(*)) AS document",
        )

    schema = "project_id string, bucket_start timestamp_ntz, geohash string, users long, targets long, document string"
    return gathered(spark, Files(spark).folders_in(output), read_project_table, schema)


def targets_unite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union each project's daily targets, whose schemas drift from day to day, into one table covering all days.

    Writes flat ``targets`` and their ``mappings``, then uses only those to build a table per project under ``united``.
    Returns one row per project, field and role, with the merged type, the number of targets that have the field,
    the number of documents with a value and, for metrics, the total.
    """
    output = output or new_temp_path(spark, "united-targets")
    store = ConnectorStore(
        "parquet", f"{output}/targets/{{target}}", f"{output}/mappings"
    )
    projects = inputs.projects(spark, data_dir)
    routed_df = projects.route(
        inputs.load_logged_events(spark, data_dir, *rollup.MEMBERS)
    )
    with staged(routed_df) as events_df, pinned_reading(events_df, projects) as parsed:
        documents_df = rollup.roll_up(
            parsed, inputs.load_address_index(spark, data_dir), "batch_start"
        )
        store.create(
            documents_df, declare_columns(parsed.schema, projects, parsed.scope)
        )

    def write_project_union(project: Row) -> None:
        union_targets(spark, store, project.targets).write.parquet(
            f"{output}/united/{project.project_id}"
        )

    def summarize_project(project: Row) -> DataFrame:
        union_df = spark.read.parquet(f"{output}/united/{project.project_id}")
        return summarize_fields(union_df, project.targets).withColumn(
            "project_id", F.lit(project.project_id)
        )

    project_targets_df = list_targets_by_project(spark, store)
    side_by_side(spark, project_targets_df.toLocalIterator(), write_project_union)
    return gathered(
        spark,
        project_targets_df.toLocalIterator(),
        summarize_project,
        f"project_id string, {FIELD_SUMMARY_SCHEMA}",
    )


def rollup_configured_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up latency by each project's configured dimensions only, so unexpected fields cannot inflate cardinality.

    Needs no schema inference, so events are scanned once. Returns one row per project, bucket and dimension label.
    """
    events_df = assign_time_buckets(
        inputs.load_logged_events(
            spark, data_dir, PROJECT_ID, EVENT_TIME, LATENCY, FIELDS
        )
    )
    populated_fields = fields.filter_entries_with_values(
        fields.to_field_entries("fields")
    )
    configured_fields = F.filter(
        populated_fields,
        lambda field: F.array_contains("dimension_names", field["name"]),
    )
    return (
        inputs.projects(spark, data_dir)
        .route(events_df, "dimension_names")
        .withColumn("dims", fields.dimension_label(configured_fields))
        .groupBy("project_id", "bucket_start", "dims")
        .agg(F.count("*").alias("events"), *summarize("latency"))
    )


def rollup_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each project's row reduction from the rollup, and the further gain from merging across batches.

    Returns one row per project. An ``events_per_row`` near 1 means that the dimensions' cardinality is too high
    for the rollup to be worthwhile.
    """
    projects = inputs.projects(spark, data_dir)
    events_df = inputs.load_logged_events(spark, data_dir, *rollup.MEMBERS)
    with project_reading(events_df, projects) as parsed:
        group_counts_df = (
            with_dimensions(
                with_batch(
                    inputs.load_address_index(spark, data_dir).locate(parsed.events)
                )
            )
            .groupBy("project_id", "bucket_start", "geohash", "dimensions")
            .agg(
                F.count("*").alias("events"),
                F.count_distinct("batch_start").alias("batches"),
            )
        )
        reduction_df = group_counts_df.groupBy("project_id").agg(
            F.sum("events").alias("events"),
            F.sum("batches").alias("batch_rows"),
            F.count("*").alias("merged_rows"),
            F.expr("count_if(events = 1)").alias("single_event_rows"),
            F.expr("sum(events) / sum(batches)").alias("events_per_row"),
        )
        return materialize(reduction_df, "reduction")


def dimension_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dimensions that each project must drop for its rollup to have half as many rows as events.

    Returns one row per project and pruning step, with the dropped dimension and the remaining row count.
    """
    projects = inputs.projects(spark, data_dir)
    events_df = inputs.load_logged_events(
        spark, data_dir, PROJECT_ID, EVENT_TIME, FIELDS
    )
    with project_reading(events_df, projects) as parsed:
        dimensions_df = parsed.schema.filter("field_role = 'dimension'").select(
            "project_id", "field_name"
        )
        return prune_dimensions(with_dimensions(parsed.events), dimensions_df)
