"""Rollup jobs for the columnar feed, which needs no JSON decoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import times
from tallyfold.functions.fields import metadata_field
from tallyfold.functions.numbers import parse_number
from tallyfold.functions.statistics import (
    DISTINCT_AGGREGATION,
    DISTINCT_ERROR,
    LOOSE_DISTINCT_ERROR,
    NUMERIC_AGGREGATIONS,
    statistic_column_names,
    summarize,
)
from tallyfold.operators import lateness
from tallyfold.operators.events import (
    assign_time_buckets,
    normalize_feed,
    unpivot_feed_metrics,
    with_arrival_day,
    with_batch,
    with_bucket,
    filter_has_project,
)
from tallyfold.operators.metadata import metadata_value, summarize_numeric_metadata
from tallyfold.operators.skew import LookupTable
from tallyfold.operators.typed import flatten_columns, roll_up_columns
from tallyfold.plans import inputs
from tallyfold.sinks.targets import Targets, daily_target
from tallyfold.sources.tables import load, table_path
from tallyfold.workspace import materialize, new_temp_path, staged

PERCENTILE_ACCURACY = 2000
WATERMARK_DELAYS_MINUTES = (1, 5, 15, 60, 1440)

# Feed columns excluded from grouping because they are too granular or contain personal data.
FEED_NOISE_COLUMNS = (
    "event_id",
    "arrived_at",
    "event_date",
    "installation_id",
    "geolocation",
    "ip_address",
    "metadata",
)


def agg_default_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five summary statistics for every metric, per project, bucket and event type.

    The metrics are latency, value, and each metadata key whose values are all numeric within the project.
    Returns one row per group and metric with at least one value.
    """
    keys = ["bucket_start", "event_type"]
    group_columns = ["project_id", *keys]
    events = with_bucket(filter_has_project(inputs.feed(spark, data_dir)))
    column_stats = (
        unpivot_feed_metrics(events, group_columns)
        .groupBy(*group_columns, "metric")
        .agg(*summarize("value"))
    )
    metadata_stats = summarize_numeric_metadata(events, keys).withColumn(
        "metric", metadata_field(F.col("meta_key"))
    )
    # Filter last: events without a timestamp have no bucket, but their non-numeric values still disqualify a key.
    return column_stats.unionByName(metadata_stats.drop("meta_key")).filter(
        "bucket_start IS NOT NULL"
    )


def agg_approx_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and targets per bucket, using HyperLogLog sketches of a few dozen bytes.

    Exact distinct counts would shuffle every ID. Returns one row per project and bucket; ``events`` is exact.
    """
    return (
        assign_time_buckets(filter_has_project(inputs.feed(spark, data_dir)))
        .groupBy("project_id", "bucket_start")
        .agg(
            F.count("*").alias("events"),
            F.approx_count_distinct("user_id", LOOSE_DISTINCT_ERROR).alias("users"),
            F.approx_count_distinct("target_id", LOOSE_DISTINCT_ERROR).alias("targets"),
        )
    )


def agg_project_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's configured aggregates over its event metadata.

    Returns one row per project, bucket and valid metric. Distinct counts are in ``distinct_estimate`` and all
    other results are in ``exact_value``. Non-numeric values only contribute to counts and distinct counts.
    """
    events = inputs.projects(spark, data_dir).route(
        assign_time_buckets(inputs.feed(spark, data_dir)), "valid_metrics"
    )
    aggregation = F.col("aggregation_type")
    text = F.col("text")
    number = F.col("number")
    values = (
        events.select(
            "project_id", "bucket_start", "metadata", F.inline("valid_metrics")
        )
        .withColumn("text", metadata_value(F.col("field_name")))
        .withColumn("number", parse_number(text))
    )
    exact_value = F.when(aggregation == "count", F.count(text))
    for statistic in NUMERIC_AGGREGATIONS:
        exact_value = exact_value.when(
            aggregation == statistic, F.call_function(statistic, number)
        )
    # Normalize numbers so that "7", "007" and "7.0" count as one value. Adding zero converts -0.0 to 0.0.
    normalized_value = F.coalesce((number + 0.0).cast("string"), text)
    is_distinct_count = aggregation == DISTINCT_AGGREGATION
    distinct_estimate = F.when(
        is_distinct_count,
        F.approx_count_distinct(
            F.when(is_distinct_count, normalized_value), DISTINCT_ERROR
        ),
    )
    return values.groupBy("project_id", "bucket_start", "field_name", aggregation).agg(
        exact_value.alias("exact_value"), distinct_estimate.alias("distinct_estimate")
    )


def rollup_declared_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide rollup with fixed columns and exact distinct counts, for consumers that need a stable schema.

    Returns latency and value statistics per project, bucket, geohash, event type and platform.
    """
    events = inputs.projects(spark, data_dir).route(
        assign_time_buckets(inputs.feed(spark, data_dir))
    )
    return (
        inputs.load_address_index(spark, data_dir)
        .locate(events)
        .groupBy("project_id", "bucket_start", "geohash", "event_type", "platform")
        .agg(
            *summarize("latency", statistic_column_names("latency")),
            *summarize("event_value", statistic_column_names("value")),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("target_id").alias("targets"),
        )
    )


def rollup_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the feed using its current schema, so that new columns require no code changes.

    Drops ``FEED_NOISE_COLUMNS``, flattens structs, and treats numeric columns as metrics and the rest as
    dimensions. Returns one row per project, bucket, geohash and combination of dimensions, with aggregates
    named like ``max(latency)``.
    """
    feed = spark.read.parquet(table_path(data_dir, "app_events"), mergeSchema=True)
    events = inputs.projects(spark, data_dir).route(
        assign_time_buckets(normalize_feed(feed))
    )
    geolocated = (
        inputs.load_address_index(spark, data_dir)
        .locate(events)
        .select(*feed.columns, "bucket_start", "geohash")
    )
    return roll_up_columns(
        flatten_columns(geolocated.drop(*FEED_NOISE_COLUMNS)),
        keys=["project_id", "bucket_start", "geohash"],
        distinct=["user_id", "target_id"],
    )


def sink_daily_targets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
    partitions: tuple[int, int] = (0, 150),
) -> DataFrame:
    """Append each batch's counts to one target per project and arrival day, in a morning and an afternoon run.

    ``partitions`` holds the output partition counts of the two runs. Returns one row per target, with its
    document count, event count and bucket range.
    """
    output = output or new_temp_path(spark, "daily-targets")
    morning_sink, afternoon_sink = (
        Targets(output, file_format, num_partitions) for num_partitions in partitions
    )
    events = inputs.projects(spark, data_dir).route(
        assign_time_buckets(inputs.feed(spark, data_dir))
    )
    documents = (
        with_batch(with_arrival_day(events))
        .groupBy(
            "project_id",
            "arrival_day",
            "batch_start",
            "bucket_start",
            "event_type",
            "platform",
        )
        .agg(F.count("*").alias("events"))
        .withColumn("target_name", daily_target())
        .drop("arrival_day")
    )
    with staged(documents) as staged_documents:
        morning_sink.append(staged_documents.filter("hour(batch_start) < 12"))
        afternoon_sink.append(staged_documents.filter("hour(batch_start) >= 12"))
    return (
        afternoon_sink.read(spark, documents.drop("target_name").schema)
        .groupBy("target_name")
        .agg(
            F.count("*").alias("documents"),
            F.sum("events").alias("events"),
            F.min("bucket_start").alias("first_bucket"),
            F.max("bucket_start").alias("last_bucket"),
        )
    )


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 of latency, value and arrival delay, to expose tails that averages hide.

    Returns one row per project, arrival day and metric. Each percentile is an observed value, with a
    relative rank error of at most ``1 / PERCENTILE_ACCURACY``.
    """
    keys = ["project_id", "arrival_day"]
    events = with_arrival_day(
        assign_time_buckets(filter_has_project(inputs.feed(spark, data_dir)))
    )
    values = unpivot_feed_metrics(
        events,
        keys,
        Delay=times.delay_seconds(F.col("event_time"), F.col("arrived_at")),
    )
    percentiles = values.groupBy(*keys, "metric").agg(
        F.count("*").alias("value_count"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("p"),
    )
    return percentiles.selectExpr(
        *keys, "metric", "value_count", "p[0] AS p50", "p[1] AS p95", "p[2] AS p99"
    )


def watermark_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that each of several watermark delays would drop, per project.

    A longer delay drops fewer events but increases output latency. Returns one row per project and delay,
    with the number of dropped events and of undercounted buckets.
    """
    events = with_batch(
        lateness.filter_plausible_events(load(spark, data_dir, "app_events"))
    )
    counts = events.groupBy("project_id", "batch_start", "bucket_start").agg(
        F.count("*").alias("count"), F.max("event_time").alias("event_time")
    )
    counts = materialize(counts, "batch-counts")
    return (
        LookupTable(
            lateness.compute_batch_watermarks(counts, WATERMARK_DELAYS_MINUTES),
            ["batch_start"],
        )
        .join(counts)
        .withColumn("lost", lateness.is_late())
        .groupBy("project_id", "delay_minutes")
        .agg(
            F.sum("count").alias("events"),
            F.expr("sum(if(lost, count, 0))").alias("lost_events"),
            F.expr("count(DISTINCT if(lost, bucket_start, NULL))").alias(
                "harmed_buckets"
            ),
        )
        .withColumn("lost_share", F.expr("lost_events / events"))
    )
