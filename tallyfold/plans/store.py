"""Maintenance jobs and dashboard queries for the rollup store."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions import geohash, times
from tallyfold.functions.statistics import safe_mean, merge_summaries, summarize
from tallyfold.operators.events import assign_time_buckets, unpivot_feed_metrics
from tallyfold.operators.skew import with_group_aggregates
from tallyfold.operators.store import (
    get_batch_period_range,
    build_hourly_series,
    with_content_id,
    deduplicate_rollups,
)
from tallyfold.plans import inputs
from tallyfold.sinks.snapshots import publish_snapshot, read_snapshot
from tallyfold.sinks.tables import rebalance_for_write, write_and_read_back
from tallyfold.sinks.targets import Targets, daily_target, target_name
from tallyfold.sinks.upsert import UpsertTable
from tallyfold.sources.tables import SCHEMAS, load
from tallyfold.workspace import new_temp_path


class RetentionTier(NamedTuple):
    """Time and geohash granularity for rollups in an age range, in days. If ``seconds`` is None, buckets are unchanged."""

    name: str
    min_age: int | None
    max_age: int | None
    seconds: int | None
    geohash_length: int

    def holds(self, bucket: Column, today: int) -> Column:
        """Return the age range as a predicate directly on ``bucket``, so that pushdown can skip other tiers' rows."""
        within_max_age = (
            F.lit(True)
            if self.max_age is None
            else bucket >= times.day_start(today - self.max_age)
        )
        meets_min_age = (
            F.lit(True)
            if self.min_age is None
            else bucket < times.day_start(today - self.min_age + 1)
        )
        return within_max_age & meets_min_age


RETENTION_TIERS = (
    RetentionTier(
        "five_minutes", min_age=None, max_age=1, seconds=None, geohash_length=6
    ),
    RetentionTier("hour", min_age=2, max_age=6, seconds=times.HOUR, geohash_length=4),
    RetentionTier("day", min_age=7, max_age=None, seconds=times.DAY, geohash_length=2),
)
TRAFFIC_METRIC = "Latency"
MAX_DAYS_LATE = 30
HEATMAP_CELLS = 20
HEATMAP_CELL_LENGTH = 5
BASELINE_DAYS = 7
ALERT_MIN_VOLUME = 10
ALERT_FACTOR = 3


def _load_stored_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_rollups")


def _with_project_partition(df: DataFrame) -> DataFrame:
    """Add a URL-encoded partition column. Not every string is a valid directory name, so the files also keep the id."""
    return df.withColumn("project", F.url_encode("project_id"))


def store_drop_replays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the store without the duplicate rows from replayed batches, which inflate every sum.

    The ``rollups`` table is partitioned by project and batch day. Returns the deduplicated rows with their
    ``copies`` count.
    """
    output = output or new_temp_path(spark, "cleaned-store")
    deduplicated_df = _with_project_partition(
        deduplicate_rollups(_load_stored_rollups(spark, data_dir))
    ).withColumn("batch_day", F.col("batch_start").cast("date"))
    return write_and_read_back(
        deduplicated_df, f"{output}/rollups", ["project", "batch_day"]
    ).select(
        "row_id",
        "project_id",
        "batch_start",
        "bucket_start",
        "metric",
        "value_count",
        "copies",
    )


def store_compact(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the partial aggregates from successive batches into one row per group, to avoid merging on read.

    Publishes the result as a new snapshot of ``output`` once it is fully written, and returns that snapshot.
    """
    output = output or new_temp_path(spark, "compacted-store")
    compacted_df = _with_project_partition(
        deduplicate_rollups(_load_stored_rollups(spark, data_dir))
        .groupBy(
            "project_id", "bucket_start", "geohash", "event_type", "platform", "metric"
        )
        .agg(
            *merge_summaries(),
            F.count("*").alias("partial_rows"),
            F.max("batch_start").alias("last_batch"),
        )
    )
    publish_snapshot(compacted_df, output, ["project"])
    return read_snapshot(spark, output, compacted_df.schema).drop("project")


def store_coarsen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample older rollups to hourly or daily periods and larger geohash cells, preserving all totals.

    Writes a table for each of ``RETENTION_TIERS``, and returns one row per project, grain, period, cell and metric.
    """
    output = output or new_temp_path(spark, "aged-store")
    stored_df = _load_stored_rollups(spark, data_dir)
    _, today = get_batch_period_range(stored_df, times.DAY)
    bucket = F.col("bucket_start")
    merge_exprs = merge_summaries()

    def write_tier(tier: RetentionTier) -> DataFrame:
        period = (
            bucket if tier.seconds is None else times.period_start(bucket, tier.seconds)
        )
        grouped = deduplicate_rollups(
            stored_df.filter(tier.holds(bucket, today))
        ).groupBy(
            "project_id",
            F.lit(tier.name).alias("grain"),
            period.alias("period_start"),
            F.substring("geohash", 1, tier.geohash_length).alias("geohash"),
            "metric",
        )
        return write_and_read_back(grouped.agg(*merge_exprs), f"{output}/{tier.name}")

    return reduce(DataFrame.unionByName, map(write_tier, RETENTION_TIERS))


def store_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the stored rollups into a keyed table, and upsert the feed's new events into it exactly once.

    The table tracks which stored rows and event ids it has merged, so a rerun on the same ``output`` adds only
    new data. Returns the table, one row per project, bucket, event type and metric, with an ``outcome`` saying
    whether the feed inserted the row, updated it or left it unchanged.
    """
    group_keys = ["project_id", "bucket_start", "event_type"]
    table = UpsertTable(
        output or new_temp_path(spark, "merged-store"),
        "project_id string, bucket_start timestamp_ntz, event_type string, metric string, min_value double, "
        "max_value double, avg_value double, sum_value double, value_count bigint, is_old boolean, is_new boolean",
        keys=[*group_keys, "metric"],
        time_column="bucket_start",
        merges=[
            *merge_summaries(),
            F.bool_or("is_old").alias("is_old"),
            F.bool_or("is_new").alias("is_new"),
        ],
    )

    def aggregate_stored_rollups(stored_df: DataFrame) -> DataFrame:
        merged_df = (
            deduplicate_rollups(stored_df).groupBy(*table.keys).agg(*merge_summaries())
        )
        return merged_df.selectExpr("*", "true AS is_old", "false AS is_new")

    def aggregate_new_events(events_df: DataFrame) -> DataFrame:
        metric_values_df = unpivot_feed_metrics(
            inputs.once(events_df, *group_keys, "latency", "event_value"), group_keys
        )
        return (
            metric_values_df.groupBy(*table.keys)
            .agg(*summarize("value"))
            .selectExpr("*", "false AS is_old", "true AS is_new")
        )

    table.merge_new(
        with_content_id(_load_stored_rollups(spark, data_dir)),
        "content_id",
        aggregate_stored_rollups,
    )
    feed_df = inputs.projects(spark, data_dir).route(
        assign_time_buckets(inputs.feed(spark, data_dir))
    )
    table.merge_new(feed_df, "event_id", aggregate_new_events)
    outcome_sql = "CASE WHEN NOT is_old THEN 'inserted' WHEN is_new THEN 'updated' ELSE 'unchanged' END AS outcome"
    return table.read(spark).selectExpr("* EXCEPT (is_old, is_new)", outcome_sql)


def store_refile_by_event_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repartition the stored rows by event day, so that a query for one day reads a single target.

    A bucket dated after its batch day, or more than 30 days before it, indicates clock skew and is routed to the
    project's ``suspect`` target. Returns the row counts per source target and final target.
    """
    batch_day = F.col("batch_start").cast("date")
    bucket_day = F.col("bucket_start").cast("date")
    is_valid_day = F.datediff(batch_day, bucket_day).between(0, MAX_DAYS_LATE)
    final_target = F.when(is_valid_day, daily_target(bucket_day)).otherwise(
        target_name(F.col("project_id"), F.lit("suspect"))
    )
    routed_df = _load_stored_rollups(spark, data_dir).withColumns(
        {"source_target": daily_target(batch_day), "target_name": final_target}
    )

    targets = Targets(output or new_temp_path(spark, "refiled-store"))
    targets.replace(rebalance_for_write(routed_df, ["target_name"]))
    return (
        targets.read(spark, f"{SCHEMAS['stored_rollups']}, source_target string")
        .groupBy("source_target", F.col("target_name").alias("final_target"))
        .agg(
            F.count("*").alias("stored_rows"), F.sum("value_count").alias("value_count")
        )
    )


def store_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly latency series per project with a trailing 24-hour mean, for a dashboard.

    Every hour that the store's batches span has a row, so that charts show gaps instead of interpolating over them.
    """
    trailing_24h_window = (
        Window.partitionBy("project_id").orderBy("hour_start").rowsBetween(-23, 0)
    )
    trailing_mean = safe_mean(
        F.sum("sum_value").over(trailing_24h_window),
        F.sum("value_count").over(trailing_24h_window),
    )
    return build_hourly_series(
        _load_stored_rollups(spark, data_dir), TRAFFIC_METRIC
    ).select(
        "project_id",
        "hour_start",
        "value_count",
        "max_value",
        "avg_value",
        trailing_mean.alias("avg_24h"),
    )


def store_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's top 20 geohash cells by traffic, with their centres and mean latency.

    Cells are five-character geohashes. ``project_share`` is relative to all the project's cells, not just the top 20.
    """
    valid_df = _load_stored_rollups(spark, data_dir).filter(
        (F.col("metric") == TRAFFIC_METRIC)
        & (F.col("value_count") > 0)
        & geohash.is_valid_geohash(F.col("geohash"))
    )
    cells_df = (
        deduplicate_rollups(valid_df)
        .groupBy(
            "project_id", F.substring("geohash", 1, HEATMAP_CELL_LENGTH).alias("cell")
        )
        .agg(*merge_summaries())
    )
    rank_window = Window.partitionBy("project_id").orderBy(
        F.desc("value_count"), "cell"
    )
    latitude, longitude = geohash.centre(F.col("cell"), HEATMAP_CELL_LENGTH)
    return (
        with_group_aggregates(
            cells_df, ["project_id"], "cell", project_count=(F.sum, "value_count")
        )
        .withColumn("cell_rank", F.row_number().over(rank_window))
        .filter(F.col("cell_rank") <= HEATMAP_CELLS)
        .select(
            "project_id",
            "cell_rank",
            "cell",
            latitude.alias("latitude"),
            longitude.alias("longitude"),
            "value_count",
            F.col("avg_value").alias("avg_latency"),
            F.expr("value_count / project_count").alias("project_share"),
        )
    )


def store_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose traffic surges or drops relative to the median of the same hour over the previous seven days.

    Comparing the same hour accounts for daily seasonality, and the median is robust to earlier spikes. Returns one
    row per alert.
    """
    same_hour_window = Window.partitionBy("project_id", F.hour("hour_start")).orderBy(
        "hour_start"
    )
    sorted_history = F.sort_array(
        F.collect_list("value_count").over(
            same_hour_window.rowsBetween(-BASELINE_DAYS, -1)
        )
    )
    with_baseline_df = (
        build_hourly_series(_load_stored_rollups(spark, data_dir), TRAFFIC_METRIC)
        .withColumn("history", sorted_history)
        .filter(F.size("history") == BASELINE_DAYS)
        .withColumns(
            {
                "volume": F.col("value_count"),
                "baseline": F.get("history", BASELINE_DAYS // 2),
            }
        )
    )
    is_surge = F.expr(
        f"volume >= {ALERT_MIN_VOLUME} AND volume > {ALERT_FACTOR} * baseline"
    )
    is_drop = F.expr(
        f"baseline >= {ALERT_MIN_VOLUME} AND baseline > {ALERT_FACTOR} * volume"
    )
    alert_type = F.when(is_surge, "surge").otherwise("drop").alias("alert")
    return with_baseline_df.filter(is_surge | is_drop).select(
        "project_id", "hour_start", alert_type, "volume", "baseline"
    )
