"""Streaming rollups of the columnar event feed, with different strategies for handling late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.functions import times
from tallyfold.functions.statistics import (
    merge_summaries,
    statistic_column_names,
    summarize,
)
from tallyfold.operators import lateness
from tallyfold.operators.events import (
    assign_time_buckets,
    with_arrival_day,
    with_batch,
    with_event_time,
    filter_has_project,
)
from tallyfold.operators.projects import Projects
from tallyfold.operators.skew import LookupTable
from tallyfold.sinks.tables import MicroBatchState, StreamTable, read_table
from tallyfold.sinks.upsert import UpsertTable
from tallyfold.sources.projects import read_project_file
from tallyfold.sources.tables import SCHEMAS
from tallyfold.streaming.batches import whole_batches
from tallyfold.streaming.runs import Run
from tallyfold.workspace import IterationCheckpoint, cached

WATERMARK_MINUTES = 5
DAILY_DISTINCT_RSD = 0.04

_LATENCY_NAMING = statistic_column_names("latency")
_LATENCY_SCHEMA = "min_latency bigint, max_latency bigint, avg_latency double, sum_latency bigint, count_latency bigint"
_WATERMARKED_EVENT_SCHEMA = f"{SCHEMAS['app_events']}, batch_start timestamp_ntz, bucket_start timestamp_ntz, watermark_time timestamp_ntz"

BATCH_ROLLUPS = StreamTable(
    "batch_rollups",
    "project_id string, batch_start timestamp_ntz, bucket_start timestamp_ntz, event_type string, events bigint, "
    + _LATENCY_SCHEMA,
)
CONFIGURED_COUNTS = StreamTable(
    "configured_counts",
    "project_id string, arrival_day date, bucket_start timestamp_ntz, config_version int, events bigint",
)
ON_TIME_EVENTS = StreamTable("timely_events", _WATERMARKED_EVENT_SCHEMA)
LATE_EVENTS = StreamTable("late_events", _WATERMARKED_EVENT_SCHEMA)
_WATERMARKS = MicroBatchState(
    "watermarks",
    "batch_start timestamp_ntz, newest timestamp_ntz, watermark_time timestamp_ntz",
)


def start_batch_rollups(
    feed: DataFrame, projects: Projects, run: Run
) -> StreamingQuery:
    """Append per-batch rollups to ``BATCH_ROLLUPS``. No aggregation state is kept, so late events add new rows."""
    group_keys = ["project_id", "batch_start", "bucket_start", "event_type"]

    def append_rollups(batch_df: DataFrame, batch_id: int) -> None:
        batches = whole_batches(batch_df, run.checkpoint, batch_id)
        rollups = batches.rows.groupBy(group_keys).agg(
            F.count("*").alias("events"), *summarize("latency", _LATENCY_NAMING)
        )
        BATCH_ROLLUPS.append(rollups, run.output, batches.part())

    events = with_batch(assign_time_buckets(projects.route(with_event_time(feed))))
    return run.each_micro_batch(events.select(*group_keys, "latency"), append_rollups)


def start_closed_buckets(
    feed: DataFrame, run: Run, delay_minutes: int = WATERMARK_MINUTES
) -> StreamingQuery:
    """Write each project's time bucket once, when the watermark passes its end. Late events are dropped."""
    closed_buckets = (
        lateness.filter_plausible_events(feed)
        .withColumn("instant", times.watermark_instant(F.col("event_time")))
        .withWatermark("instant", f"{delay_minutes} minutes")
        .groupBy("project_id", F.window("instant", f"{times.BUCKET_SECONDS} seconds"))
        .agg(F.count("*").alias("events"), F.count("latency").alias("latency_count"))
        .withColumn("bucket_start", times.from_watermark_instant(F.col("window.start")))
        .drop("window")
    )
    return run.writer(closed_buckets).start(f"{run.output}/closed_buckets", "parquet")


def read_closed_buckets(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = "project_id string, bucket_start timestamp_ntz, events bigint, latency_count bigint"
    return read_table(spark, f"{output_dir}/closed_buckets", schema)


def current_rollups_table(output_dir: str) -> UpsertTable:
    return UpsertTable(
        f"{output_dir}/current_rollups",
        f"project_id string, bucket_start timestamp_ntz, platform string, events bigint, {_LATENCY_SCHEMA}, "
        "last_arrival timestamp_ntz",
        keys=["project_id", "bucket_start", "platform"],
        time_column="bucket_start",
        merges=[
            F.sum("events").alias("events"),
            *merge_summaries(_LATENCY_NAMING, integers=True),
            F.max("last_arrival").alias("last_arrival"),
        ],
    )


def start_current_rollups(
    feed: DataFrame, projects: Projects, run: Run
) -> StreamingQuery:
    """Upsert each micro-batch into ``current_rollups_table``. It holds the state, so late events are never dropped."""
    table = current_rollups_table(run.output)
    aggregates = [
        F.count("*").alias("events"),
        *summarize("latency", _LATENCY_NAMING),
        F.max("arrived_at").alias("last_arrival"),
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df.groupBy(*table.keys).agg(*aggregates), batch_id)

    events = assign_time_buckets(projects.route(with_event_time(feed)))
    return run.each_micro_batch(
        events.select(*table.keys, "latency", "arrived_at"), upsert_batch
    )


def daily_audiences_table(output_dir: str) -> UpsertTable:
    return UpsertTable(
        f"{output_dir}/daily_audiences",
        "project_id string, event_day date, events bigint, users bigint, installations bigint",
        keys=["project_id", "event_day"],
        time_column="event_day",
        merges=[
            F.max_by(column, "last_load").alias(column)
            for column in ("events", "users", "installations")
        ],
        period="year",
    )


def start_daily_audiences(feed: DataFrame, run: Run) -> StreamingQuery:
    """Keep ``daily_audiences_table`` up to date. The state is two fixed-size HLL sketches per project and day."""
    events = filter_has_project(with_event_time(feed)).filter("event_time IS NOT NULL")
    estimates = events.groupBy(
        "project_id", F.col("event_time").cast("date").alias("event_day")
    ).agg(
        F.count("*").alias("events"),
        F.approx_count_distinct("user_id", DAILY_DISTINCT_RSD).alias("users"),
        F.approx_count_distinct("installation_id", DAILY_DISTINCT_RSD).alias(
            "installations"
        ),
    )
    table = daily_audiences_table(run.output)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Spark only commits state if the micro-batch is evaluated, so force it even if the upsert is skipped.
        with cached(updates_df):
            updates_df.count()
            table.upsert(updates_df, batch_id)

    return run.each_micro_batch(estimates, upsert_batch, "update")


def start_late_event_routing(
    feed: DataFrame, run: Run, delay_minutes: int = WATERMARK_MINUTES
) -> StreamingQuery:
    """Route events that arrive after their bucket has closed to ``LATE_EVENTS``, and the rest to ``ON_TIME_EVENTS``.

    Spark's built-in watermark silently drops late rows and only advances between micro-batches. This watermark
    advances with each arrival-time batch, so the classification does not depend on micro-batch size.
    """

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        events = with_batch(lateness.filter_plausible_events(batch_df))
        # The last batch in the state may continue in this micro-batch. Earlier batches collapse into
        # a null batch_start, which sorts first.
        state_df = _WATERMARKS.received(
            batch_df.sparkSession, run.checkpoint, batch_id
        ).selectExpr(
            "if(batch_start = max(batch_start) OVER (), batch_start, NULL)", "newest"
        )
        event_times = events.select("batch_start", "event_time").union(state_df)
        watermarks = lateness.compute_batch_watermarks(event_times, [delay_minutes])
        watermarked_df = LookupTable(
            _WATERMARKS.hand_on(watermarks, run.checkpoint, batch_id), ["batch_start"]
        ).join(events)
        LATE_EVENTS.append(
            watermarked_df.filter(lateness.is_late()), run.output, batch_id
        )
        ON_TIME_EVENTS.append(
            watermarked_df.filter(~lateness.is_late()), run.output, batch_id
        )

    return run.each_micro_batch(feed, route_batch)


def start_configured_counts(
    feed: DataFrame, project_file: str, run: Run
) -> StreamingQuery:
    """Append per-bucket counts to ``CONFIGURED_COUNTS``, reloading the configuration for each micro-batch."""
    config_checkpoint = IterationCheckpoint()

    def count_events(batch_df: DataFrame, batch_id: int) -> None:
        projects = read_project_file(
            batch_df.sparkSession, project_file, config_checkpoint
        )
        config_versions = projects.select("project_id", "config_version")
        grouped = (
            LookupTable(config_versions, ["project_id"])
            .join(batch_df)
            .groupBy(*batch_df.columns, "config_version")
        )
        CONFIGURED_COUNTS.append(
            grouped.agg(F.count("*").alias("events")), run.output, batch_id
        )

    events = with_arrival_day(assign_time_buckets(with_event_time(feed)))
    return run.each_micro_batch(
        events.select("project_id", "arrival_day", "bucket_start"), count_events
    )
