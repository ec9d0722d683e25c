"""Additional streaming jobs. Each one replays a recorded table and reads its result back from its output.

The table is replayed in arrival order, split into ``deliveries`` chunks. The job is stopped after each chunk and
resumes from its checkpoint. To run a job on a live stream, call its ``start_`` function in ``tallyfold.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import times
from tallyfold.plans import inputs
from tallyfold.sources.records import SHARD_RECORDS_PER_BATCH
from tallyfold.sources.tables import load
from tallyfold.streaming import backlog, intake, registry, rollups
from tallyfold.streaming.replay import replay, replay_shards
from tallyfold.streaming.runs import Run
from tallyfold.streaming.throttle import INTAKE_LOG
from tallyfold.workspace import new_temp_path


def _create_run(spark: SparkSession, output: str | None) -> Run:
    """Create a run in an unused location. A replay delivers its whole table, so it cannot resume an earlier run."""
    run = Run.under(output or new_temp_path(spark, "stream"))
    run.check_unused(spark)
    return run


def _load_feed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load only the feed columns that a job reads, so that unused columns are not replayed."""
    return load(spark, data_dir, "app_events").select(
        "arrived_at", "project_id", "event_date", *columns
    )


def schema_registry_daily(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Pin each project's schema from its first batch of the day, in a registry that persists across restarts.

    Pinning keeps the columns of a daily target stable when producers change. Returns the registry: one row
    per project, arrival day and field, with its type and the batch that pinned it.
    """
    run = _create_run(spark, output)
    projects = inputs.projects(spark, data_dir)
    lines_df = load(spark, data_dir, "event_lines")
    replay(
        lines_df,
        lambda stream_df: registry.start_schema_registry(stream_df, projects, run),
        deliveries,
    )
    return registry.SCHEMA_REGISTRY.read(spark, run.output)


def stream_new_fields(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Report each field, and each new type of a field, the first time that a project sends it.

    This detects schema drift before the next day's schema is pinned. Returns one row per project, custom field
    and type, with the time and line of its first occurrence.
    """
    run = _create_run(spark, output)
    projects = inputs.projects(spark, data_dir)
    lines_df = load(spark, data_dir, "event_lines")
    replay(
        lines_df,
        lambda stream_df: registry.start_field_announcements(stream_df, projects, run),
        deliveries,
    )
    return registry.FIELD_ANNOUNCEMENTS.read(spark, run.output)


def stream_union_shards(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Read each shard as a separate stream, and ingest all records unchanged into one raw table.

    The raw table is the source for later reprocessing. Returns its record, shard and byte counts per arrival hour.
    """
    run = _create_run(spark, output)
    replay_shards(
        load(spark, data_dir, "stream_records"),
        lambda stream_df: intake.start_raw_ingestion(stream_df, run),
        deliveries,
    )
    return (
        intake.RAW_RECORDS.read(spark, run.output)
        .groupBy(times.hour_start(F.col("arrived_at")).alias("hour_start"), "shard_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("record_id").alias("distinct_records"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("records").alias("records"),
            F.sum("distinct_records").alias("distinct_records"),
            F.count("*").alias("shards"),
            F.sum("payload_bytes").alias("payload_bytes"),
        )
    )


def stream_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cap: int = SHARD_RECORDS_PER_BATCH,
) -> DataFrame:
    """Process the whole stream as a backlog, rate-limited to ``cap`` rows per shard in each round.

    After a long outage, one huge round would overload a cluster sized for live traffic. Returns the intake log
    aggregated per shard: the records and events consumed, the number of rounds and the largest round's size.
    """
    run = Run.under(output or new_temp_path(spark, "catch-up"))
    backlog.process_backlog(load(spark, data_dir, "stream_records"), run, cap)
    events_df = backlog.BACKLOG_EVENTS.read(spark, run.output).select(
        "shard_id", "event_position"
    )
    return (
        INTAKE_LOG.read(spark, run.output)
        .unionByName(events_df, allowMissingColumns=True)
        .groupBy("shard_id")
        .agg(
            F.sum("records").alias("records"),
            F.count("event_position").alias("events"),
            F.min("first_record_id").alias("first_record_id"),
            F.max("last_record_id").alias("last_record_id"),
            F.count("records").alias("rounds"),
            F.max("records").alias("largest_round"),
        )
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Deduplicate redelivered records and producer retries, which would otherwise be counted twice.

    A retry is the same payload from the same producer within five minutes. Returns one row per retained record.
    """
    run = _create_run(spark, output)
    replay(
        load(spark, data_dir, "stream_records"),
        lambda stream_df: intake.start_retry_filter(stream_df, run),
        deliveries,
    )
    return intake.FIRST_DELIVERIES.read(spark, run.output).selectExpr(
        "record_id",
        "partition_key",
        "arrived_at",
        "bigint(octet_length(payload)) AS payload_bytes",
    )


def stream_microbatch_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Roll up each batch independently, so that late events append new rows for old buckets.

    The job is stateless and drops nothing, but readers must merge partial aggregates. Returns the event count
    and latency statistics per project, batch, bucket and event type.
    """
    run = _create_run(spark, output)
    projects = inputs.projects(spark, data_dir)
    feed_df = _load_feed(spark, data_dir, "event_type", "latency")
    replay(
        feed_df,
        lambda stream_df: rollups.start_batch_rollups(stream_df, projects, run),
        deliveries,
    )
    return rollups.BATCH_ROLLUPS.read(spark, run.output)


def stream_watermark_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Emit each bucket's rollup once, when a five-minute watermark closes it.

    Emitted rows are final, but events that arrive later are dropped. Returns the counts per project and
    closed bucket; open buckets remain in the checkpointed state.
    """
    run = _create_run(spark, output)
    replay(
        _load_feed(spark, data_dir, "latency"),
        lambda stream_df: rollups.start_closed_buckets(stream_df, run),
        deliveries,
    )
    return rollups.read_closed_buckets(spark, run.output)


def stream_upsert_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Upsert one current row per project, bucket and platform, regardless of how late events arrive.

    No events are dropped and readers need not merge, but each micro-batch rewrites the days that it affects.
    Returns the table, with event counts, latency statistics and the latest arrival time.
    """
    run = _create_run(spark, output)
    projects = inputs.projects(spark, data_dir)
    feed_df = _load_feed(spark, data_dir, "platform", "latency")
    replay(
        feed_df,
        lambda stream_df: rollups.start_current_rollups(stream_df, projects, run),
        deliveries,
    )
    return rollups.current_rollups_table(run.output).read(spark)


def stream_late_events(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Route events that arrive after their bucket has closed to a side table, instead of dropping them.

    Returns the deduplicated late events, each with its batch, its bucket and the watermark that it missed.
    """
    run = _create_run(spark, output)
    replay(
        load(spark, data_dir, "app_events"),
        lambda stream_df: rollups.start_late_event_routing(stream_df, run),
        deliveries,
    )
    late_events_df = rollups.LATE_EVENTS.read(spark, run.output)
    return inputs.once(
        late_events_df, "project_id", "batch_start", "bucket_start", "watermark_time"
    )


def stream_daily_users(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Maintain approximate distinct counts of each project's daily users and installations, without storing their ids.

    Returns one row per project and event day, with the exact event count and the two estimates.
    """
    run = _create_run(spark, output)
    feed_df = _load_feed(spark, data_dir, "user_id", "installation_id")
    replay(
        feed_df,
        lambda stream_df: rollups.start_daily_audiences(stream_df, run),
        deliveries,
    )
    return rollups.daily_audiences_table(run.output).read(spark)
