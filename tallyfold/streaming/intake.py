"""Streaming ingestion jobs: raw record landing, deduplication and event counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.functions import times
from tallyfold.operators.events import (
    EVENT_TIME,
    PROJECT_ID,
    assign_time_buckets,
    extract_record_events,
    with_arrival_day,
)
from tallyfold.operators.projects import Projects
from tallyfold.operators.skew import repartition_if_small
from tallyfold.sinks.tables import MicroBatchState, StreamTable, rebalance_for_write
from tallyfold.sources.tables import SCHEMAS
from tallyfold.streaming.runs import Run
from tallyfold.workspace import cached

RETRY_WINDOW_SECONDS = 5 * times.MINUTE

RAW_RECORDS = StreamTable(
    "raw_records", f"{SCHEMAS['stream_records']}, arrival_day date", ("arrival_day",)
)
FIRST_DELIVERIES = StreamTable("first_deliveries", SCHEMAS["stream_records"])
BUCKET_COUNTS = StreamTable(
    "bucket_counts",
    "project_id string, bucket_start timestamp_ntz, events bigint, first_arrival timestamp_ntz",
)
RECENT_PAYLOADS = MicroBatchState(
    "recent_payloads", "partition_key string, digest string, last_arrival timestamp_ntz"
)


def start_raw_ingestion(records: DataFrame, run: Run) -> StreamingQuery:
    """Append every record to ``RAW_RECORDS`` with its payload unchanged."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        RAW_RECORDS.append(
            rebalance_for_write(with_arrival_day(batch_df), RAW_RECORDS.partition_by),
            run.output,
            batch_id,
        )

    return run.each_micro_batch(records, write_batch)


def start_bucket_counts(
    records: DataFrame, projects: Projects, run: Run, start_position: str = "latest"
) -> StreamingQuery:
    """Append each micro-batch's event counts per project and time bucket to ``BUCKET_COUNTS``."""

    def count_events(batch_df: DataFrame, batch_id: int) -> None:
        events = assign_time_buckets(
            projects.route(
                extract_record_events(
                    repartition_if_small(batch_df), PROJECT_ID, EVENT_TIME
                )
            )
        )
        counts = events.groupBy("project_id", "bucket_start").agg(
            F.count("*").alias("events"), F.min("arrived_at").alias("first_arrival")
        )
        BUCKET_COUNTS.append(counts, run.output, batch_id)

    run.position(records, start_position)
    return run.each_micro_batch(records, count_events)


def start_retry_filter(
    records: DataFrame, run: Run, retry_seconds: int = RETRY_WINDOW_SECONDS
) -> StreamingQuery:
    """Deduplicate redeliveries and producer retries, and append the remaining records to ``FIRST_DELIVERIES``.

    A record is a retry if the previous record with the same partition key and payload arrived at most
    ``retry_seconds`` earlier, so a retry chain can last indefinitely. Records are grouped into fixed time
    slots of that length. Within a slot, every record after the first is a retry, so map-side aggregation
    removes any number of duplicates; only the first record is compared with the previous slot.
    """
    dedup_keys = ["partition_key", "digest"]
    retry_interval = F.expr(f"INTERVAL {retry_seconds} SECONDS")

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        slot = times.period_number(F.col("arrived_at"), retry_seconds).alias("slot")
        slots_df = batch_df.groupBy(
            "partition_key", F.sha2("payload", 256).alias("digest"), slot
        ).agg(
            F.min(F.struct("arrived_at", "record_id", "shard_id", "payload")).alias(
                "first"
            ),
            F.max("arrived_at").alias("last_arrival"),
        )
        # State rows have a null slot, so they sort before the rows of this micro-batch.
        state_df = RECENT_PAYLOADS.received(
            batch_df.sparkSession, run.checkpoint, batch_id
        )
        prev_arrival = F.lag("last_arrival").over(
            Window.partitionBy(dedup_keys).orderBy("slot")
        )
        with cached(
            slots_df.unionByName(state_df, allowMissingColumns=True).withColumn(
                "previous", prev_arrival
            )
        ) as history_df:
            is_new = F.isnull("previous") | (
                F.col("first.arrived_at") > F.col("previous") + retry_interval
            )
            deduped_df = history_df.filter(F.isnotnull("first") & is_new).select(
                "partition_key", "first.*"
            )
            FIRST_DELIVERIES.append(deduped_df, run.output, batch_id)

            max_arrival = (
                history_df.agg(times.epoch_seconds(F.max("last_arrival"))).collect()[0][
                    0
                ]
                or 0
            )
            recent_df = history_df.filter(
                F.col("last_arrival")
                >= times.from_epoch_seconds(F.lit(max_arrival - retry_seconds))
            )
            next_state_df = recent_df.groupBy(dedup_keys).agg(
                F.max("last_arrival").alias("last_arrival")
            )
            RECENT_PAYLOADS.hand_on(next_state_df, run.checkpoint, batch_id)

    return run.each_micro_batch(records, deduplicate_batch)
