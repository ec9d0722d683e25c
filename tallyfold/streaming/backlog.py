"""Process a backlog with a per-shard rate limit."""

from pyspark.sql import DataFrame

from tallyfold.operators.events import EVENT_JSON, extract_record_events
from tallyfold.operators.skew import repartition_if_small
from tallyfold.sinks.tables import StreamTable
from tallyfold.sources.records import SHARD_RECORDS_PER_BATCH
from tallyfold.streaming.runs import Run
from tallyfold.streaming.throttle import Throttle

BACKLOG_EVENTS = StreamTable(
    "events",
    "record_id bigint, event_position int, shard_id string, arrived_at timestamp_ntz, event_json string",
)


def process_backlog(
    backlog: DataFrame, run: Run, max_records_per_shard: int = SHARD_RECORDS_PER_BATCH
) -> None:
    """Decode a backlog into ``BACKLOG_EVENTS`` in rate-limited batches. Reruns process only the remaining records."""

    def process_batch(records: DataFrame, batch_id: int) -> None:
        BACKLOG_EVENTS.append(
            extract_record_events(repartition_if_small(records), EVENT_JSON),
            run.output,
            batch_id,
        )

    run.pair_folders(backlog.sparkSession)
    Throttle(run, max_records_per_shard).work_off(backlog, process_batch)
