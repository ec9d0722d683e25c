"""Replay a recorded table through a streaming job in arrival order."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyfold.files import Files
from tallyfold.functions import times
from tallyfold.sinks.tables import rebalance_for_write
from tallyfold.sources.records import shard_streams
from tallyfold.workspace import new_scratch

JobStarter = Callable[[DataFrame], StreamingQuery]


def compute_arrival_cutoffs(table: DataFrame, num_chunks: int) -> list[int]:
    """Return batch start times, in epoch seconds, that split a table into chunks of roughly equal size."""
    if num_chunks < 2:
        return []
    quantiles = [i / num_chunks for i in range(1, num_chunks)]
    batch_number = times.period_number(F.col("arrived_at"), times.BATCH_SECONDS)
    cutoff_batches = (
        table.agg(F.percentile_approx(batch_number, quantiles, 100)).collect()[0][0]
        or []
    )
    return sorted({number * times.BATCH_SECONDS for number in cutoff_batches})


def compute_last_day_cutoff(table: DataFrame) -> int:
    """Return the batch start time, in epoch seconds, midway through the last arrival day with multiple batches.

    That day has rows on both sides of the cutoff. If no day has multiple batches, return the last batch's start.
    """
    arrived_at = F.col("arrived_at")
    batch_number = times.period_number(arrived_at, times.BATCH_SECONDS)
    days = table.groupBy(arrived_at.cast("date")).agg(
        F.min(batch_number).alias("first"), F.max(batch_number).alias("last")
    )
    middle_batch = days.selectExpr(
        "max_by(last - (last - first) div 2, (first < last, last))"
    ).collect()[0][0]
    return (middle_batch or 0) * times.BATCH_SECONDS


def split_by_arrival(table: DataFrame, cutoffs: Sequence[int]) -> list[DataFrame]:
    """Split a table at ascending arrival ``cutoffs`` in epoch seconds. The filters are pushed down to the scan."""
    arrived_at = F.col("arrived_at")
    bounds = [
        None,
        *(times.from_epoch_seconds(F.lit(cutoff)) for cutoff in cutoffs),
        None,
    ]
    chunks = []
    for lower, upper in pairwise(bounds):
        chunk = table if lower is None else table.filter(arrived_at >= lower)
        chunks.append(chunk if upper is None else chunk.filter(arrived_at < upper))
    return chunks


class FileStreamSource:
    """A directory that a job reads as a file stream and that table rows can be appended to."""

    def __init__(self, table: DataFrame, path: str):
        self.path = path
        self.stream = table.sparkSession.readStream.schema(table.schema).parquet(path)

    def deliver(self, df: DataFrame) -> None:
        df.write.parquet(self.path, mode="append")


@contextmanager
def inbox_for(table: DataFrame) -> Iterator[FileStreamSource]:
    """Yield an empty ``FileStreamSource`` in the shared directory and delete it on exit."""
    with new_scratch(table.sparkSession) as scratch:
        yield FileStreamSource(table, scratch.path)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield ``query`` and stop it on exit, even if the block raises."""
    try:
        yield query
    finally:
        query.stop()


def replay(table: DataFrame, start_job: JobStarter, num_chunks: int) -> None:
    """Split a table into chunks of whole batches and run a streaming job on each chunk in turn.

    ``start_job`` receives the stream and must start a query that terminates when idle. The job is therefore
    stopped while a chunk is written, never reads a partial chunk, and resumes from its checkpoint each time.
    """
    with inbox_for(table) as source:
        for chunk in split_by_arrival(
            table, compute_arrival_cutoffs(table, num_chunks)
        ):
            source.deliver(chunk)
            start_job(source.stream).awaitTermination()


def replay_shards(records: DataFrame, start_job: JobStarter, num_chunks: int) -> None:
    """Like ``replay``, but with one directory per shard. The job discovers the shards each time it starts."""
    spark = records.sparkSession
    sharded_df = records.withColumn("shard", F.md5("shard_id"))
    with inbox_for(records) as source:
        # Each shard directory must exist before its first record arrives.
        for (shard,) in sharded_df.select("shard").distinct().toLocalIterator():
            Files(spark).make_folder(f"{source.path}/shard={shard}")
        for chunk in split_by_arrival(
            sharded_df, compute_arrival_cutoffs(records, num_chunks)
        ):
            rebalance_for_write(chunk, ["shard"]).write.parquet(
                source.path, mode="append", partitionBy="shard"
            )
            start_job(shard_streams(spark, source.path)).awaitTermination()
