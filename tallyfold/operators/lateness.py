"""Simulate a watermark that advances once per batch, to identify late events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions import times
from tallyfold.operators.events import (
    assign_time_buckets,
    with_event_time,
    filter_has_project,
)


def filter_plausible_events(feed: DataFrame) -> DataFrame:
    """Return bucketed events that have a project and are not future-dated.

    A single client clock running ahead would otherwise advance the watermark past every bucket.
    """
    return assign_time_buckets(filter_has_project(with_event_time(feed))).filter(
        "event_time <= arrived_at"
    )


def compute_batch_watermarks(
    events: DataFrame, delays_minutes: Sequence[int]
) -> DataFrame:
    """Return the maximum event time (``newest``) and ``watermark_time`` per ``batch_start`` and ``delay_minutes``.

    The watermark is the maximum event time of all earlier batches minus the delay. Each window partition
    holds one row per calendar minute, regardless of event volume.
    """
    preceding = (
        Window.partitionBy("delay_minutes")
        .orderBy("batch_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.groupBy("batch_start")
        .agg(F.max("event_time").alias("newest"))
        .withColumn("delay_minutes", F.explode(F.lit(list(delays_minutes))))
        .withColumn(
            "watermark_time",
            F.max("newest").over(preceding)
            - F.expr("delay_minutes * INTERVAL 1 MINUTE"),
        )
    )


def is_late() -> Column:
    """Return whether a row's bucket ends at or before its ``watermark_time``; false if the watermark is null."""
    return F.expr(
        f"(bucket_start + INTERVAL {times.BUCKET_SECONDS} SECONDS <= watermark_time) IS TRUE"
    )
