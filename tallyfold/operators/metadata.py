"""Operators for the columnar feed's free-form key-value metadata. For duplicate keys, the last entry wins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.numbers import parse_number
from tallyfold.functions.statistics import summarize
from tallyfold.operators.skew import LookupTable
from tallyfold.workspace import materialize


def explode_metadata(events: DataFrame) -> DataFrame:
    """Return one row per event and non-null ``meta_key``, with its ``meta_value`` and parsed ``number_value``."""
    with_reversed_keys = events.withColumn("_backwards", F.reverse("metadata.meta_key"))
    entries = with_reversed_keys.select(
        "*", F.posexplode("metadata").alias("_index", "_entry")
    )
    deduplicated = entries.filter(
        "array_position(_backwards, _entry.meta_key) = size(_backwards) - _index"
    )
    event_columns = [column for column in events.columns if column != "metadata"]
    return deduplicated.select(*event_columns, "_entry.*").withColumn(
        "number_value", parse_number(F.col("meta_value"))
    )


def metadata_value(key: Column) -> Column:
    """Return the value of ``key`` in an event's ``metadata``, or null if the key is missing."""
    position = F.array_position(F.reverse("metadata.meta_key"), key).cast("int")
    return F.get(F.reverse("metadata.meta_value"), position - 1)


def summarize_numeric_metadata(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the five summary statistics per project, ``keys`` and ``meta_key``, for all-numeric metadata keys.

    A single pass computes the statistics and detects non-numeric keys: a key's non-numeric values are
    aggregated into one group, which is then used to exclude that key for its project.
    """
    is_number = F.isnotnull("number_value")
    group_columns = [F.when(is_number, F.col(key)).alias(key) for key in keys]
    summaries = (
        explode_metadata(events)
        .filter("meta_value IS NOT NULL")
        .groupBy("project_id", *group_columns, "meta_key", is_number.alias("is_number"))
        .agg(*summarize("number_value"))
    )
    summaries = materialize(summaries, "metadata-summaries")
    non_numeric_keys = LookupTable(
        summaries.filter("NOT is_number").select("project_id", "meta_key"),
        ["project_id", "meta_key"],
    )
    return non_numeric_keys.join(summaries, "left_anti").drop("is_number")
