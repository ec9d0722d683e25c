"""Compute the five summary statistics of a metric and merge their partial aggregates.

Statistics for a column ``x`` are named ``min_x``, ``max_x``, ``avg_x``, ``sum_x`` and ``count_x``. Tables
with one row per metric use ``value`` for ``x`` and name the count ``value_count``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Aggregations that require numeric input, the defaults for every metric, and all those allowed in a configuration.
NUMERIC_AGGREGATIONS = ("min", "max", "avg", "sum")
DEFAULT_AGGREGATIONS = (*NUMERIC_AGGREGATIONS, "count")
DISTINCT_AGGREGATION = "approx_count_distinct"
KNOWN_AGGREGATIONS = (*DEFAULT_AGGREGATIONS, DISTINCT_AGGREGATION)

# Relative standard errors of approximate distinct counts. The looser one, used for the user and target counts
# on every roll-up row, takes 56 bytes per group instead of 416.
DISTINCT_ERROR = 0.05
LOOSE_DISTINCT_ERROR = 0.15

VALUE_STATISTICS = ("min_value", "max_value", "avg_value", "sum_value", "value_count")


def statistic_column_names(column_name: str) -> tuple[str, ...]:
    return tuple(f"{aggregation}_{column_name}" for aggregation in DEFAULT_AGGREGATIONS)


def aggregate(aggregation: str, value: Column | str) -> Column:
    """Apply a supported aggregation. A 64-bit integer sum is null on overflow, so no producer can fail a job."""
    return F.call_function("try_sum" if aggregation == "sum" else aggregation, value)


def summarize(
    value: Column | str, names: tuple[str, ...] = VALUE_STATISTICS
) -> list[Column]:
    """Build the default aggregate expressions over a group's non-null values."""
    return [
        aggregate(agg, value).alias(name)
        for agg, name in zip(DEFAULT_AGGREGATIONS, names, strict=True)
    ]


def merge_summaries(
    names: tuple[str, ...] = VALUE_STATISTICS, integers: bool = False
) -> list[Column]:
    """Build expressions that merge partial aggregates. The mean is recomputed from sums and counts, not from means.

    If ``integers`` is set, an overflowed partial sum makes the merged sum and mean null.
    """
    min_col, max_col, avg_col, sum_col, count_col = names
    merged_sum = F.try_sum(sum_col)
    if integers:
        merged_sum = F.when(
            F.every(F.isnotnull(sum_col) | (F.col(count_col) == 0)), merged_sum
        )
    return [
        F.min(min_col).alias(min_col),
        F.max(max_col).alias(max_col),
        safe_mean(merged_sum, F.sum(count_col)).alias(avg_col),
        merged_sum.alias(sum_col),
        F.sum(count_col).alias(count_col),
    ]


def safe_mean(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def most_frequent(value: Column, frequency: Column) -> Column:
    """Aggregate to the non-null value with the highest ``frequency``, breaking ties by the smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-frequency, value.alias("value"))))[
        "value"
    ]
