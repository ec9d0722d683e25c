"""Skew-tolerant joins and group aggregates, for data where one key may hold a third of all rows."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_LIMIT_SETTING = "spark.tallyfold.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024

_MIN_ROWS_PER_SALT = 100
# Salted keys are hash-partitioned, so several salts per partition are needed to balance the load.
_SALTS_PER_PARTITION = 8
_MIN_GROUP_SALTS = 256
_ROW_OVERHEAD_BYTES = 64


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are returned unchanged.

    Spark creates one split per core for a small input, but with few row groups most of those splits are empty.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < 2 * cores else df


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_total_bytes() -> Column:
    """Return an aggregate expression that conservatively estimates the rows' in-memory size when broadcast."""
    return F.expr(
        f"coalesce(sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES}), 0)"
    )


def _salt_count_by_key(counts: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression for each key's number of salts, given ``counts`` with the keys and their ``count``.

    Only the top N keys are collected, where N is the number of shuffle partitions: no other key can exceed
    the average partition size. These hot keys get salts in proportion to their row count; all others get one.
    """
    num_partitions = get_shuffle_partitions(counts)
    key_hash = F.xxhash64(*keys)
    top_keys = (
        counts.filter(F.col("count") > _MIN_ROWS_PER_SALT)
        .orderBy(F.desc("count"))
        .limit(num_partitions)
    )
    hot_key_counts = dict(top_keys.select(key_hash, "count").collect())
    if not hot_key_counts:
        return F.lit(1)
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT,
        sum(hot_key_counts.values()) / (num_partitions * _SALTS_PER_PARTITION),
    )
    map_entries_sql = ", ".join(
        f"{key}L, {math.ceil(count / rows_per_salt)}"
        for key, count in hot_key_counts.items()
    )
    return F.when(
        key_hash.isin(list(hot_key_counts)), F.expr(f"map({map_entries_sql})")[key_hash]
    ).otherwise(1)


class LookupTable:
    """The smaller side of a join, broadcast only if it is known to fit within the broadcast limit.

    Its size is measured once, unless the caller passes a guaranteed upper bound as ``max_bytes``. Cache or
    materialize expensive inputs first. Above the limit, a salted sort-merge join is used: hot keys on the
    other side are salted, and only the lookup rows for those keys are replicated for each salt.
    Join keys must have the same types on both sides.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], max_bytes: int | None = None
    ):
        broadcast_limit = int(
            df.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.rows = df
        self.keys = list(keys)
        size_bytes = (
            df.select(estimate_total_bytes()).collect()[0][0]
            if max_bytes is None
            else max_bytes
        )
        self.is_empty = size_bytes == 0
        self.is_small = size_bytes <= broadcast_limit

    def join(
        self,
        left: DataFrame,
        how: str = "inner",
        where: Column | None = None,
        counts: DataFrame | None = None,
    ) -> DataFrame:
        """Equi-join on the keys and the optional ``where`` condition, keeping only the key columns from ``left``.

        ``counts`` holds the keys and their row ``count`` in ``left``. Passing it lets a shuffle join
        skip the extra scan of ``left`` that detects hot keys.
        """
        keys, right = self.keys, self.rows
        if not self.is_small:
            num_salts = _salt_count_by_key(
                left.groupBy(keys).count() if counts is None else counts, keys
            )
            keys = [*keys, "_salt"]
            left = left.withColumn("_salt", F.spark_partition_id() % num_salts)
            right = right.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
        key_aliases = {key: f"_lookup_{key}" for key in keys}
        right = right.withColumnsRenamed(key_aliases).hint(
            "broadcast" if self.is_small else "merge"
        )
        conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
        if where is not None:
            conditions.append(where)
        return left.join(right, reduce(and_, conditions), how).drop(
            "_salt", *key_aliases.values()
        )

    def enrich(self, left: DataFrame, counts: DataFrame | None = None) -> DataFrame:
        """Left join on keys that are often null. Null-key rows bypass any shuffle, at the cost of a second scan."""
        if self.is_small:
            return self.join(left, "left")
        has_key = reduce(and_, map(F.isnotnull, self.keys))
        joined = self.join(left.filter(has_key), "left", counts=counts)
        return joined.unionByName(left.filter(~has_key), allowMissingColumns=True)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_source: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling an entire group to one task.

    Each aggregate is ``name=(function, value)``, where the function can merge its own partial results:
    ``sum``, ``min`` or ``max``. Groups are salted by a hash of the ``salt_source`` column. A window combines
    only the partial aggregates, which are then joined back on the salted key. Keys must not be null.

    Both sides of that join grow with the input, so neither is broadcast, regardless of file size.
    """
    salted_keys = [*keys, "_slice"]
    num_salts = max(_MIN_GROUP_SALTS, get_shuffle_partitions(df))
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(salt_source), F.lit(num_salts)))
    partial_aggs = salted.groupBy(salted_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(group_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs.hint("merge"), salted_keys).drop("_slice")
