"""Deterministically shuffle rows into shards using a keyed permutation of the row numbers.

The permutation is a Feistel network over the smallest square domain that contains all row numbers, restricted
to them by cycle walking (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). A row's shard and
slot are computed from its row number, the row count and the seed, so the permutation is never materialized.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.columns import let, pack_columns, unpack_columns
from tallyfold.llm.numbering import with_row_numbers
from tallyfold.operators.ranking import rank_values
from tallyfold.operators.skew import LookupTable
from tallyfold.workspace import materialize

_FEISTEL_ROUNDS = 8
_MOST_REPEATS_PER_TASK = 1000


def permute_index(number: Column, count: int, seed: int = 0) -> Column:
    """Map ``number`` through a pseudorandom permutation of 0 to ``count - 1``, keyed by ``seed``."""
    radix = math.isqrt(max(count - 1, 0)) + 1

    def feistel_round(value: Column, round_number: Column) -> Column:
        high = F.call_function("div", value, F.lit(radix))
        low = value % radix
        return (
            low * radix
            + (high + F.pmod(F.xxhash64(F.lit(seed), round_number, low), F.lit(radix)))
            % radix
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, feistel_round
        )

    def cycle_walk_step(value: Column, _: Column) -> Column:
        return F.when(value < count, value).otherwise(encrypt(value))

    # Cycle walking never revisits a value, so it needs at most one step per out-of-range value in the domain.
    walk_steps = F.array_repeat(F.lit(0), radix * radix - count)
    return let(
        encrypt(number.cast("long")),
        lambda encrypted: F.when(encrypted < count, encrypted).otherwise(
            F.aggregate(walk_steps, encrypted, cycle_walk_step)
        ),
    )


def _numbered(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return each packed ``row`` with its global 0-based ``number``, along with the total row count.

    Only the ids are globally sorted; full rows are shuffled once, to join with their id's starting offset. Rows
    with duplicate ids are numbered from that offset in the same task, except for hot keys, which are
    range-partitioned to avoid skew.
    """
    packed_df = pack_columns(docs, name=F.struct("doc_id"))
    id_offsets_df = materialize(
        rank_values(
            packed_df.select("name", F.lit(0).alias("corpus")), ["corpus"], "name"
        ),
        "id-numbers",
    )
    count, max_rows_per_id = id_offsets_df.agg(
        F.sum("copies"), F.max("copies")
    ).collect()[0]
    id_offsets_df, content_hash = id_offsets_df.select(
        "name", "copies", "before"
    ), F.when(F.col("copies") > 1, F.xxhash64(F.to_json("row")))

    def number_with_window(df: DataFrame) -> DataFrame:
        duplicate_index = (
            F.row_number().over(Window.partitionBy("name").orderBy(content_hash)) - 1
        )
        return df.join(id_offsets_df, "name").select(
            "row", (F.col("before") + duplicate_index).alias("number")
        )

    if not count or max_rows_per_id <= _MOST_REPEATS_PER_TASK:
        return number_with_window(packed_df), count or 0
    hot_keys = LookupTable(
        id_offsets_df.filter(F.col("copies") > _MOST_REPEATS_PER_TASK), ["name"]
    )
    hot_rows_df = with_row_numbers(
        hot_keys.join(packed_df).withColumn("content", content_hash),
        "name",
        ["content"],
    )
    return (
        number_with_window(hot_keys.join(packed_df, "left_anti")).union(
            hot_rows_df.selectExpr("row", "before + row_number")
        ),
        count,
    )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a 0-based ``shard`` and a consecutive, 0-based ``slot`` per shard. Shard sizes differ by at most one row.

    Rows are numbered by ``doc_id`` (nulls first) and then by content hash, so the result does not depend on
    input partitioning. Every row gets a unique slot, including duplicate rows, duplicate ids, and rows with
    null, empty or very long text. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, count = _numbered(docs)
    permuted_df = numbered_df.select(
        "row", permute_index(F.col("number"), count, seed).alias("place")
    )
    assigned_df = permuted_df.selectExpr(
        "row", f"int(place % {num_shards}) AS shard", f"place div {num_shards} AS slot"
    )
    return unpack_columns(assigned_df, "shard", "slot")


def partition_by_shard_and_slot(assigned_df: DataFrame) -> DataFrame:
    """Range-partition and sort the rows by shard and slot. A large shard spans multiple partitions."""
    return assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Within a shard, file name order matches slot order."""
    partition_by_shard_and_slot(assigned_df).write.partitionBy("shard").parquet(path)
