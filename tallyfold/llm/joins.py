"""Joins against tables that grow with the corpus. These are never broadcast, so the plan is the same at any scale."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.skew import LookupTable
from tallyfold.workspace import materialize

_FILTER_WORDS = 1 << 20


def build_salted_lookup(lookup_df: DataFrame, *keys: str) -> LookupTable:
    """Wrap ``lookup_df`` for a shuffle join that salts the other side's hot keys."""
    return LookupTable(lookup_df, keys, max_bytes=sys.maxsize)


class KeyFilter:
    """A single-hash Bloom filter over the ``key`` column, used to avoid shuffling most non-matching rows.

    The bitmap has at most 2 ** 20 64-bit words, so it can always be broadcast. Beyond tens of millions of keys it
    saturates and passes every row, which hurts performance but not correctness.
    """

    def __init__(self, keys_df: DataFrame, key: str):
        word_index = F.pmod(F.xxhash64(key), F.lit(_FILTER_WORDS))
        bit_mask = F.expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), 58)))"
        )
        bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        self._bitmap = F.broadcast(materialize(bitmap_df, "key-filter"))
        self._is_marked = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bit_mask) != 0
        )

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter: all true matches plus some false positives."""
        return df.join(self._bitmap, self._is_marked, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(self._bitmap, self._is_marked, "left_anti")


def join_with_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Join full documents with a materialized ``lookup_df`` that matches few of them, shuffling only the candidates.

    ``how`` is ``left``, ``left_semi`` or ``left_anti``. The join key identifies a document, so skew can only come
    from duplicate rows, which adaptive query execution handles.
    """
    key_filter = KeyFilter(lookup_df, key)
    joined_df = key_filter.suspects(df).join(lookup_df, key, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(key_filter.others(df), allowMissingColumns=True)
    )
