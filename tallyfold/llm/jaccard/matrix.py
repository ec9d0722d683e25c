"""Summarize each row of the document-shingle incidence matrix by its size, fingerprint and rarest shingles."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.jaccard.similarity import Similarity
from tallyfold.llm.joins import KeyFilter
from tallyfold.workspace import staged

COUNTER_BITS_SETTING = "spark.tallyfold.shingleCounterBits"

_DEFAULT_COUNTER_BITS = 22
_STRIPES = 256


def _count_shingle_frequencies(docs: DataFrame, similarity: Similarity) -> np.ndarray:
    """Count shingle frequencies across all documents in a fixed-size hash table (at most 16 MB by default).

    Hash collisions overestimate frequencies. This can slow the search but never drops a match, since any shingle
    ordering is correct as long as all documents use the same one.
    """
    counter_bits = int(
        docs.sparkSession.conf.get(COUNTER_BITS_SETTING, str(_DEFAULT_COUNTER_BITS))
    )
    schema = "stripe long, type string, counts binary"

    def serialize_stripe(stripe: int, counts: np.ndarray) -> pa.RecordBatch:
        downcast = counts.astype(np.min_scalar_type(counts.max()))
        return pa.record_batch(
            {
                "stripe": [stripe],
                "type": [downcast.dtype.str],
                "counts": [downcast.tobytes()],
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << counter_bits, np.uint32)
        for batch in batches:
            for shingles in similarity.shingle_sets(batch["text"]):
                counters[shingles % len(counters)] += 1
        yield from (
            serialize_stripe(*stripe)
            for stripe in enumerate(counters.reshape(_STRIPES, -1))
            if stripe[1].any()
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["stripe"]] = totals.get(row["stripe"], 0) + np.frombuffer(
                row["counts"], row["type"]
            ).astype(int)
        yield from (
            serialize_stripe(stripe, np.minimum(counts, 2**32 - 1))
            for stripe, counts in totals.items()
        )

    frequencies = np.zeros((_STRIPES, (1 << counter_bits) // _STRIPES), np.uint32)
    for row in (
        docs.select("text")
        .mapInArrow(count_partition, schema)
        .repartition("stripe")
        .mapInArrow(merge_counts, schema)
        .collect()
    ):
        frequencies[row.stripe] = np.frombuffer(row.counts, row.type)
    return frequencies.ravel().astype(np.min_scalar_type(frequencies.max()))


def compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's ``doc_id``, shingle set ``size`` and ``fingerprint``, and rarest shingles (``prefix``)."""
    broadcast_frequencies = docs.sparkSession.sparkContext.broadcast(
        _count_shingle_frequencies(docs, similarity)
    )

    def build_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = broadcast_frequencies.value
        for batch in batches:
            sizes, fingerprints, prefixes = [], [], []
            for shingles in similarity.shingle_sets(batch["text"]):
                frequency_order = np.argsort(
                    frequencies[shingles % len(frequencies)], kind="stable"
                )
                sizes.append(len(shingles))
                fingerprints.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                prefixes.append(
                    shingles[
                        frequency_order[: similarity.prefix_length(len(shingles))]
                    ].view(np.int64)
                )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": pa.array(sizes, pa.int32()),
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                }
            )

    return docs.mapInArrow(
        build_signatures,
        "doc_id long, size int, fingerprint binary, prefix array<long>",
    )


@contextmanager
def distinct_rows(signed: DataFrame) -> Iterator[DataFrame]:
    """Yield one row per distinct non-empty shingle set, with its smallest ``doc_id`` and occurrence ``count``.

    Duplicates are identified by fingerprint first, so that only their prefixes need to be shuffled.
    """
    valid_df = signed.filter("size > 0 AND doc_id IS NOT NULL")
    duplicate_filter = KeyFilter(
        valid_df.groupBy("fingerprint").count().filter("count > 1"), "fingerprint"
    )
    grouped = duplicate_filter.suspects(valid_df).groupBy("fingerprint", "size")
    deduped_df = grouped.agg(
        F.min("doc_id").alias("doc_id"),
        F.first("prefix").alias("prefix"),
        F.count("*").alias("count"),
    )
    with staged(deduped_df) as staged_df:
        yield staged_df.unionByName(
            duplicate_filter.others(valid_df).withColumn("count", F.lit(1))
        )
