"""Approximate nearest neighbour search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Vectors are encoded as binary codes using a rotation learnt by iterative quantization (Gong and Lazebnik, 2011).
Codes are split into substrings, with one hash table per substring. Two codes within a Hamming radius must be
close in at least one substring, so probing the tables retrieves every such candidate. Candidates are then
reranked by exact distance.

Rows are hash-partitioned by id into shards of bounded size, which also avoids skew from identical vectors.
Each task indexes one shard and processes one block of queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.hashing import concatenated_ranges, distinct
from tallyfold.workspace import materialize

_RESULT_SCHEMA = (
    "query_key struct<id: long, digest: long>, vec_id long, score double, hamming int"
)
_QUERY_KEY_TYPE = pa.struct({"id": pa.int64(), "digest": pa.int64()})
_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "query_key": _QUERY_KEY_TYPE,
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "hamming": pa.int32(),
    }
)
_ROTATION_STEPS = 30
_CODE_BITS = 64
_MAX_SUBSTRING_BITS = 16


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as a 64-bit code holding the signs of its centred, projected and rotated components."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "BinaryCoder":
        """Compute the principal components and rotate them to minimize the quantization error."""
        centre = sample.mean(axis=0)
        centred = (sample - centre) / (np.abs(sample - centre).max() or 1)
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_CODE_BITS:]
        projected = centred @ components
        num_bits = components.shape[1]
        rotation = np.linalg.qr(
            np.random.default_rng(0).standard_normal((num_bits, num_bits))
        ).Q
        for _ in range(_ROTATION_STEPS):
            u, _, vh = np.linalg.svd(
                projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
            )
            rotation = u @ vh
        return cls(centre, components @ rotation)

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        signs = ((vectors - self.centre) @ self.projection > 0).astype(np.uint64)
        return (signs << np.arange(self.bits, dtype=np.uint64)).sum(axis=1)


class MultiIndex:
    """Indexes binary codes with one hash table per substring. Substrings are about log2(row count) bits long."""

    def __init__(self, codes: np.ndarray, num_bits: int):
        self._codes = codes
        num_tables = math.ceil(
            num_bits / min(len(codes).bit_length(), _MAX_SUBSTRING_BITS)
        )
        substring_bits = math.ceil(num_bits / num_tables)
        self._shifts = np.arange(0, num_bits, substring_bits, dtype=np.uint64)
        self._mask = np.uint64((1 << substring_bits) - 1)
        self._flipped_bits = np.bitwise_count(np.arange(1 << substring_bits)).astype(
            np.int8
        )
        keys = self._substrings(codes[:, None]).T
        self._rows = np.argsort(keys, axis=1)
        self._sizes = np.stack(
            [
                np.bincount(table_keys, minlength=1 << substring_bits)
                for table_keys in keys
            ]
        )
        self._starts = np.cumsum(self._sizes, axis=1) - self._sizes

    def _substrings(self, codes: np.ndarray) -> np.ndarray:
        return ((codes >> self._shifts) & self._mask).astype(np.intp)

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return the indices of all rows within Hamming distance ``radius`` of ``code``.

        No match is missed: if every substring exceeded its probe radius, the full code would exceed ``radius``.
        """
        matches = []
        for table_idx, key in enumerate(self._substrings(code)):
            probe_radius = (radius - table_idx) // len(self._shifts)
            buckets = key ^ np.flatnonzero(self._flipped_bits <= probe_radius)
            candidates = self._rows[table_idx][
                concatenated_ranges(
                    self._starts[table_idx][buckets], self._sizes[table_idx][buckets]
                )
            ]
            matches.append(
                candidates[np.bitwise_count(self._codes[candidates] ^ code) <= radius]
            )
        return distinct(np.concatenate(matches))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _search_shard(
    coder: BinaryCoder, shard: pa.Table, queries: pa.Table, k: int, radius: int
) -> Iterator[dict]:
    """Yield the ``k`` nearest ids in one shard for each query. Skip probing if ``radius`` covers all bits."""
    ids = shard["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(shard)
    query_vectors = _to_embedding_matrix(queries)
    codes = coder.encode(vectors)
    index = MultiIndex(codes, coder.bits)
    max_results = k + len(ids) - len(distinct(ids))
    for query_key, query_vector, query_code in zip(
        queries["query_key"].to_pylist(),
        query_vectors,
        coder.encode(query_vectors),
        strict=True,
    ):
        candidates = (
            index.within(query_code, radius)
            if radius < coder.bits
            else np.arange(len(ids))
        )
        candidates = candidates[ids[candidates] != query_key["id"]]
        diffs = vectors[candidates]
        diffs -= query_vector
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        within_cutoff = distances <= (
            np.partition(distances, max_results)[max_results]
            if len(candidates) > max_results
            else np.inf
        )
        candidates = candidates[within_cutoff]
        distances = distances[within_cutoff]
        for idx in np.lexsort((ids[candidates], distances))[:max_results]:
            hamming = int(codes[candidates[idx]] ^ query_code).bit_count()
            yield {
                "query_key": query_key,
                "vec_id": ids[candidates[idx]],
                "score": distances[idx],
                "hamming": hamming,
            }


class NeighbourIndex:
    """Searches ``vectors`` (``vec_id``, ``embedding``) by Euclidean distance in double precision.

    The encoder is fitted on at most ``sample_rows`` rows, and all rows are indexed. Each task holds about
    ``shard_rows`` rows and ``block_queries`` queries.

    Rows with a null id are dropped, as are vectors that are null, empty or all zeros, contain a null or
    non-finite component, or do not have the most common dimension. Duplicate rows are counted once. An id with
    multiple vectors is scored by its nearest one and, as a query, produces one result list per vector. Other
    columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample_rows: int = 8192,
        shard_rows: int = 16_384,
        block_queries: int = 8192,
    ):
        valid_df = _filter_valid_vectors(vectors)
        by_dimension = valid_df.groupBy(F.size("embedding").alias("length"))
        dimension_counts_df = by_dimension.agg(
            F.count("*").alias("rows"), F.count_distinct("vec_id").alias("ids")
        )
        self._length, row_count, self._count = dimension_counts_df.orderBy(
            F.desc("ids"), "length"
        ).first() or (1, 0, 0)
        self._rows = valid_df.filter(F.size("embedding") == self._length)
        if row_count > self._count:
            self._rows = materialize(self._rows.distinct(), "distinct-vectors")
            self._count = self._rows.count()
        self._shards = max(
            math.ceil(self._count / shard_rows),
            vectors.sparkSession.sparkContext.defaultParallelism,
        )
        self._block_queries = block_queries
        sample = self._sample(sample_rows, seed=0).toArrow()
        self.coder = BinaryCoder.fit(
            _to_embedding_matrix(sample) if len(sample) else np.zeros((1, self._length))
        )

    def _sample(self, size: int, seed: int) -> DataFrame:
        """Sample up to ``size`` rows. Filter by hash first so that only about that many reach a single task."""
        row_hash = F.xxhash64(F.lit(seed), "vec_id", "embedding")
        return (
            self._rows.filter(F.pmod(row_hash, F.lit(max(self._count, 1))) < size)
            .orderBy(row_hash)
            .limit(size)
        )

    def _as_queries(self, queries: DataFrame) -> DataFrame:
        valid_df = (
            _filter_valid_vectors(queries)
            .filter(F.size("embedding") == self._length)
            .distinct()
        )
        return valid_df.withColumn(
            "query_key", F.expr("struct(vec_id AS id, xxhash64(embedding) AS digest)")
        )

    def _nearest(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Search every shard with every query block and merge the per-shard results into the top ``k``."""
        coder = self.coder
        num_blocks = max(1, math.ceil(queries.count() / self._block_queries))

        def partition_and_replicate(
            df: DataFrame,
            partition_col: str,
            num_partitions: int,
            replica_col: str,
            num_replicas: int,
        ):
            key_exprs = (
                f"pmod(hash(vec_id), {num_partitions}) AS {partition_col}",
                f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
            )
            return df.selectExpr("*", *key_exprs).groupBy("shard", "block")

        def search_cogroup(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            matches = (
                _search_shard(coder, shard, query_block, k, radius)
                if len(shard) and len(query_block)
                else ()
            )
            return pa.Table.from_pylist(list(matches), _RESULT_ARROW_SCHEMA)

        shard_groups = partition_and_replicate(
            self._rows, "shard", self._shards, "block", num_blocks
        )
        matches_df = shard_groups.cogroup(
            partition_and_replicate(queries, "block", num_blocks, "shard", self._shards)
        ).applyInArrow(search_cogroup, _RESULT_SCHEMA)
        deduplicated_df = matches_df.groupBy("query_key", "vec_id").agg(
            F.min("score").alias("score"), F.min("hamming").alias("bits")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_key").orderBy("score", "vec_id")
        )
        return deduplicated_df.withColumn("rank", rank).filter(F.col("rank") <= k)

    def radius_for(self, k: int, recall: float = 0.98, num_queries: int = 128) -> int:
        """Estimate the Hamming radius that achieves ``recall`` at ``k``, using ``num_queries`` hash-sampled rows."""
        ground_truth_df = self._nearest(
            self._as_queries(self._sample(num_queries, seed=1)), k, self.coder.bits
        )
        distances = [row.bits for row in ground_truth_df.select("bits").collect()]
        return (
            int(np.quantile(distances, recall, method="higher"))
            if distances
            else self.coder.bits
        )

    def search(
        self, queries: DataFrame, k: int, radius: int | None = None
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each query within the Hamming ``radius``, excluding its own id.

        The radius defaults to ``radius_for(k)``; pass ``coder.bits`` for an exact search. Queries with fewer
        than ``k`` matches fall back to an exhaustive search. Returns ``query_id``, ``rank`` (1-based), ``vec_id``
        and the distance as ``score``. Ties are broken by the smaller id. The result is empty if there are no
        indexed rows or no queries.
        """
        if radius is None:
            radius = self.radius_for(k)
        queries = materialize(self._as_queries(queries), "neighbour-queries")
        neighbours_df = materialize(self._nearest(queries, k, radius), "neighbours")
        complete_queries_df = neighbours_df.filter(F.col("rank") == k)
        incomplete_queries_df = queries.join(
            complete_queries_df, "query_key", "left_anti"
        )
        if radius < self.coder.bits and not incomplete_queries_df.isEmpty():
            neighbours_df = neighbours_df.join(
                complete_queries_df, "query_key", "left_semi"
            ).union(self._nearest(incomplete_queries_df, k, self.coder.bits))
        return neighbours_df.select(
            F.col("query_key.id").alias("query_id"), "rank", "vec_id", "score"
        )

    def recall(self, results: DataFrame, queries: DataFrame, k: int) -> float:
        """Return the recall at ``k`` of ``results``, measured against a brute-force search for ``queries``."""
        ground_truth_df = self.search(queries, k, self.coder.bits)
        total = ground_truth_df.count()
        return (
            ground_truth_df.join(results, ["query_id", "vec_id"], "left_semi").count()
            / total
            if total
            else 1.0
        )
