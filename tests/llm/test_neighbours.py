import math

import numpy as np
import pytest

from tallyfold.llm import queries
from tallyfold.llm.neighbours import BinaryCoder, MultiIndex, NeighbourIndex
from tests.dataset import assert_rows_equal, to_tuples
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = [
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in enumerate(vectors)
        ]
        nearest = sorted(pair for pair in distances if pair[1] != query_id)[:k]
        neighbours += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, 1)
        ]
    return neighbours


def generate_clustered_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    return rng.normal(size=(40, dim))[np.arange(count) % 40] + rng.normal(
        0, 0.2, (count, dim)
    )


@pytest.mark.parametrize(
    ("bits", "rows"), [(64, 3000), (64, 1), (13, 200), (3, 70_000)]
)
def test_multi_index_returns_exactly_the_codes_within_hamming_radius(bits, rows):
    codes = np.random.default_rng(bits).integers(0, 2**bits, rows, np.uint64)
    index = MultiIndex(codes, bits)
    query = codes[0] ^ np.uint64(5)
    for radius in range(bits + 1):
        expected = [
            row
            for row, code in enumerate(codes)
            if int(code ^ query).bit_count() <= radius
        ]
        assert index.within(query, radius).tolist() == expected


def test_learned_rotation_has_lower_quantization_error_than_random_rotation():
    sample = generate_clustered_vectors(1000, 32)
    coder = BinaryCoder.fit(sample)
    centred = sample - sample.mean(axis=0)
    random_rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(32, 32))).Q
    assert np.allclose(coder.projection.T @ coder.projection, np.eye(32))
    assert (
        np.abs(centred @ coder.projection).sum()
        > 1.05 * np.abs(centred @ random_rotation).sum()
    )


def test_small_radius_has_high_recall_on_clustered_vectors_across_shards_and_blocks(
    spark,
):
    vectors = generate_clustered_vectors(1200, 96)
    vectors_df = corpus.create_df(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    )
    index = NeighbourIndex(vectors_df, 500, shard_rows=100, block_queries=10)
    query_df = vectors_df.filter("vec_id < 30")
    assert_rows_equal(
        index.search(query_df, 5, index.coder.bits),
        brute_force_neighbours(vectors, range(30), 5),
    )
    assert (radius := index.radius_for(5)) < 16
    assert index.recall(index.search(query_df, 5, radius), query_df, 5) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        *[(2, [1.0, -2.0])] * 2,
        (1, [1.0, 0.0]),
        (1, [9.0, 9.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows, VECTOR_SCHEMA), "score", "shard", "query_key"
    )
    neighbours_df = NeighbourIndex(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 10, radius=0
    )
    assert_rows_equal(neighbours_df, [(0, 1, 1, 0.0), (0, 2, 2, 2.0), (0, 3, 3, 2.0)])
    assert NeighbourIndex(vectors_df.limit(0)).search(vectors_df, 10).isEmpty()


def test_nearest_embeddings(spark):
    embedding_rows = sorted(
        corpus.read_table_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 100), 10)
    actual = sorted(
        to_tuples(queries.nearest_embeddings(spark, corpus.get_data_dir("sf0.1")))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(*vectors[[row[0], row[2]]]) for row in actual], 1e-12
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
