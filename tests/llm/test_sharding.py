import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyfold.llm import queries, sharding
from tallyfold.llm.numbering import with_row_numbers
from tallyfold.llm.sharding import assign_shards, permute_index, write_shards
from tests.dataset import assert_rows_equal, to_tuples
from tests.llm import corpus


def permutation(spark, count: int, seed: int = 0) -> list[int]:
    return [
        index
        for (index,) in to_tuples(
            spark.range(count).select(permute_index(F.col("id"), count, seed))
        )
    ]


def round_robin_slots(count: int, num_shards: int) -> list[tuple]:
    return [(index % num_shards, index // num_shards) for index in range(count)]


@pytest.mark.parametrize("count", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_bijective(spark, count):
    assert sorted(permutation(spark, count)) == list(range(count))


def test_permutation_is_pseudorandom_and_depends_on_seed(spark):
    first = permutation(spark, 3000)
    second = permutation(spark, 3000, seed=1)
    for left, right in ((range(3000), first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.08


def test_permutation_scales_to_a_trillion_rows(spark):
    count = 10**12 + 7
    indices = {
        index
        for (index,) in to_tuples(
            spark.range(count - 500, count).select(permute_index(F.col("id"), count))
        )
    }
    assert len(indices) == 500 and min(indices) >= 0 and max(indices) < count


def test_tied_rows_are_numbered_across_range_partitions(spark, configure, no_broadcast):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(0, 900, numPartitions=9).selectExpr(
        "if(id % 9 = 0, 1, 0) AS kind", "7 AS tied"
    )
    numbered_df = with_row_numbers(df, "kind", ["tied"])
    assert_rows_equal(
        numbered_df.select("kind", "row_number"),
        [(0, n) for n in range(800)] + [(1, n) for n in range(100)],
    )
    assert (
        max(
            pq.read_metadata(file.removeprefix("file:")).num_rows
            for file in numbered_df.inputFiles()
        )
        < 300
    )


def test_assigns_slots_to_edge_case_rows_regardless_of_partitioning(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, "other"),
        (2, corpus.generate_text(50_000, 1)),
        *[(3, "again")] * 6,
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows), "shard", "place", "row_number"
    )
    sharded_df = assign_shards(docs_df, 3)
    assert sharded_df.columns == [
        *(name for name in docs_df.columns if name != "shard"),
        "shard",
        "slot",
    ]
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "place"), [(*row, "kept") for row in rows]
    )
    assert_rows_equal(
        sharded_df.select("shard", "slot"), round_robin_slots(len(rows), 3)
    )
    assert_rows_equal(assign_shards(docs_df.repartition(2), 3), to_tuples(sharded_df))
    assert assign_shards(docs_df.limit(0), 3).isEmpty()


def test_skew_handling_does_not_change_shard_assignment(spark, monkeypatch):
    docs_df = spark.range(1500).selectExpr(
        "if(id < 1200, 1300, id) AS doc_id", "hex(id % 7) AS text"
    )
    sharded_rows = to_tuples(assign_shards(docs_df, 4))
    assert_rows_equal([row[2:] for row in sharded_rows], round_robin_slots(1500, 4))
    monkeypatch.setattr(sharding, "_MOST_REPEATS_PER_TASK", 1500)
    assert_rows_equal(assign_shards(docs_df, 4), sharded_rows)


def test_writes_shards_in_slot_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    sharded_df = assign_shards(
        spark.range(101).selectExpr("id AS doc_id", "hex(id) AS text"), 2
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, size in enumerate([51, 50]):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        assert len(files) > 1
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(size))


def test_shard_slots(spark):
    actual = to_tuples(queries.shard_slots(spark, corpus.get_data_dir()))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in corpus.read_table_rows("documents")
    }
    assert_rows_equal(
        [row[:3] for row in actual],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()],
    )
    assert_rows_equal([row[4:6] for row in actual], round_robin_slots(len(texts), 8))
    assert Counter((row[3], row[6]) for row in actual) == {("rows", None): len(texts)}
