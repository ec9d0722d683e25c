import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.dataset import assert_rows_equal
from tests.llm import corpus

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = dict.fromkeys(
    ["row", "count", "size", "copies", "toxicity", "document", "slot", "a.b"], "kept"
)
ORIGINAL, COPY, NEAR_COPY, TOXIC, LEAK, NO_TEXT, EMPTY, REPEATED, LONG = range(
    10**6, 10**6 + 9
)


def write_documents_dir(tmp_path, documents: pa.Table) -> str:
    pq.write_table(documents, tmp_path / "documents.parquet")
    for table in ("labels", "benchmark"):
        shutil.copyfile(
            f"{corpus.get_data_dir()}/{table}.parquet", tmp_path / f"{table}.parquet"
        )
    return str(tmp_path)


@pytest.fixture(scope="module")
def documents() -> pa.Table:
    """Return the ``documents`` table with synthetic test cases appended."""
    original_text = corpus.generate_text(200, 1)
    benchmark_text = corpus.read_table_rows("benchmark")[0]["text"]
    injected = [
        (ORIGINAL, original_text),
        (COPY, original_text),
        (NEAR_COPY, "Updated: " + original_text),
        (LEAK, f"w1 {benchmark_text} w2"),
    ]
    injected += [
        (TOXIC, "stupid worthless idiot, pathetic clown, disgusting trash"),
        (NO_TEXT, None),
        (EMPTY, ""),
    ]
    injected += [
        *[(REPEATED, corpus.generate_text(20, 2))] * 2,
        (LONG, corpus.generate_text(50_000, 3)),
        (None, corpus.generate_text(20, 4)),
    ]
    rows = corpus.read_table_rows("documents") + [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected
    ]
    return pa.Table.from_pylist([row | CONFLICTING_COLUMNS for row in rows])


def test_each_stage_applies_its_transform_and_preserves_other_data(
    spark, tmp_path, monkeypatch, documents
):
    stage_input_ids = []

    def spy_on(stage):
        def wrapper(spark, docs_df, sf_dir):
            assert docs_df.columns == documents.column_names
            stage_input_ids.append(
                Counter(row.doc_id for row in docs_df.select("doc_id").collect())
            )
            return stage(spark, docs_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sharded_rows = corpus_pipeline.run(
        spark, write_documents_dir(tmp_path, documents)
    ).collect()
    raw, non_toxic, deduplicated, decontaminated, mixed = stage_input_ids

    def get_injected_ids(ids: Counter) -> set:
        return {doc_id for doc_id in ids if doc_id is None or doc_id >= ORIGINAL}

    assert get_injected_ids(raw - non_toxic) == {TOXIC}
    assert (
        get_injected_ids(non_toxic - deduplicated) == {COPY, NEAR_COPY, REPEATED}
        and deduplicated[REPEATED] == 1
    )
    assert get_injected_ids(deduplicated - decontaminated) == {LEAK}
    assert decontaminated.total() > 0.7 * raw.total()
    assert set(mixed) < set(decontaminated) - {NO_TEXT, EMPTY} and set(
        mixed.values()
    ) == {1, 2, 3}
    text_by_id = dict(
        zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist(), strict=True)
    )
    expected = [(doc_id, text_by_id[doc_id], "kept") for doc_id in mixed.elements()]
    assert_rows_equal(
        [(row.doc_id, row.text, row["a.b"]) for row in sharded_rows], expected
    )
    assert sorted(8 * row.slot + row.shard for row in sharded_rows) == list(
        range(mixed.total())
    )


def test_empty_input_produces_no_shards(spark, tmp_path, documents):
    assert corpus_pipeline.run(
        spark, write_documents_dir(tmp_path, documents[:0])
    ).isEmpty()
