import random

import pytest

from tallyfold.llm import queries, statements
from tallyfold.llm.decontamination import drop_contaminated, find_contamination
from tests.dataset import assert_rows_equal
from tests.llm import corpus

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    text: str,
    items: list[tuple],
    window_words: int,
    shingle_words: int,
    min_match_percent: int,
) -> tuple:
    words = corpus.split_alphanumeric(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, corpus.split_alphanumeric(item_text))
        for item_id, item_text in items
        if item_text
    ):
        window_size = min(window_words, len(item_words))
        shingle_size = min(shingle_words, window_size)
        for window in (
            item_words[offset : offset + window_size]
            for offset in range(len(item_words) - window_size + 1)
        ):
            for start in range(len(words) - window_size + 1):
                matches = [
                    words[start + n :][:shingle_size] == window[n:][:shingle_size]
                    for n in range(window_size - shingle_size + 1)
                ]
                if 100 * sum(matches) >= min_match_percent * len(matches):
                    hit_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return len(words), len(hit_positions), tuple(sorted(matched_item_ids))


@pytest.mark.parametrize("settings", [(6, 2, 100), (7, 1, 80)])
def test_matches_brute_force_on_small_vocabulary(spark, no_broadcast, settings):
    rng = random.Random(8)
    rows = [
        (n, corpus.generate_text(rng.randrange(30), n, vocabulary=4))
        for n in range(120)
    ]
    items = [
        (n, corpus.generate_text(size, -n - 500, vocabulary=4))
        for n, size in enumerate([4, 5, 7, 9, 12, 20])
    ]
    report_df = find_contamination(
        corpus.create_df(spark, rows),
        corpus.create_df(spark, items, ITEM_SCHEMA),
        *settings,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, *settings))
        for doc_id, text in rows
    ]
    assert 10 < sum(row[2] > 0 for row in expected) < 110
    assert_rows_equal(
        report_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_handles_edge_case_rows_and_window_boundaries(spark):
    item_words = corpus.words(12, "item")
    items = [
        *[(1, " ".join(item_words))] * 2,
        (2, "Été"),
        (None, "no name here"),
        (3, None),
        (4, "?!"),
        (5, "q r"),
    ]
    rows = [
        (1, " ".join(item_words[:9])),
        (2, "x " + ", ".join(item_words[1:]).upper() + " y q-r"),
        (3, "été q"),
        (3, "Été"),
        *[(None, "No name here")] * 2,
        (4, None),
        (5, ""),
        (6, corpus.generate_text(100_000, 1) + " " + " ".join(item_words[:10])),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows), "document", "words", "position", "n_hit"
    )
    benchmark_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, items, ITEM_SCHEMA), "words", "start", "doc_id"
    )
    report_df = find_contamination(docs_df, benchmark_df)
    actual = [
        (row.doc_id, row.n_words, tuple(map(tuple, row.spans)), tuple(row.item_ids))
        for row in report_df.collect()
    ]
    clean = [(1, 9, (), ()), (3, 2, (), ()), (4, 0, (), ()), (5, 0, (), ())]
    contaminated = [
        (2, 15, ((1, 11), (13, 14)), (1, 5)),
        (3, 1, ((0, 0),), (2,)),
        (None, 3, ((0, 2),), ()),
    ]
    assert_rows_equal(
        actual, [*clean, *contaminated, (6, 100_010, ((100_000, 100_009),), (1,))]
    )

    clean_df = drop_contaminated(docs_df, report_df)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [rows[0], (3, "été q"), (4, None), (5, "")]
    )


def test_empty_inputs_produce_no_hits(spark):
    docs_df = corpus.create_df(spark, [(1, "a b")])
    benchmark_df = corpus.create_df(spark, [(1, "a b")], ITEM_SCHEMA)
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df.limit(0)).select(
            "doc_id", "n_words", "n_hit"
        ),
        [(1, 2, 0)],
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_benchmark_overlap(spark):
    report_df = queries.benchmark_overlap(spark, corpus.get_data_dir())
    corpus.assert_matches_sql(report_df, statements.BENCHMARK_OVERLAP)
    assert not report_df.filter("contaminated").isEmpty()
