import random

from tallyfold.llm import queries
from tallyfold.llm.line_dedup import remove_repeated_lines
from tests.dataset import assert_rows_equal
from tests.llm import corpus


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            index
            for index, line in enumerate(lines)
            if corpus.split_on_whitespace(line)
        ]
        for indices in (
            non_blank[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(non_blank) - n + 1)
        ):
            window = "\n".join(lines[index].strip(" \t\v\f\r") for index in indices)
            if (
                len(indices) == min(3, len(non_blank))
                or len(corpus.split_on_whitespace(window)) > 50
            ):
                removed.update(
                    range(indices[0], indices[-1] + 1) if window in seen else ()
                )
                seen.add(window)
        result.append(
            (
                doc_id,
                "\n".join(
                    line for index, line in enumerate(lines) if index not in removed
                ),
            )
        )
    return result


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    passage = corpus.generate_text(51, 1)
    expected_by_input = {
        "a\nb\nc\nd\n" + passage: "a\nb\nc\nd\n" + passage,
        "x\na\nb\nc\nd\ny": "x\ny",
        "a\nb\nz\nc\nd": "a\nb\nz\nc\nd",
        "start\n b \r\n\nc\nd\n": "start\n",
        f"before\n{passage}\nafter": "before\nafter",
        "p\nq\nr\ns\np\nq\nr": "p\nq\nr\ns",
    }
    docs_df = corpus.create_df(spark, list(enumerate(expected_by_input)))
    assert_rows_equal(
        remove_repeated_lines(docs_df).select("doc_id", "text"),
        enumerate(expected_by_input.values()),
    )
    windows_only_df = remove_repeated_lines(docs_df, passage_words=None).filter(
        "doc_id IN (1, 4)"
    )
    assert_rows_equal(
        windows_only_df.select("doc_id", "removed_lines"), [(1, (1, 2, 3, 4)), (4, ())]
    )


def test_matches_brute_force_on_random_line_sequences(spark, no_broadcast):
    rng = random.Random(3)
    lines = [
        "a",
        "b",
        " b",
        "c",
        "",
        corpus.generate_text(30, 1),
        corpus.generate_text(60, 2),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(9))) + "\nx\ny\nz" * (n % 2))
        for n in range(400)
    ]
    assert_rows_equal(
        remove_repeated_lines(corpus.create_df(spark, rows)).select("doc_id", "text"),
        brute_force_line_dedup(rows),
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (None, "a\nb"),
        *[(1, "a\nb")] * 2,
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, " \n"),
    ]
    rows += [(6, long_text), (7, long_text + "\nx")]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows), "document", "lines", "removed_lines"
    )
    expected = [(None, ""), *rows[1:-1], (7, "x")]
    assert_rows_equal(
        remove_repeated_lines(docs_df).select("doc_id", "text", "document"),
        [(*row, "kept") for row in expected],
    )
    assert remove_repeated_lines(docs_df.limit(0)).isEmpty()


def test_deduplicated_lines(spark):
    rows = [(row["doc_id"], row["text"]) for row in corpus.read_table_rows("documents")]
    assert brute_force_line_dedup(rows) != sorted(rows)
    assert_rows_equal(
        queries.deduplicated_lines(spark, corpus.get_data_dir()).select(
            "doc_id", "text"
        ),
        brute_force_line_dedup(rows),
    )
