"""Deduplicate sequences of lines across a corpus, keeping the first occurrence of each.

Sliding windows of consecutive lines are hashed. Only the digests are shuffled to find each window's first
occurrence, and only the line numbers to remove are joined back to the documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import (
    document_key,
    let,
    pack_columns,
    unpack_columns,
    word_count,
)
from tallyfold.llm.joins import join_with_prefilter, build_salted_lookup
from tallyfold.workspace import materialize, staged

_WHITE_SPACE = " \t\v\f\r"


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _hash_line_windows(
    docs: DataFrame, window_lines: int, passage_words: int | None
) -> DataFrame:
    """Return one row per window with its ``digest``, ``place`` (document and first line) and ``last_line``."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        digest = F.md5(F.btrim(line, F.lit(_WHITE_SPACE)))
        return F.struct(
            line_number.alias("number"),
            digest.alias("digest"),
            word_count(line).alias("words"),
        )

    def build_windows(lines: Column) -> Column:
        def is_valid_window(window: Column) -> Column:
            is_full = F.size(window) == F.least(F.size(lines), F.lit(window_lines))
            total_words = F.aggregate(
                window.words, F.lit(0).cast("long"), lambda acc, x: acc + x
            )
            return (
                is_full
                if passage_words is None
                else is_full | (total_words > passage_words)
            )

        def build_windows_at(_: Column, start: Column) -> Column:
            widths = F.sequence(
                F.lit(1), F.least(F.size(lines) - start, F.lit(window_lines))
            )
            return F.filter(
                F.transform(widths, lambda width: F.slice(lines, start + 1, width)),
                is_valid_window,
            )

        return F.flatten(F.transform(lines, build_windows_at))

    # Build the windows before exploding; otherwise every exploded row would carry a copy of all its document's lines.
    non_blank_lines = F.filter(
        F.transform(_split_lines(F.col("text")), build_line_struct),
        lambda line: line.words > 0,
    )
    windows_df = docs.select(
        document_key().alias("document"),
        let(non_blank_lines, build_windows).alias("runs"),
    )
    return (
        windows_df.selectExpr("document", "explode_outer(runs) AS run")
        .filter("run IS NOT NULL")
        .selectExpr(
            "unhex(md5(concat_ws('', run.digest))) AS digest",
            "struct(document, run[0].number AS first_line) AS place",
            "element_at(run, -1).number AS last_line",
        )
    )


def _find_duplicate_lines(windows_df: DataFrame) -> DataFrame:
    """Return ``removed_lines`` per affected ``document``: the lines in any window occurrence after the first."""
    counts_df = windows_df.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("count")
    )
    with staged(counts_df.filter("count > 1")) as repeated_df:
        duplicates_df = build_salted_lookup(repeated_df, "digest").join(
            windows_df, where=F.expr("place > first"), counts=repeated_df
        )
        lines_df = duplicates_df.selectExpr(
            "place.document", "explode(sequence(place.first_line, last_line)) AS line"
        )
        removals_df = lines_df.groupBy("document").agg(
            F.sort_array(F.collect_set("line")).alias("removed_lines")
        )
        return materialize(removals_df, "repeated-lines")


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = 3, passage_words: int | None = 50
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their zero-based line numbers as ``removed_lines``.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming whitespace. A shorter sequence
    also counts as a window if it is the whole document or contains more than ``passage_words`` words, so long
    passages are detected however many lines they span; ``None`` disables the word threshold. Occurrences are
    ordered by ``doc_id`` (nulls last) and then by line number, so duplicates within a document are removed too.
    A line is removed if it belongs to any occurrence of a window other than the first.

    All rows are retained, even if their text becomes empty. Null and blank texts are unchanged, and long texts are
    processed in full. Rows with the same id and text count as one document and get the same result; different texts
    with the same id are ordered by their hash. Empty input produces empty output.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    with staged(_hash_line_windows(docs, window_lines, passage_words)) as windows_df:
        removals_df = _find_duplicate_lines(windows_df)

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    text = F.col("row.text")
    deduped_df = join_with_prefilter(
        pack_columns(docs, document=document_key()), removals_df, "document", "left"
    ).withColumns(
        {
            "text": F.when(F.isnull("removed_lines"), text).otherwise(
                let(_split_lines(text), rebuild_text)
            ),
            "removed_lines": F.coalesce("removed_lines", F.array()),
        }
    )
    return unpack_columns(deduped_df, "text", "removed_lines")
