"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., 2008).

Each benchmark item is split into sliding word windows, each represented as a set of (shingle, offset) pairs.
Under any fixed shingle order, a passage that meets the overlap threshold must contain one of the window's first
few shingles. Shingles are therefore ordered by ascending corpus frequency, and only these prefixes generate
candidates. Length and positional filters prune the candidates, and the rest are verified over the window's span.

The corpus is scanned once. Shingles absent from the benchmark cannot add to an overlap, so the scan drops them.
Shingles are compared as strings, so hash collisions cannot cause false positives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.columns import (
    document_key,
    let,
    pack_columns,
    tokenize_words,
    unpack_columns,
)
from tallyfold.llm.joins import join_with_prefilter
from tallyfold.operators.skew import LookupTable
from tallyfold.workspace import materialize


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the distinct windows per ``item_id``: text, ``length`` in words, and ``shingles`` of ``width`` words."""
    items = benchmark.select(
        "item_id", tokenize_words(F.col("text")).alias("words")
    ).filter("size(words) > 0")
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(1, size(words) - {window_words} + 1))) AS start",
    )
    windows = starts.selectExpr(
        "item_id", f"slice(words, start, {window_words}) AS words"
    ).distinct()
    return windows.withColumn(
        "width", F.least(F.size("words"), F.lit(shingle_words))
    ).selectExpr(
        "item_id",
        "array_join(words, ' ') AS window",
        "size(words) AS length",
        "width",
        "transform(sequence(1, size(words) - width + 1), i -> array_join(slice(words, i, width), ' ')) AS shingles",
    )


def _find_shingle_occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Locate benchmark shingles in each ``document``. Documents with no match keep a row with a null ``shingle``."""
    widths = sorted(
        row.width for row in windows.select("width").distinct().collect()
    ) or [1]
    vocabulary = (
        windows.selectExpr("explode(shingles) AS shingle")
        .distinct()
        .withColumn("is_known", F.lit(True))
    )

    def build_shingle(width: int) -> Column:
        words = [F.get("words", F.col("position") + offset) for offset in range(width)]
        return F.when(words[-1].isNotNull(), F.concat_ws(" ", *words))

    tokenized = docs.select(
        document_key().alias("document"), tokenize_words(F.col("text")).alias("words")
    )
    tokens = tokenized.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    shingle_col = (
        build_shingle(widths[0])
        if len(widths) == 1
        else F.explode(F.array(*map(build_shingle, widths)))
    )
    shingles = tokens.select(
        "document",
        F.size("words").alias("n_words"),
        "position",
        shingle_col.alias("shingle"),
    )
    flagged = (
        LookupTable(vocabulary, ["shingle"])
        .join(shingles, "left")
        .filter("is_known OR coalesce(position, 0) = 0")
    )
    return flagged.selectExpr(
        "document", "n_words", "position", "if(is_known, shingle, NULL) AS shingle"
    ).distinct()


def _prefixes(windows: DataFrame, frequencies: DataFrame, percent: int) -> DataFrame:
    """Return each window's rarest shingles, one more than a match may miss, omitting any absent from the corpus."""
    tokens = windows.select("window", "length", "shingles").distinct()
    tokens = tokens.selectExpr(
        "*",
        f"(size(shingles) * {percent} + 99) div 100 AS needed",
        "posexplode(shingles) AS (offset, shingle)",
    )
    with_counts = LookupTable(frequencies, ["shingle"]).join(tokens, "left")
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            F.asc_nulls_first("count"), "shingle", "offset"
        )
    )
    prefixes = with_counts.withColumn("rarity", rank).filter(
        "rarity <= size(shingles) - needed + 1 AND count > 0"
    )
    return prefixes.drop("rarity", "count")


def _match_windows(
    occurrences: DataFrame, windows: DataFrame, percent: int, max_offset: int
) -> DataFrame:
    """Return each ``start`` position at which a ``document`` matches a ``window``.

    ``max_offset`` is the largest possible offset of a shingle within a window, in words.
    """
    shingle_hits = occurrences.filter("shingle IS NOT NULL")
    frequencies = materialize(
        shingle_hits.groupBy("shingle").count(), "shingle-frequencies"
    )
    prefixes = LookupTable(
        materialize(_prefixes(windows, frequencies, percent), "window-prefixes"),
        ["shingle"],
    )

    context_spec = (
        Window.partitionBy("document")
        .orderBy("position")
        .rangeBetween(-max_offset, max_offset)
    )
    probes = shingle_hits.withColumn(
        "around", F.collect_list(F.struct("position", "shingle")).over(context_spec)
    )
    candidates = prefixes.join(
        probes, where=F.expr("n_words >= length"), counts=frequencies
    )
    aligned = candidates.withColumn("start", F.expr("position - offset"))
    pruned = aligned.filter(
        "start >= 0 AND start + length <= n_words AND size(around) >= needed"
    )
    overlap = F.expr(
        "size(filter(around, other -> other.shingle = get(shingles, other.position - start)))"
    )
    return pruned.filter(overlap >= F.col("needed")).select(
        "document", "start", "length", "window"
    )


def _consecutive_ranges(positions: Column) -> Column:
    """Collapse an ascending array of positions into (``first_word``, ``last_word``) ranges of consecutive values."""
    starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda first, last: F.struct(
            first.alias("first_word"), last.alias("last_word")
        ),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    percent: int = 100,
) -> DataFrame:
    """Report where each document matches a window of a ``benchmark`` item (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case and punctuation. A window matches where at least ``percent`` percent of its shingles appear at their
    expected offsets, so 100 requires an exact word-for-word match.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), their ``spans`` (zero-based word
    positions), the sorted ``item_ids`` and the ``document`` join key required by ``drop_contaminated``.

    Null and empty texts have no words, in both documents and items. Texts are never truncated. Rows with the same
    id and text are deduplicated, and null is a valid document id. Rows sharing an ``item_id`` form one item; an item
    with a null id produces hits but is omitted from ``item_ids``. An empty benchmark yields no hits, and empty
    ``docs`` yield an empty report.
    """
    if not (1 <= shingle_words <= window_words and 1 <= percent <= 100):
        raise ValueError(
            "shingles must fit into a window, and percent must be from 1 to 100"
        )
    windows = materialize(
        _build_benchmark_windows(benchmark, window_words, shingle_words),
        "benchmark-windows",
    )
    occurrences = materialize(
        _find_shingle_occurrences(docs, windows), "benchmark-shingles"
    )
    matches = materialize(
        _match_windows(occurrences, windows, percent, window_words - shingle_words),
        "window-matches",
    )

    hit_words = matches.selectExpr(
        "document", "explode(sequence(start, start + length - 1)) AS word"
    )
    hit_items = (
        LookupTable(windows.select("window", "item_id"), ["window"])
        .join(matches)
        .select("document", "item_id")
    )
    combined = (
        occurrences.select("document", "n_words")
        .unionByName(hit_words, True)
        .unionByName(hit_items, True)
    )
    doc_stats = combined.groupBy("document").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.collect_set("word").alias("words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    spans = let(F.sort_array("words"), _consecutive_ranges).alias("spans")
    n_hit = F.size("words").cast("long").alias("n_hit")
    return doc_stats.select(
        "document.doc_id", "n_words", n_hit, spans, "item_ids", "document"
    )


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that have no hits in the ``report`` from ``find_contamination``."""
    contaminated = materialize(
        report.filter("n_hit > 0").select("document"), "contaminated"
    )
    return unpack_columns(
        join_with_prefilter(
            pack_columns(docs, document=document_key()),
            contaminated,
            "document",
            "left_anti",
        )
    )
