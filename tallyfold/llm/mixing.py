"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.3 times its size, every document gets two guaranteed copies. The remaining 0.3 is
sampled with unequal inclusion probabilities: documents are ranked by the ratio of random odds to inclusion
odds, and a precomputed number of top-ranked documents is selected.

Targets are measured in words, but sample sizes are measured in documents. Each source is therefore stratified
by document length, and the per-stratum sample sizes are rounded jointly so their words sum to the target.

Window functions run only on aggregates: one row per source, or a source's length/importance histogram.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.llm.columns import pack_columns, unpack_columns, word_count
from tallyfold.llm.numbering import with_row_numbers
from tallyfold.operators.skew import LookupTable
from tallyfold.workspace import materialize

_STRATA_PER_DOUBLING = 2
_LEVELS_PER_DOUBLING = 16
_IMPORTANCE_RANGE = 2.0**20


def cyclic_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1, 2, ..., ``period``, 1, 2, ... to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        docs.select("source").distinct().withColumn("weight", source_index % period + 1)
    )


def _add_water_fill_level(
    df: DataFrame,
    partition_cols: list[str],
    amount: Column,
    weight: Column,
    capacity: Column,
) -> DataFrame:
    """Add the ``level`` at which ``least(capacity, level * weight)`` sums to ``amount`` or saturates all rows.

    Rows saturate in order of capacity / weight. Assuming that a prefix of the rows is saturated gives a lower
    bound on the level. The bound is exact for the correct prefix, so the level is the maximum bound.
    """
    partition_window = Window.partitionBy(*partition_cols)
    ordered_window = partition_window.orderBy(F.try_divide(capacity, weight))
    preceding_capacity = F.sum(capacity).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_weight = F.sum(weight).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_weight = F.greatest(
        F.sum(weight).over(partition_window) - F.coalesce(preceding_weight, F.lit(0)),
        weight,
    )
    bounds_df = df.withColumn(
        "level",
        F.try_divide(
            amount - F.coalesce(preceding_capacity, F.lit(0)), remaining_weight
        ),
    )
    return bounds_df.withColumn(
        "level", F.coalesce(F.max("level").over(partition_window), F.lit(0.0))
    )


def _compute_source_targets(
    histogram_df: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, ``target`` and number of guaranteed copies per document (``whole``)."""
    valid_weights_df = weights.filter(F.col("weight").between(0, 1e300))
    source_weights_df = valid_weights_df.groupBy(
        F.struct("source").alias("origin")
    ).agg(F.max("weight").cast("double").alias("weight"))
    source_sizes_df = histogram_df.groupBy("origin").agg(
        F.sum("words").alias("source_size")
    )
    sources_df = source_sizes_df.join(source_weights_df, "origin", "left").fillna(
        0, "weight"
    )
    sources_df = sources_df.withColumn(
        "total", budget * F.sum("source_size").over(Window.partitionBy())
    )
    capacity = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_copies)
    ).otherwise(0.0)
    levels_df = _add_water_fill_level(
        sources_df, [], F.col("total"), F.col("weight"), capacity
    )
    targets_df = levels_df.select(
        "origin",
        "source_size",
        F.least(capacity, F.expr("level * weight")).alias("target"),
    )
    return targets_df.withColumn(
        "whole", F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
    )


def _allocate_sample_sizes(strata: Column) -> Column:
    """Map a source's ``strata`` to sample sizes, carrying rounding error from longer to shorter documents."""

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        remaining_words = acc.owed + stratum.expected_words
        mean_doc_words = stratum.expected_words / stratum.expected_documents
        sample_size = F.greatest(
            F.lit(0),
            F.least(
                stratum.documents,
                F.round(remaining_words / mean_doc_words).cast("long"),
            ),
        )
        sample_sizes = F.map_concat(
            acc.sizes, F.create_map(stratum.stratum, sample_size)
        )
        return F.struct(
            (remaining_words - sample_size * mean_doc_words).alias("owed"),
            sample_sizes.alias("sizes"),
        )

    initial_acc = F.expr("struct(0d AS owed, cast(map() AS map<int, bigint>) AS sizes)")
    return F.aggregate(
        F.sort_array(strata, asc=False), initial_acc, allocate_stratum
    ).sizes


def _build_sampling_design(
    units_df: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute the target, ``inclusion`` probability and sample size per source, stratum and importance."""
    histogram_df = units_df.groupBy("origin", "stratum", "importance").agg(
        F.count("*").alias("n"), F.sum("size").alias("words")
    )
    histogram_df = histogram_df.join(
        _compute_source_targets(histogram_df, weights, budget, max_copies), "origin"
    )
    remainder = F.expr("target - whole * source_size")
    histogram_df = _add_water_fill_level(
        histogram_df,
        ["origin"],
        remainder,
        F.expr("importance * words"),
        F.col("words"),
    )
    histogram_df = materialize(
        histogram_df.withColumn(
            "inclusion", F.expr("if(words = 0, 0, least(1, level * importance))")
        ),
        "mix",
    )

    by_stratum = histogram_df.filter("inclusion > 0 AND inclusion < 1").groupBy(
        "origin", "stratum"
    )
    stratum_stats_df = by_stratum.agg(
        F.expr("sum(n) AS documents"),
        F.expr("sum(inclusion * n) AS expected_documents"),
        F.expr("round(sum(inclusion * words), 6) AS expected_words"),
    )
    strata = F.collect_list(
        F.struct("stratum", "documents", "expected_documents", "expected_words")
    )
    sample_sizes_df = (
        stratum_stats_df.filter("expected_words > 0")
        .groupBy("origin")
        .agg(_allocate_sample_sizes(strata).alias("sizes"))
    )
    design_df = histogram_df.join(sample_sizes_df, "origin", "left").withColumn(
        "sample_size", F.expr("coalesce(sizes[stratum], 0)")
    )
    return materialize(design_df.drop("sizes", "n", "words", "level"), "mix-design")


def _build_sampling_units(docs: DataFrame, importance: Column | None) -> DataFrame:
    """Return one row per source and id, with its word count, stratum and importance (quantized in 4% steps)."""
    input_importance = F.lit(None) if importance is None else importance
    units_df = docs.groupBy(F.struct("source").alias("origin"), "doc_id").agg(
        F.sum(word_count(F.col("text"))).alias("size"),
        F.max(F.nanvl(input_importance.cast("double"), F.lit(0.0))).alias("given"),
    )
    raw_importance = F.sqrt("size") if importance is None else F.col("given")
    clamped_importance = F.least(
        F.greatest(raw_importance, F.lit(1 / _IMPORTANCE_RANGE)),
        F.lit(_IMPORTANCE_RANGE),
    )
    return units_df.select(
        "origin",
        "doc_id",
        "size",
        F.floor(_STRATA_PER_DOUBLING * F.log2(F.col("size") + 1))
        .cast("int")
        .alias("stratum"),
        F.pow(
            2.0,
            F.round(_LEVELS_PER_DOUBLING * F.log2(clamped_importance))
            / _LEVELS_PER_DOUBLING,
        ).alias("importance"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    ``weights`` holds a ``weight`` per ``source``. A total of ``budget`` times the corpus word count is allocated
    by these weights. Each source is capped at ``max_copies`` times its own word count, and any excess is
    redistributed to the others. Within a source, the probability of an extra copy scales with ``importance``,
    which defaults to the square root of the document length.

    Returns ``doc_id``, ``source``, ``size`` and ``source_size`` (in words), the source's ``target``, the
    ``inclusion`` probability of the extra copy, and ``copies``. The result depends on ``seed`` but not on
    partitioning.

    Null is a valid source and a valid id. Rows with the same source and id are sized and copied as a single
    document. Sources without a positive weight and documents without words get zero copies. Null importance
    is treated as the minimum. Rank ties are broken by the smaller id. Empty input produces empty output.
    """
    units_df = materialize(_build_sampling_units(docs, importance), "mix-units")
    design_lookup = LookupTable(
        _build_sampling_design(units_df, weights, budget, max_copies),
        ["origin", "stratum", "importance"],
    )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "origin", "doc_id"), 12) + 0.5
    ) / 2.0**52
    inclusion = F.col("inclusion")
    is_probabilistic = (inclusion > 0) & (inclusion < 1)
    candidates_df = design_lookup.join(units_df).withColumns(
        {
            "draw": F.struct("origin", "stratum", is_probabilistic.alias("is_open")),
            "odds_ratio": F.when(
                is_probabilistic,
                (uniform / (1 - uniform)) / (inclusion / (1 - inclusion)),
            ),
        }
    )
    ranked_df = with_row_numbers(candidates_df, "draw", ["odds_ratio", "doc_id"])
    is_sampled = (inclusion >= 1) | (
        is_probabilistic & (F.col("row_number") < F.col("sample_size"))
    )
    copies = F.when(
        F.col("size") > 0, F.col("whole") + is_sampled.cast("int")
    ).otherwise(0)
    return ranked_df.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        inclusion,
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by the number of copies computed by ``plan_mix``."""
    join_key = F.struct("doc_id", "source")
    selected_df = pack_columns(docs, unit=join_key).join(
        plan.filter("copies > 0").select(join_key.alias("unit"), "copies"), "unit"
    )
    return unpack_columns(
        selected_df.withColumn("copy", F.expr("explode(sequence(1, copies))"))
    )
