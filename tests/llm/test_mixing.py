import pytest
from pyspark.sql import functions as F

from tallyfold.llm import queries
from tallyfold.llm.mixing import apply_mix, cyclic_weights, plan_mix
from tests import plain
from tests.dataset import assert_rows_equal, to_tuples
from tests.llm import corpus

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def create_weights_df(spark, **weights):
    return corpus.create_df(spark, list(weights.items()), WEIGHT_SCHEMA)


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if shares[source] > 3 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_source_mix(spark):
    sizes = {
        row["doc_id"]: len(corpus.split_on_whitespace(row["text"]))
        for row in corpus.read_table_rows("documents")
    }
    actual = queries.source_mix(spark, corpus.get_data_dir()).collect()
    assert_rows_equal([(row.doc_id, row.size) for row in actual], sizes.items())
    rows_by_source = plain.group_by(actual, lambda row: row.source)
    totals = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(totals).items():
        assert sum(row.taken for row in rows_by_source[source]) == pytest.approx(
            target, rel=0.05
        )
        for row in rows_by_source[source]:
            assert (row.source_size, row.target) == (
                totals[source],
                pytest.approx(target),
            )
            assert row.taken == row.copies * row.size
            assert row.copies <= 3 and row.copies - target // totals[source] in (0, 1)


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    # With a 1,200-word budget, b is capped first; redistributing its excess pushes c over its cap of 540.
    sizes = {"a": 1000, "b": 20, "c": 180}
    rows = [
        (n, "w " * 10, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    docs_df = corpus.create_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    totals_df = (
        plan_mix(docs_df, cyclic_weights(docs_df))
        .groupBy("source", "target")
        .agg(F.expr("sum(size * copies)"))
    )
    assert_rows_equal(
        totals_df, [("a", 600.0, 600), ("b", 60.0, 60), ("c", 540.0, 540)]
    )


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark, no_broadcast):
    quality_expr = (
        "CASE WHEN id < 100 THEN 64 WHEN id < 2100 THEN 4 ELSE 1 END AS quality"
    )
    docs_df = spark.range(4100).selectExpr(
        "id AS doc_id", "'one two' AS text", "'web' AS source", quality_expr
    )

    def plan_sample(df, seed):
        return plan_mix(
            df,
            create_weights_df(spark, web=1.0),
            budget=1600 / 4100,
            importance=F.col("quality"),
            seed=seed,
        )

    plan = plan_sample(docs_df, 0).collect()
    assert sum(row.copies for row in plan) == 1600
    rows_by_probability = plain.group_by(plan, lambda row: round(row.inclusion, 6))
    assert {
        probability: len(rows) for probability, rows in rows_by_probability.items()
    } == {1.0: 100, 0.6: 2000, 0.15: 2000}
    for probability, rows in rows_by_probability.items():
        assert sum(row.copies for row in rows) / len(rows) == pytest.approx(
            probability, abs=0.03 if probability < 1 else 0
        )
    assert (
        sorted(plan_sample(docs_df.repartition(3), 0).collect())
        == sorted(plan)
        != sorted(plan_sample(docs_df, 1).collect())
    )


def test_handles_edge_case_rows(spark):
    long_text = corpus.generate_text(60_000, 1)
    rows = [
        (None, "a b", None),
        (1, None, "a"),
        (2, "", "blank"),
        (3, long_text, "a"),
        *[(4, "x y", "a")] * 2,
    ]
    docs_df = corpus.create_df(
        spark, [*rows, (5, "z", "unlisted")], SOURCE_DOCUMENT_SCHEMA
    )
    docs_df = corpus.with_conflicting_columns(
        docs_df, "copies", "size", "unit", "origin", "weight"
    )
    weights_df = corpus.create_df(
        spark, [(None, 1.0), ("a", 1.0), ("blank", 5.0), ("z", None)], WEIGHT_SCHEMA
    )
    mixed_df = apply_mix(
        docs_df, plan_mix(docs_df, weights_df, budget=10, max_copies=2)
    )
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(
        mixed_df, [row for row in to_tuples(docs_df) if row[0] in (None, 3, 4)] * 2
    )


def test_empty_input_produces_empty_mix(spark):
    docs_df = corpus.create_df(spark, [], SOURCE_DOCUMENT_SCHEMA)
    assert apply_mix(docs_df, plan_mix(docs_df, cyclic_weights(docs_df))).isEmpty()


def test_cyclic_weights_order_sources_by_code_point_with_nulls_last(spark):
    docs_df = corpus.create_df(
        spark, [(source,) for source in (None, "é", "a", "B", "", "a")], "source string"
    )
    assert_rows_equal(
        cyclic_weights(docs_df), [("", 1), ("B", 2), ("a", 3), ("é", 1), (None, 2)]
    )
