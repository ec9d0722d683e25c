import zlib

import numpy as np
import pytest

from tallyfold.llm import queries
from tallyfold.llm.toxicity import Ftrl, drop_toxic, score_toxicity, train_toxicity
from tests.dataset import assert_rows_equal, to_tuples
from tests.llm import corpus

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic toxic terms: a unigram, and a skip-gram (two words, one word apart) that is toxic in only one order.
PHRASE_LABELS = {"blorf": 1, "zib {} zab": 1, "zab {} zib": 0, "": 0}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            4 * n + phrase_index,
            f"{corpus.generate_text(8, n, 300)} {phrase.format(n)} {corpus.generate_text(8, -n, 300)}",
            toxic,
        )
        for n in range(400)
        for phrase_index, (phrase, toxic) in enumerate(PHRASE_LABELS.items())
    ]
    return corpus.create_df(spark, rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(labelled, labelled.filter("doc_id < 1200"))


def test_ftrl_single_update_matches_published_formula():
    # The gradient is -0.5, so z = -0.5 and n = 0.25: the weight is (0.5 - l1) / ((1 + 0.5) / 2 + l2).
    examples = [(np.array([3]), 1)]
    assert Ftrl(alpha=2, beta=1, l1=0.1, l2=0.25, epochs=1).fit(examples)[
        3
    ] == pytest.approx(0.4)
    assert not Ftrl(l1=0.5, epochs=1).fit(examples).any()


def test_learns_sparse_model_from_unigrams_and_skip_grams(labelled, model):
    held_out_df = score_toxicity(labelled.filter("doc_id >= 1200"), model)
    assert held_out_df.filter("int(toxicity > 0.5) != toxic").isEmpty()
    assert len(model.features) < 100


def test_edge_case_rows_are_scored_as_documented(spark, model):
    long_text = corpus.generate_text(100_000, 1, 10**9)
    clean_rows = [(None, None), (1, ""), *[(2, "w1 w2")] * 2, (3, long_text)]
    docs = corpus.with_conflicting_columns(
        corpus.create_df(spark, [*clean_rows, (None, long_text + " “BLORF!”")]),
        "toxicity",
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "toxicity"),
        [(*row, "kept") for row in clean_rows],
    )
    scores = dict(to_tuples(score_toxicity(docs, model).select("text", "toxicity")))
    assert 0 < scores[None] == scores[""] < 0.5
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_detects_unseen_inflection_of_toxic_word(spark, model):
    docs = corpus.create_df(spark, [(1, "w1 blorfish w2"), (2, "w1 bloated w2")])
    assert_rows_equal(drop_toxic(docs, model).select("doc_id"), [(2,)])


def test_hash_collisions_do_not_affect_score_of_long_text(spark, model):
    words_expr = "array_join(transform(sequence(1, 1000000), n -> string(n + id * 1000000)), ' ')"
    docs = spark.range(4).selectExpr(
        "id AS doc_id", f"if(id = 0, '', {words_expr}) AS text"
    )
    assert score_toxicity(docs, model).select("toxicity").distinct().count() == 1


def test_invalid_utf8_bytes_act_as_token_separators(spark, model):
    # Synthetic corrupted text.
    docs = corpus.create_df(
        spark,
        [(1, b"w1\xffblorf\xc3"), (2, b"w1\xffw2\xc3")],
        "doc_id long, text binary",
    )
    assert_rows_equal(
        drop_toxic(docs.selectExpr("doc_id", "string(text) AS text"), model).select(
            "doc_id"
        ),
        [(2,)],
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_yields_zero_scores(labelled, label):
    single_class_model = train_toxicity(labelled, labelled.filter(f"toxic = {label}"))
    assert_rows_equal(
        score_toxicity(labelled, single_class_model).select("toxicity").distinct(),
        [(0.0,)],
    )


def test_training_sample_is_bounded_and_ignores_partitioning_duplicates_and_null_labels(
    spark, labelled
):
    baseline_model = train_toxicity(labelled, labelled, max_rows=200)
    noisy_labels = labelled.select("doc_id", "toxic").union(
        corpus.create_df(spark, [(None, 1), (3, None), (0, 0)], LABEL_SCHEMA)
    )
    retrained_model = train_toxicity(
        labelled.union(labelled).repartition(3), noisy_labels, max_rows=200
    )
    assert len(baseline_model.features) and np.array_equal(
        baseline_model.weights, retrained_model.weights
    )
    assert not len(train_toxicity(labelled, labelled, max_features=100).features)


def test_drops_no_rows_when_trained_without_labels(labelled):
    assert (
        drop_toxic(labelled, train_toxicity(labelled, labelled.limit(0))).count()
        == labelled.count()
    )


def test_toxicity_scores_on_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in corpus.read_table_rows("labels", "sf0.1")
    }
    scored_rows = queries.toxicity_scores(spark, corpus.get_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives / (true_positives + false_negatives) > 0.8
        and true_positives / (true_positives + false_positives) > 0.95
    )
