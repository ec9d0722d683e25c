"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Per-feature learning rates let it learn a rare toxic term from a few examples, and the L1 penalty keeps nearly all
weights at exactly zero. Features are binary (presence only), so a long text cannot dilute a toxic term.

Most words in a toxic text are harmless but would still receive weight, so each feature is scaled by its log-count
ratio (Wang and Manning, "Baselines and Bigrams", 2012). Word prefixes are also used as stem features, which lets
the inflections and compounds of a toxic term share weights.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import pack_columns, unpack_columns
from tallyfold.llm.hashing import (
    distinct,
    gram_hashes,
    small_batches,
    string_hashes,
    word_hashes,
)

THRESHOLD = 0.5

# Slot layout: words and stems in the lower half, word pairs in the upper half, and the bias last.
_HALF_BITS = 21
_FIRST_PAIR_SLOT = 1 << _HALF_BITS
_BIAS_SLOT = 2 * _FIRST_PAIR_SLOT
# A very long text hashes into a large fraction of all slots. Extra hash bits above the slot index act as a
# fingerprint that distinguishes the feature a weight was learned for from features that collide with it.
_CHECK_MASK = 0xFF << _BIAS_SLOT.bit_length()
_PAIR_OFFSETS = ((0, 1), (0, 2), (0, 3))
# A text has many more distinct pairs than words, so pair features are scaled down to prevent overfitting.
_PAIR_SCALE = 0.25
_STEM_LENGTHS = (4, 6)
# Smoothing pseudo-count per feature, split by class prior, so that one chance co-occurrence has little effect.
_PRIOR_EXAMPLES = 8
_STANDARD_ERRORS = 2

Examples = list[tuple[np.ndarray, int]]


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN\pM\s]+", " ")


def _hash_words_and_stems(words: pa.Array) -> np.ndarray:
    """Return one row per word with its hash and stem hashes. Words too short for a stem reuse the word hash."""
    full_hashes = string_hashes(words)
    lengths = pc.utf8_length(words).to_numpy()
    stem_hashes = [
        np.where(
            lengths >= stem_length,
            ~string_hashes(pc.utf8_slice_codeunits(words, 0, stem_length)),
            full_hashes,
        )
        for stem_length in _STEM_LENGTHS
    ]
    return np.column_stack([full_hashes, *stem_hashes])


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the distinct features of each text: words, stems, bigrams, 1- and 2-skip bigrams, and the bias."""
    mask = np.uint64(_CHECK_MASK | (_FIRST_PAIR_SLOT - 1))
    for hashes in word_hashes(texts, _normalize_texts, _hash_words_and_stems):
        words, unigrams = hashes[:, 0], (hashes.ravel() & mask).astype(np.int32)
        pairs = [
            (gram_hashes(words, offsets) & mask).astype(np.int32) + _FIRST_PAIR_SLOT
            for offsets in _PAIR_OFFSETS
        ]
        yield distinct(
            np.concatenate([unigrams, *pairs, np.array([_BIAS_SLOT], np.int32)])
        )


def _feature_slots(features: np.ndarray) -> np.ndarray:
    return (features & ~_CHECK_MASK).astype(np.intp)


def _compute_feature_scales(examples: Examples) -> np.ndarray:
    """Return the feature scale for each slot, based on the magnitude of its smoothed log-count ratio.

    Ratios that favour the toxic class but are not statistically significant are zeroed, because a long clean text
    would accumulate many of them.
    """
    counts = np.zeros((2, _BIAS_SLOT + 1), np.float32)
    for features, label in examples:
        counts[label, _feature_slots(features)] += 1
    class_priors = counts[:, _BIAS_SLOT:] / len(examples)
    counts += _PRIOR_EXAMPLES * class_priors
    clean_counts, toxic_counts = counts
    log_ratios = np.log(
        toxic_counts / clean_counts * (class_priors[0] / class_priors[1])
    )
    is_informative = (log_ratios < 0) | (
        log_ratios > _STANDARD_ERRORS * np.sqrt(1 / clean_counts + 1 / toxic_counts)
    )
    scales = np.abs(log_ratios) * is_informative
    scales[_FIRST_PAIR_SLOT:] *= _PAIR_SCALE
    scales[_BIAS_SLOT] = 1
    return scales


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer. The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 3
    seed: int = 0

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self, examples: Examples, feature_scales: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Run one update per example per epoch and return each slot's contribution to the log-odds.

        Each example is a pair of active features and a label. ``feature_scales`` holds the feature values by slot.
        ``z`` (adjusted gradient sums) and ``n`` (squared gradient sums) follow the notation of McMahan et al.
        """
        z, n = np.zeros((2, _BIAS_SLOT + 1), np.float32)
        feature_scales = np.broadcast_to(
            np.asarray(feature_scales, np.float32), z.shape
        )
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for features, label in map(
                examples.__getitem__, rng.permutation(len(examples))
            ):
                slots = _feature_slots(features)
                values = feature_scales[slots].astype(float)
                n_old = n[slots]
                weights = self._weights(z[slots], n_old)
                gradient = (_sigmoid(weights @ values) - label) * values
                n_new = n_old + gradient**2
                z[slots] += (
                    gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
                )
                n[slots] = n_new
        return self._weights(z, n) * feature_scales


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model of the features with non-zero weights, at most one in each of about four million slots."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, examples: Examples, optimizer: Ftrl) -> "ToxicityModel":
        """Train a model, assigning each slot's weight to its most frequent feature in the class the weight favours."""
        if len({label for _, label in examples}) < 2:
            return cls(np.empty(0, np.int64), np.empty(0, np.float32))
        weights = optimizer.fit(examples, _compute_feature_scales(examples))
        label_masks = (weights < 0, weights > 0)
        candidates = [
            features[label_masks[label][_feature_slots(features)]]
            for features, label in examples
        ]
        features, counts = np.unique(np.concatenate(candidates), return_counts=True)
        ranked_features = features[np.argsort(-counts, kind="stable")].astype(np.int64)
        slots, first_indices = np.unique(
            _feature_slots(ranked_features), return_index=True
        )
        return cls(ranked_features[first_indices], weights[slots])

    def probabilities(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Yield the toxicity scores for each batch of texts. A model with no weights scores every text 0."""
        slot_ids = np.zeros(_BIAS_SLOT + 1, np.int32)
        slot_weights = np.zeros(_BIAS_SLOT + 1, np.float32)
        (
            slot_ids[_feature_slots(self.features)],
            slot_weights[_feature_slots(self.features)],
        ) = (self.features, self.weights)

        def compute_margin(feature_ids: np.ndarray) -> float:
            matched_ids = feature_ids[
                slot_ids[_feature_slots(feature_ids)] == feature_ids
            ]
            return (
                slot_weights[_feature_slots(matched_ids)].sum(dtype=float)
                if len(self.features)
                else -np.inf
            )

        for texts in batches:
            yield pa.array(
                _sigmoid(
                    np.fromiter(
                        map(compute_margin, _extract_features(texts)), float, len(texts)
                    )
                )
            )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled texts, capping each class at half so a rare class is not downsampled."""
    doc_labels = (
        labels.filter("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) AS toxic"))
    )
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_features: int = 40_000_000,
    optimizer: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train a model on the full text of the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Updates are sequential, so training runs in a single task on a bounded sample: at most ``max_rows`` documents,
    selected by id hash, and further limited to a total of ``max_features`` features (four bytes each).

    Null ids and null labels are ignored. An id with conflicting labels is treated as toxic, and an id with several
    texts is deduplicated to ``max(text)``. The model has no weights unless both classes are present.
    """

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(_extract_features(texts)), pa.list_(pa.int32()))

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Preallocate one large buffer: it is released to the OS afterwards, unlike many small allocations.
        examples = []
        free_buffer = np.empty(max_features, np.int32)
        for batch in batches:
            for features, label in zip(
                batch["features"], batch["toxic"].to_pylist(), strict=True
            ):
                if len(features) <= len(free_buffer):
                    example_features, free_buffer = np.split(
                        free_buffer, [len(features)]
                    )
                    example_features[:] = features.values
                    examples.append((example_features, label))
        model = ToxicityModel.fit(examples, optimizer)
        yield pa.record_batch({"feature": model.features, "weight": model.weights})

    features = featurize(F.make_valid_utf8("text")).alias("features")
    sample = _sample_training_data(docs, labels, max_rows).select(
        "doc_id", "toxic", features
    )
    sorted_sample = sample.repartition(1).sortWithinPartitions(
        F.xxhash64("doc_id", "toxic")
    )
    with small_batches(docs.sparkSession):
        model_table = sorted_sample.mapInArrow(
            fit_partition, "feature long, weight float"
        ).toArrow()
    return ToxicityModel(
        model_table["feature"].to_numpy(), model_table["weight"].to_numpy()
    )


def _pack_with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights)
    )

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return ToxicityModel(*broadcast_model.value).probabilities(batches)

    return pack_columns(docs, toxicity=toxicity(F.make_valid_utf8("text")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 to every row, without a shuffle.

    The score depends only on the full, untruncated text, so duplicate rows get the same score. Null and empty
    texts are scored on the bias alone. Invalid UTF-8 bytes act as word separators. Empty input gives empty output.
    """
    return unpack_columns(_pack_with_scores(docs, model), "toxicity")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged. A model with no weights keeps all rows."""
    return unpack_columns(
        _pack_with_scores(docs, model).filter(F.col("toxicity") < threshold)
    )
