"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the feature weights at each position labelled 1, plus a transition score
for each pair of adjacent positions, which depends on their labels and their transition type.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: ``weights`` by feature name, and ``transitions`` by transition type, previous label and label."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], transition_types: Sequence[int]
    ) -> list[bool]:
        """Return the best label sequence using Viterbi decoding. The initial state is 0, and ties resolve to 0."""
        score0, score1, backpointers = 0.0, -np.inf, []
        for feature_names, transition_type in zip(
            features, transition_types, strict=True
        ):
            (t00, t01), (t10, t11) = self.transitions[transition_type]
            backpointers.append(
                (score1 + t10 > score0 + t00, score1 + t11 > score0 + t01)
            )
            emission = sum([self.weights.get(name, 0.0) for name in feature_names])
            score0, score1 = (
                max(score0 + t00, score1 + t10),
                max(score0 + t01, score1 + t11) + emission,
            )
        labels, label = [], score1 > score0
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def pair_marginals(scores: np.ndarray, step_indexes: list[np.ndarray]) -> np.ndarray:
    """Compute the marginal of each (previous label, label) pair at each position, using forward-backward.

    ``scores`` has the same shape as the result and covers all chains concatenated. ``step_indexes[t]`` holds the
    index of each chain's t-th position.
    """
    potentials = np.exp(scores)
    alpha = np.tile([1.0, 0.0], (len(scores), 1))
    beta = np.ones((len(scores), 2))
    for indexes in step_indexes[1:]:
        forward = np.einsum("ni,nij->nj", alpha[indexes - 1], potentials[indexes - 1])
        alpha[indexes] = forward / forward.sum(axis=1, keepdims=True)
    for indexes in reversed(step_indexes[1:]):
        backward = np.einsum("nij,nj->ni", potentials[indexes], beta[indexes])
        beta[indexes - 1] = backward / backward.sum(axis=1, keepdims=True)
    unnormalized = alpha[:, :, None] * potentials * beta[:, None, :]
    return unnormalized / unnormalized.sum(axis=(1, 2), keepdims=True)


def fit_chains(
    chains: pa.Table, joint_kinds: int, l2: float = 0.3, iterations: int = 150
) -> ChainModel:
    """Fit a CRF by maximizing the L2-regularized likelihood of ``chains``.

    ``chains`` has the list columns ``features``, ``joints`` (transition types) and ``labels``; ``joint_kinds`` is
    the number of transition types. The optimizer is resilient backpropagation (Rprop): each parameter's step size
    grows while its gradient keeps the same sign.
    """
    features, type_ids, labels = (
        chains[name].combine_chunks().flatten()
        for name in ("features", "joints", "labels")
    )
    encoded = features.flatten().dictionary_encode()
    position_ids = pc.list_parent_indices(features).to_numpy()
    feature_ids = encoded.indices.to_numpy()
    type_ids = type_ids.to_numpy()
    labels = labels.to_numpy()
    lengths = pc.list_value_length(chains["labels"]).to_numpy()
    starts = np.cumsum(lengths) - lengths
    step_indexes = [starts[lengths > step] + step for step in range(lengths.max())]
    prev_labels = np.roll(labels, 1)
    prev_labels[starts] = 0
    observed = np.eye(4)[2 * prev_labels + labels].reshape(-1, 2, 2)

    parameters = np.zeros(len(encoded.dictionary) + 4 * joint_kinds)
    weights = parameters[: -4 * joint_kinds]
    transitions = parameters[-4 * joint_kinds :].reshape(-1, 2, 2)
    step_sizes = np.full_like(parameters, 0.05)
    prev_signs = 0
    type_one_hot = np.eye(joint_kinds)[type_ids].T
    for _ in range(iterations):
        scores = transitions[type_ids]
        scores[:, :, 1] += np.bincount(position_ids, weights[feature_ids], len(labels))[
            :, None
        ]
        residuals = observed - pair_marginals(scores, step_indexes)
        weight_gradient = np.bincount(
            feature_ids, residuals[:, :, 1].sum(axis=1)[position_ids], len(weights)
        )
        signs = np.sign(
            np.append(weight_gradient, type_one_hot @ residuals.reshape(-1, 4))
            - l2 * parameters
        )
        step_sizes = np.minimum(
            step_sizes
            * np.select(
                [signs * prev_signs > 0, signs * prev_signs < 0], [1.2, 0.5], 1
            ),
            1,
        )
        prev_signs = np.where(signs * prev_signs < 0, 0, signs)
        parameters += prev_signs * step_sizes
    return ChainModel(
        dict(zip(encoded.dictionary.to_pylist(), weights.tolist(), strict=True)),
        transitions.tolist(),
    )
