"""Per-tile block multiplication of the document-shingle incidence matrix."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfold.llm.hashing import concatenated_ranges
from tallyfold.llm.jaccard.similarity import Similarity

_TILE_KEYS = ("product", "tile")
# One scatter-add costs about as much as this many cells of a dense matrix multiplication.
_DENSE_SPEEDUP = 256
_MAX_CELLS_PER_STEP = 1 << 20


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of every pair of ``left`` and ``right`` shingle sets.

    Each shingle column contributes the outer product of its left and right rows. The few columns that cover much
    of the tile use dense multiplication, and the rest use scatter-add. Both run in chunks to bound memory usage.
    """
    row_indices = np.repeat(
        np.arange(len(left) + len(right)), [len(row) for row in (*left, *right)]
    )
    vocabulary, col_indices = np.unique(
        np.concatenate([*left, *right]), return_inverse=True
    )
    is_left = row_indices < len(left)
    left_counts, right_counts = (
        np.bincount(col_indices[mask], minlength=len(vocabulary))
        for mask in (is_left, ~is_left)
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)

    is_dense = left_counts * right_counts * _DENSE_SPEEDUP > overlaps.size
    chunk_width = max(
        1, min(int(is_dense.sum()), _MAX_CELLS_PER_STEP // sum(overlaps.shape))
    )
    dense_chunk_ids, offsets = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1)[col_indices], chunk_width
    )
    for chunk_id in range(dense_chunk_ids.max(initial=-1) + 1):
        incidence = np.zeros((sum(overlaps.shape), chunk_width), np.float32)
        incidence[
            row_indices[dense_chunk_ids == chunk_id],
            offsets[dense_chunk_ids == chunk_id],
        ] = 1
        overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)

    right_rows = row_indices[~is_left][np.argsort(col_indices[~is_left])] - len(left)
    right_starts = np.cumsum(right_counts) - right_counts
    sparse_entries = np.flatnonzero(is_left & (dense_chunk_ids < 0))
    sparse_chunk_ids = (
        np.cumsum(right_counts[col_indices[sparse_entries]]) // _MAX_CELLS_PER_STEP
    )
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(sparse_chunk_ids)) + 1, len(sparse_entries)]
    ):
        rows = row_indices[sparse_entries[start:stop]]
        columns = col_indices[sparse_entries[start:stop]]
        matched_rows = right_rows[
            concatenated_ranges(right_starts[columns], right_counts[columns])
        ]
        np.add.at(
            overlaps.reshape(-1),
            np.repeat(rows, right_counts[columns]) * len(right) + matched_rows,
            1,
        )
    return overlaps


def _find_similar_pairs(
    tile: pa.Table, similarity: Similarity
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left id, right id and Jaccard similarity of each matching pair, including self-pairs."""
    shingle_sets = list(similarity.shingle_sets(tile["text"].combine_chunks()))
    doc_ids = tile["doc_id"].to_numpy()
    sizes = np.array([*map(len, shingle_sets)])
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    overlaps = overlap_counts(
        [shingle_sets[row] for row in left], [shingle_sets[row] for row in right]
    )
    match_indices = np.nonzero(
        (overlaps > 0) & similarity.is_link(overlaps, sizes[left, None], sizes[right])
    )
    left, right, intersection_sizes = (
        left[match_indices[0]],
        right[match_indices[1]],
        overlaps[match_indices],
    )
    return (
        doc_ids[left],
        doc_ids[right],
        intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes),
    )


def find_tile_edges(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the matching pairs in each tile as ``doc_id`` (the smaller id), ``other_id`` and ``jaccard``."""

    def compute_edges(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _find_similar_pairs(tile, similarity)
        pairs = pa.table(
            {
                "doc_id": np.minimum(left, right),
                "other_id": np.maximum(left, right),
                "jaccard": jaccard,
            }
        )
        return pairs.filter(left != right)

    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        compute_edges, "doc_id long, other_id long, jaccard double"
    )


def find_tile_components(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the connected components of each tile as ``product``, ``doc_id`` and ``lead``.

    Each tile emits at most one row per document. ``lead`` is the component label: the smallest left id reachable
    from the document within the tile.
    """

    def compute_components(tile: pa.Table) -> pa.Table:
        left, right, _ = _find_similar_pairs(tile, similarity)
        doc_ids, edges = np.unique(np.stack([left, right]), return_inverse=True)
        labels = np.full(len(doc_ids), len(doc_ids))
        labels[edges[0]] = edges[0]
        while (labels[edges[0]] != labels[edges[1]]).any():
            np.minimum.at(labels, edges.ravel(), labels[edges[::-1].ravel()])
            labels = labels[labels]
        return pa.table(
            {
                "product": pa.repeat(tile["product"][0], len(doc_ids)),
                "doc_id": doc_ids,
                "lead": doc_ids[labels],
            }
        )

    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        compute_components,
        tiles.selectExpr("product", "doc_id", "doc_id AS lead").schema,
    )
