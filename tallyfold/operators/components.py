"""Connected components of a graph given as a DataFrame of edges.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of edges never increases, and the number of iterations grows
with the logarithm of a component's size rather than with its diameter.

A *link* is a directed edge from a ``node`` to a smaller ``root``.
"""

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.skew import with_group_aggregates
from tallyfold.workspace import IterationCheckpoint

_ARROW_BATCHES_PER_CHUNK = 20


def _compress_paths(links: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Run union-find on each bounded chunk of the sorted links, replacing it with stars that connect the same nodes.

    This is only an optimization to reduce iterations. It helps most when adjacent nodes have ids that sort close
    together, as geohash cells do.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parents = {}

        def find_root(key: tuple) -> tuple:
            while key in parents:
                parent = parents[key]
                parents[key] = parents.get(parent, parent)
                key = parent
            return key

        for chunk in map(
            pa.Table.from_batches, itertools.batched(batches, _ARROW_BATCHES_PER_CHUNK)
        ):
            parents.clear()
            for *scope_values, root, node in zip(
                *chunk.to_pydict().values(), strict=True
            ):
                smaller, larger = sorted(
                    (find_root((*scope_values, root)), find_root((*scope_values, node)))
                )
                if smaller != larger:
                    parents[larger] = smaller
            star_links = [(*find_root(key), key[-1]) for key in parents]
            yield pa.record_batch(
                list(zip(*star_links, strict=True)), schema=chunk.schema
            )

    sorted_links = (
        links.select(*scope_cols, "root", "node")
        .distinct()
        .orderBy(*scope_cols, "root", "node")
    )
    return sorted_links.mapInArrow(compress_partition, sorted_links.schema)


def _large_star(links: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = links.selectExpr(
        *scope_cols, "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    with_min = with_group_aggregates(
        symmetric_edges,
        [*scope_cols, "centre"],
        "neighbour",
        smallest=(F.min, F.least("centre", "neighbour")),
    )
    return with_min.filter("neighbour > centre").selectExpr(
        *scope_cols, "neighbour AS node", "smallest AS root"
    )


def _small_star(links: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(
        links, [*scope_cols, "node"], "root", smallest=(F.min, "root")
    )
    return with_min.selectExpr(
        *scope_cols, "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(links: DataFrame, scope_cols: Sequence[str]) -> bool:
    """Return whether every node is either a root or has exactly one link, to its root."""
    endpoints = links.selectExpr(
        *scope_cols, "stack(2, node, true, root, false) AS (member, has_root)"
    )
    return (
        endpoints.groupBy(*scope_cols, "member")
        .agg(F.expr("any(has_root) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def find_component_roots(edges: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` of the ``source``-``target`` edges to its ``root``, the smallest node in its component.

    Roots have no row of their own. Components are computed separately for each group of ``scope_cols`` values.
    """
    links = edges.filter("source != target").selectExpr(
        *scope_cols, "greatest(source, target) AS node", "least(source, target) AS root"
    )
    checkpoint = IterationCheckpoint()
    links = checkpoint.advance(_compress_paths(links, scope_cols))
    while not _is_star_forest(links, scope_cols):
        links = checkpoint.advance(
            _small_star(_large_star(links, scope_cols).distinct(), scope_cols)
        )
    return links


def label_components(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    label_col: str,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``label_col``, holding the smallest node in each node's component. ``nodes`` must be distinct."""
    # Force a sort-merge join: the roots table may have a row for nearly every node, so it must not be broadcast.
    roots = (
        find_component_roots(edges, scope_cols)
        .withColumnRenamed("node", node_col)
        .hint("merge")
    )
    return (
        nodes.join(roots, [*scope_cols, node_col], "left")
        .withColumn(label_col, F.coalesce("root", node_col))
        .drop("root")
    )
