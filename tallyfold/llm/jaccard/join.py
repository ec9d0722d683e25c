"""Find similar document pairs, cluster them into connected components and drop near-duplicates."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import pack_columns, unpack_columns
from tallyfold.llm.hashing import small_batches
from tallyfold.llm.jaccard import blocks, matrix
from tallyfold.llm.jaccard.product import find_tile_edges, find_tile_components
from tallyfold.llm.jaccard.similarity import Similarity
from tallyfold.llm.joins import KeyFilter, join_with_prefilter, build_salted_lookup
from tallyfold.operators.components import label_components
from tallyfold.operators.skew import LookupTable
from tallyfold.workspace import materialize, staged

BLOCK_ROWS = 256

_PIVOTS_PER_GROUP = 16


@dataclass(frozen=True)
class _JoinTables:
    """Materialized join inputs: all row signatures, distinct rows, group memberships and the members' texts."""

    signed: DataFrame
    rows: DataFrame
    seats: DataFrame
    texts: DataFrame

    def members(self, labelled_rows: DataFrame, label_col: str) -> DataFrame:
        """Propagate each distinct row's ``label_col`` to its duplicates. Unmatched rows default to their own id."""
        labels = materialize(
            labelled_rows.select("fingerprint", "count", label_col), "set-labels"
        )
        joined = build_salted_lookup(labels, "fingerprint").join(
            self.signed.filter("size > 0"), "left", counts=labels
        )
        all_rows = joined.unionByName(
            self.signed.filter("size = 0"), allowMissingColumns=True
        )
        label_expr = (
            f"if(doc_id IS NULL, NULL, coalesce({label_col}, doc_id)) AS {label_col}"
        )
        return materialize(
            all_rows.selectExpr("doc_id", "bigint(size) AS n_shingles", label_expr),
            "set-members",
        )


@contextmanager
def _stage_join_tables(
    docs: DataFrame, similarity: Similarity
) -> Iterator[_JoinTables]:
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with (
        small_batches(docs.sparkSession),
        staged(matrix.compute_signatures(docs, similarity)) as signatures,
        matrix.distinct_rows(signatures) as rows,
    ):
        memberships = blocks.seats(rows, similarity)
        with staged(
            KeyFilter(memberships, "doc_id").suspects(docs).distinct()
        ) as texts:
            yield _JoinTables(signatures, rows, memberships, texts)


def _build_factors(memberships: DataFrame, *conditions: tuple[str, str]) -> DataFrame:
    """Build one product per group for each pair of SQL conditions, which select its left and right rows."""
    stack_args = ", ".join(
        f"{part}, {left}, {right}" for part, (left, right) in enumerate(conditions)
    )
    stack_expr = f"stack({len(conditions)}, {stack_args}) AS (part, is_left, is_right)"
    selected = memberships.selectExpr("*", stack_expr).filter("is_left OR is_right")
    return selected.selectExpr(
        "struct(group, part) AS product", "is_left", "is_right", "doc_id", "size"
    )


def _mark_connected_members(
    tables: _JoinTables, similarity: Similarity, block_rows: int
) -> DataFrame:
    """Return group memberships with ``is_settled`` set for members of large groups already known to be connected.

    A group spanning more than one block is first compared against a few pivot rows. In a large cluster of
    near-duplicates this connects almost all rows in linear time, and further edges among them cannot change the
    components.
    """
    group_sizes = tables.seats.groupBy("group").agg(
        F.count("*").alias("count"), F.count_if("is_home").alias("at_home")
    )
    group_sizes = materialize(
        group_sizes.filter(F.col("at_home") > block_rows), "crowded-groups"
    )
    large_groups = LookupTable(group_sizes, ["group"])
    if large_groups.is_empty:
        return tables.seats.withColumn("is_settled", F.lit(False))

    is_pivot = f"is_home AND pmod(hash(doc_id), at_home) < {_PIVOTS_PER_GROUP}"
    factors = _build_factors(
        large_groups.join(tables.seats, counts=group_sizes), (is_pivot, "true")
    )
    components = find_tile_components(
        blocks.assign_tiles(factors, tables.texts, block_rows), similarity
    )
    components = materialize(
        components.select("product.group", "doc_id", "lead"), "pivot-stars"
    )
    dominant_roots = LookupTable(
        components.groupBy("group").agg(F.mode("lead", True).alias("lead")),
        ["group", "lead"],
    )
    joined = tables.seats.join(
        dominant_roots.join(components).distinct(), ["group", "doc_id"], "left"
    )
    return materialize(
        joined.withColumn("is_settled", F.isnotnull("lead")), "settled-seats"
    )


def similarity_classes(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Null, empty and blank texts have no shingles and form singleton components. Texts are never truncated, and the
    similarity threshold is inclusive. Rows that contain words and share an id belong to the same component. Rows
    with a null id match nothing and get a null ``component_id``. Empty input yields empty output. ``block_rows``
    controls task size and does not affect the result.
    """
    with _stage_join_tables(docs, similarity) as tables:
        memberships = _mark_connected_members(tables, similarity, block_rows)
        conditions = ("is_home AND NOT is_settled", "true"), (
            "is_home AND is_settled",
            "NOT (is_home OR is_settled)",
        )
        components = find_tile_components(
            blocks.assign_tiles(
                _build_factors(memberships, *conditions), tables.texts, block_rows
            ),
            similarity,
        )
        components = components.unionByName(
            memberships.filter("is_settled"), allowMissingColumns=True
        )
        edges = components.selectExpr("doc_id AS source", "lead AS target")
        return tables.members(
            label_components(tables.rows, "doc_id", edges, "component_id"),
            "component_id",
        )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), block_rows: int = BLOCK_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to their representatives.

    Documents with identical shingle sets are represented by their smallest id. Each pair has two representatives,
    ``doc_id`` and the larger ``other_id``, and their ``jaccard`` similarity. The mapping has ``doc_id``,
    ``n_shingles`` and ``representative_id``. Edge cases are handled as in ``similarity_classes``, which is far
    cheaper for large near-duplicate clusters because the number of pairs is quadratic in the cluster size.
    """
    with _stage_join_tables(docs, similarity) as tables:
        tiles = blocks.assign_tiles(
            _build_factors(tables.seats, ("is_home", "true")), tables.texts, block_rows
        )
        pairs = (
            find_tile_edges(tiles, similarity)
            .groupBy("doc_id", "other_id")
            .agg(F.max("jaccard").alias("jaccard"))
        )
        representatives = tables.rows.withColumnRenamed("doc_id", "representative_id")
        return materialize(pairs, "similar-pairs"), tables.members(
            representatives, "representative_id"
        )


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose id is the smallest in its ``similarity_classes`` component.

    Rows with the same id and text are deduplicated. Rows with a null id have no component and are otherwise kept.
    """
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id"))
    id_stats = components.groupBy(join_key.alias("name")).agg(
        F.count("*").alias("count"), F.expr("every(doc_id <=> component_id) AS stays")
    )
    duplicate_ids = materialize(
        id_stats.filter("count > 1 OR NOT stays"), "duplicate-ids"
    )
    rows = pack_columns(docs, name=join_key)
    unique_rows = join_with_prefilter(rows, duplicate_ids, "name", "left_anti")
    repeated_ids = duplicate_ids.filter("stays")
    if repeated_ids.isEmpty():
        return unpack_columns(unique_rows)
    grouped = join_with_prefilter(rows, repeated_ids, "name", "left_semi").groupBy(
        F.struct("name", F.md5("row.text"))
    )
    return unpack_columns(unique_rows).union(
        unpack_columns(
            grouped.agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
        )
    )
