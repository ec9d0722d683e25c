"""Select the blocks of the matrix product that need to be computed.

Each candidate row has one primary group (``home``), keyed by the most frequent column in its prefix so that
near-duplicates are grouped together. It is also a secondary member of each group with a more frequent key that
passes the size bounds. Any two similar rows therefore share a group that is primary for at least one of them,
without the need to enumerate pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.jaccard.similarity import Similarity
from tallyfold.llm.joins import build_salted_lookup
from tallyfold.workspace import materialize, staged

_SHINGLES_PER_ROW = 1024


def _find_candidates(
    rows: DataFrame, shared_columns: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return rows that share enough prefix ``columns`` with other rows, along with their primary group (``home``)."""
    entries = rows.selectExpr("doc_id", "size", "explode(prefix) AS column")
    shared_entries = build_salted_lookup(shared_columns, "column").join(
        entries, counts=shared_columns
    )
    aggregated = shared_entries.groupBy("doc_id", "size").agg(
        F.collect_list("column").alias("columns"),
        F.max(F.struct("count", "column")).alias("home"),
    )
    return aggregated.filter(
        similarity.may_link(F.size("columns"), F.col("size"), F.lit(1), F.lit(2**62))
    )


def _match_candidates_to_groups(
    candidates: DataFrame, shared_columns: DataFrame, similarity: Similarity
) -> DataFrame:
    """Count the prefix columns each candidate shares with each group, keeping the pairs that meet the size bound."""
    entries = candidates.selectExpr(
        "doc_id", "size", "home", "explode(columns) AS column"
    )
    grouped = entries.groupBy("column", F.col("home").alias("group"))
    size_ranges = grouped.agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    joined = build_salted_lookup(size_ranges, "column").join(
        entries, where=F.expr("group > home"), counts=shared_columns
    )
    overlaps = joined.groupBy("group", "doc_id", "size").agg(
        F.count("*").alias("shared"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
    )
    return overlaps.filter(
        similarity.may_link(*map(F.col, ("shared", "size", "smallest", "largest")))
    )


def seats(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Return group memberships: ``group``, ``doc_id``, ``size`` and ``is_home`` (true for the primary group)."""
    frequencies = rows.selectExpr("explode(prefix) AS column").groupBy("column").count()
    with staged(frequencies.filter("count > 1")) as columns, staged(
        _find_candidates(rows, columns, similarity)
    ) as candidates:
        primary = candidates.selectExpr(
            "home AS group", "doc_id", "size", "true AS is_home"
        )
        secondary = _match_candidates_to_groups(
            candidates, columns, similarity
        ).selectExpr("group", "doc_id", "size", "false AS is_home")
        return materialize(primary.union(secondary), "block-seats")


def assign_tiles(factors: DataFrame, texts: DataFrame, block_rows: int) -> DataFrame:
    """Assign the rows of each ``product`` to tiles and join in their texts.

    ``factors`` has ``product``, ``is_left``, ``is_right``, ``doc_id`` and ``size``. Each side is hash-partitioned into
    blocks of about ``block_rows`` rows, with long rows weighted as several. A ``tile`` pairs a left block with a right
    block, so its size is independent of the group size. A row in both blocks appears in the tile only once.
    """
    weight = F.greatest(F.lit(1), F.col("size") / _SHINGLES_PER_ROW)
    shapes = factors.groupBy("product").agg(
        F.ceil(F.sum(F.when(F.col("is_left"), weight)) / block_rows).alias(
            "left_blocks"
        ),
        F.ceil(F.sum(F.when(F.col("is_right"), weight)) / block_rows).alias(
            "right_blocks"
        ),
        F.expr("min(doc_id) < max(doc_id) AS has_pair"),
        F.count("*").alias("count"),
    )
    shapes = materialize(
        shapes.filter("has_pair AND left_blocks > 0 AND right_blocks > 0"),
        "block-shapes",
    )
    joined = (
        build_salted_lookup(shapes, "product")
        .join(factors, counts=shapes)
        .join(texts, "doc_id")
    )
    tile_ids_expr = """array_union(
        if(is_left, sequence(left_block * right_blocks, (left_block + 1) * right_blocks - 1), array()),
        if(is_right, sequence(right_block, left_blocks * right_blocks - 1, right_blocks), array())
    )"""
    block_id_exprs = (
        f"pmod(xxhash64(doc_id), {side}_blocks) AS {side}_block"
        for side in ("left", "right")
    )
    tiled = joined.selectExpr("*", *block_id_exprs).withColumn(
        "tile", F.explode(F.expr(tile_ids_expr))
    )
    return tiled.selectExpr(
        "product",
        "tile",
        "is_left AND tile div right_blocks = left_block AS is_left",
        "is_right AND tile % right_blocks = right_block AS is_right",
        "doc_id",
        "text",
    )
