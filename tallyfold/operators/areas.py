"""Density-based spatial grouping of events: adaptive geohash cells, connected regions and k-means clusters."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions import geohash, sphere
from tallyfold.operators.components import label_components
from tallyfold.operators.skew import LookupTable, with_group_aggregates
from tallyfold.workspace import cached, materialize

Vector = tuple[float, float, float]

_CELL_BITS = 5 * geohash.DEFAULT_LENGTH // 2
_SEED_CELL_LENGTH = 2


def build_adaptive_cells(
    events: DataFrame, max_length: int, min_events: int = 20, min_percent: int = 1
) -> DataFrame:
    """Split each project's geohash cells until none is crowded or ``max_length`` is reached.

    A cell is crowded if it has more than ``min_events`` events and more than ``min_percent`` of its project's total.
    A parent has at least as many events as its child, so no iteration is needed: all levels are counted at once,
    and a cell is a leaf if its parent is crowded and it cannot be split itself.
    """
    base_counts = materialize(
        events.groupBy("project_id", "geohash").count(), "finest-cells"
    )
    totals = LookupTable(
        base_counts.groupBy("project_id").agg(F.sum("count").alias("total")),
        ["project_id"],
    )
    level_counts = (
        base_counts.withColumn(
            "geohash_length", F.explode(F.sequence(F.lit(1), F.lit(max_length)))
        )
        .groupBy(
            "project_id",
            F.left("geohash", "geohash_length").alias("cell"),
            "geohash_length",
        )
        .agg(F.sum("count").alias("events"))
    )
    # Each window partition holds at most 32 sibling cells.
    sibling_window = Window.partitionBy(
        "project_id", F.expr("left(cell, geohash_length - 1)")
    )
    cells = totals.join(
        level_counts.withColumn("parent_events", F.sum("events").over(sibling_window))
    )

    def is_crowded(count_col: str) -> Column:
        return F.expr(
            f"{count_col} > {min_events} AND 100 * {count_col} > {min_percent} * total"
        )

    return (
        cells.withColumns(
            {
                "crowded": is_crowded("events"),
                "parent_crowded": is_crowded("parent_events"),
            }
        )
        .filter(
            f"(geohash_length = 1 OR parent_crowded) AND (geohash_length = {max_length} OR NOT crowded)"
        )
        .select("project_id", "cell", "geohash_length", "events", "crowded")
    )


def connect_cells(cells: DataFrame) -> DataFrame:
    """Group distinct six-character geohash cells, each with an ``events`` count, into connected regions.

    Cells are adjacent if they share an edge or a corner, including across the antimeridian. Adjacency is
    symmetric, so each cell only needs to look up four of its eight neighbours by grid position.
    """
    latitude, longitude = geohash.centre(F.col("cell"), geohash.DEFAULT_LENGTH)
    position = {
        "x": geohash.grid_index(longitude, 180, _CELL_BITS),
        "y": geohash.grid_index(latitude, 90, _CELL_BITS),
    }
    grid_cells = materialize(cells.withColumns(position), "cells")
    neighbours = grid_cells.selectExpr(
        "*", "stack(4, 0, 1, 1, 1, 1, 0, 1, -1) AS (east, north)"
    ).selectExpr(
        "cell AS source", f"(x + east) % {1 << _CELL_BITS} AS x", "y + north AS y"
    )
    edges = neighbours.join(
        grid_cells.selectExpr("cell AS target", "x", "y"), ["x", "y"]
    )
    labelled_cells = label_components(
        grid_cells.drop("x", "y"), "cell", edges, "region_id"
    )
    return with_group_aggregates(
        labelled_cells,
        ["region_id"],
        "cell",
        region_cells=(F.sum, F.lit(1)),
        region_events=(F.sum, "events"),
    )


def nearest_centre(centres: list[Vector]) -> Column:
    """Return the index of the centre nearest to a row's unit vector ``x``, ``y``, ``z``. Ties go to the first."""
    similarities = F.array(
        *(F.expr(f"x * {x!r}D + y * {y!r}D + z * {z!r}D") for x, y, z in centres)
    )
    return (F.array_position(similarities, F.array_max(similarities)) - 1).cast("int")


def _normalize_vector(vector: Vector, fallback: Vector) -> Vector:
    norm = math.hypot(*vector)
    return tuple(component / norm for component in vector) if norm else fallback


def learn_centres(
    events: DataFrame, k: int, max_iterations: int = 20, tolerance: float = 0.005
) -> list[Vector]:
    """Run spherical k-means on ``latitude`` and ``longitude`` and return at most ``k`` centres as unit vectors.

    Centres are seeded from the two-character geohash cells with the most events, and the cost never increases.
    Each iteration is one aggregation over the distinct positions that returns a row per centre. Iteration stops
    once the relative cost improvement falls below ``tolerance``. Centres of empty clusters are dropped.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    point_counts = (
        events.groupBy(latitude, longitude)
        .count()
        .withColumns(sphere.unit_vector(latitude, longitude))
    )
    weighted_sums = [F.expr(f"sum({axis} * count)") for axis in "xyz"]
    with cached(point_counts) as points:
        seeds = (
            points.groupBy(
                geohash.encode(latitude, longitude, _SEED_CELL_LENGTH).alias("cell")
            )
            .agg(F.sum("count").alias("events"))
            .orderBy(F.desc("events"), "cell")
            .limit(k)
            .select(
                *sphere.unit_vector(
                    *geohash.centre(F.col("cell"), _SEED_CELL_LENGTH)
                ).values()
            )
        )
        centres, non_empty_centres, previous_cost = (
            [tuple(seed) for seed in seeds.collect()],
            [],
            math.inf,
        )
        for _ in range(max_iterations if centres else 0):
            clusters = sorted(
                points.groupBy(nearest_centre(centres))
                .agg(F.sum("count"), *weighted_sums)
                .collect()
            )
            non_empty_centres = [centres[index] for index, *_ in clusters]
            cost = sum(
                2 * (weight - math.sumprod(centres[index], xyz_sum))
                for index, weight, *xyz_sum in clusters
            )
            if cost >= (1 - tolerance) * previous_cost:
                break
            centres = [
                _normalize_vector(xyz_sum, centres[index])
                for index, _, *xyz_sum in clusters
            ]
            previous_cost = cost
    return non_empty_centres
