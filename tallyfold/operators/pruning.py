"""Greedy dimension pruning, so that a rollup has far fewer rows than its input events.

A *candidate* is a row for one of a project's remaining dimensions. It holds the ``field_name`` and its
cardinality (``distinct_texts``), along with the project's ``events``, ``rollup_rows`` and current ``step``.

A *group* is a rollup row. Each of its dimensions is hashed once to 128 bits, and its fingerprint is the
XOR of those hashes and the time bucket's hash. Removing a dimension then takes just one more XOR.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.functions.fields import to_field_entries
from tallyfold.operators.skew import LookupTable
from tallyfold.workspace import IterationCheckpoint, materialize, staged

_NEEDS_PRUNING_SQL = "2 * rollup_rows > events"


def _build_initial_candidates(groups: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Build the candidates for step 0. A project without dimensions gets one candidate with a null name."""
    project_counts = groups.groupBy("project_id").agg(
        F.sum("count").alias("events"), F.count("*").alias("rollup_rows")
    )
    cardinalities = (
        groups.select("project_id", F.inline("dimensions"))
        .selectExpr("project_id", "name AS field_name", "text")
        .unionByName(dimensions, allowMissingColumns=True)
        .groupBy("project_id", "field_name")
        .agg(F.count_distinct("text").alias("distinct_texts"))
    )
    return project_counts.join(cardinalities, "project_id", "left").selectExpr(
        "*", "0 AS step", "string(NULL) AS removed_field"
    )


def _with_fingerprints(groups: DataFrame) -> DataFrame:
    """Compute each group's fingerprint (``high`` and ``low``) and its per-dimension hashes (``parts``)."""
    dimension_hashes_sql = """transform(dimensions, each -> struct(
        each.name AS field_name, xxhash64(0, each) AS high_part, xxhash64(1, each) AS low_part
    )) AS parts"""
    fingerprint_exprs = (
        f"aggregate(parts.{half}_part, xxhash64({seed}, bucket_start), (total, part) -> total ^ part) AS {half}"
        for seed, half in enumerate(("high", "low"))
    )
    return groups.selectExpr(
        "project_id", "bucket_start", dimension_hashes_sql
    ).selectExpr("project_id", "parts", *fingerprint_exprs)


def _choose_dimension_to_drop(groups: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the rows saved by dropping each candidate, and set each project's ``removed_field`` to the best one.

    Dropping a dimension only affects groups that have it: they merge with each other or with a group that lacks it.
    """
    fingerprint_keys = ["project_id", "high", "low"]
    reduced = groups.selectExpr(*fingerprint_keys, "inline(parts)").selectExpr(
        "project_id", "high ^ high_part AS high", "low ^ low_part AS low", "field_name"
    )
    existing = groups.selectExpr(*fingerprint_keys, "true AS exists")
    merged = (
        reduced.groupBy(reduced.columns)
        .count()
        .join(existing, fingerprint_keys, "left")
    )
    savings = merged.groupBy("project_id", "field_name").agg(
        F.expr("sum(count - if(exists, 0, 1)) AS saved")
    )
    scored_candidates = candidates.join(
        savings, ["project_id", "field_name"], "left"
    ).fillna(0, "saved")
    ranking_window = Window.partitionBy("project_id").orderBy(
        F.desc("saved"), F.desc("distinct_texts"), "field_name"
    )
    return scored_candidates.withColumns(
        {
            "removed_field": F.first("field_name").over(ranking_window),
            "rollup_rows": F.col("rollup_rows") - F.first("saved").over(ranking_window),
            "step": F.col("step") + 1,
        }
    ).drop("saved")


def _drop_chosen_dimension(groups: DataFrame, fields_to_drop: LookupTable) -> DataFrame:
    """Return the deduplicated groups of the projects in ``fields_to_drop``, without their ``removed_field``."""
    removed_part = F.expr(
        "get(filter(parts, part -> part.field_name = removed_field), 0)"
    )
    reduced = (
        fields_to_drop.join(groups)
        .withColumn("gone", removed_part)
        .selectExpr(
            "project_id",
            "filter(parts, part -> part.field_name IS DISTINCT FROM removed_field) AS parts",
            "high ^ coalesce(gone.high_part, 0) AS high",
            "low ^ coalesce(gone.low_part, 0) AS low",
        )
    )
    return reduced.distinct()


def prune_dimensions(events: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Drop dimensions one at a time until a project's rollup has at most half as many rows as events.

    ``events`` must have ``project_id``, ``bucket_start`` and ``dimensions`` columns, and the ``dimensions``
    argument lists each ``project_id`` and ``field_name``. Each step drops the dimension whose removal leaves
    the fewest rows, breaking ties by higher cardinality and then by ascending name. Each iteration
    processes all projects together, over a shrinking set of groups.

    Returns one row per project and ``step``, where step 0 is the unpruned rollup.
    """
    group_counts = events.groupBy("project_id", "bucket_start", "dimensions").count()
    with staged(
        group_counts.withColumn("dimensions", to_field_entries("dimensions"))
    ) as groups:
        steps = [
            materialize(_build_initial_candidates(groups, dimensions), "pruning-step")
        ]
        remaining_groups, checkpoint = _with_fingerprints(groups), IterationCheckpoint()
        while True:
            candidates = steps[-1].filter(
                f"{_NEEDS_PRUNING_SQL} AND field_name IS DISTINCT FROM removed_field"
            )
            fields_to_drop = LookupTable(
                candidates.select("project_id", "removed_field").distinct(),
                ["project_id"],
            )
            if fields_to_drop.is_empty:
                break
            remaining_groups = checkpoint.advance(
                _drop_chosen_dimension(remaining_groups, fields_to_drop)
            )
            steps.append(
                materialize(
                    _choose_dimension_to_drop(remaining_groups, candidates),
                    "pruning-step",
                )
            )
    return (
        reduce(DataFrame.unionByName, steps)
        .groupBy("project_id", "step", "removed_field")
        .agg(
            F.expr(
                "int(count_if(field_name IS DISTINCT FROM removed_field)) AS dimensions_left"
            ),
            F.max("rollup_rows").alias("rollup_rows"),
        )
    )
