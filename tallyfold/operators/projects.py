"""Route events to configured projects and validate each project's metric configuration."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.fields import METADATA_PREFIX
from tallyfold.functions.statistics import KNOWN_AGGREGATIONS
from tallyfold.operators.skew import LookupTable

_MAX_IN_LIST_IDS = 256

# Pairs each ``metrics`` entry with its flattened source field. The entry's ``field_type`` is ignored.
_METRIC_REQUESTS_SQL = f"""transform(coalesce(metrics, array()), entry -> struct(
    entry.field_name AS field_name,
    entry.aggregation_type AS aggregation_type,
    '{METADATA_PREFIX}' || entry.field_name AS source_field
))"""

_METRIC_ERROR_SQL = f"""CASE
    WHEN coalesce(request.field_name, '') = '' THEN 'no_field'
    WHEN coalesce(request.aggregation_type, '') NOT IN {KNOWN_AGGREGATIONS} THEN 'unknown_aggregation'
END"""


def validate_metrics(projects: DataFrame) -> DataFrame:
    """Return one row per configured metric with its ``status``. A project with no metrics gets a row at position 0."""
    status_sql = f"""CASE
        WHEN index IS NULL THEN 'no_metrics'
        ELSE coalesce({_METRIC_ERROR_SQL}, if(array_position(requests, request) <= index, 'repeated', 'ok'))
    END"""
    return (
        projects.withColumn("requests", F.expr(_METRIC_REQUESTS_SQL))
        .select("*", F.posexplode_outer("requests").alias("index", "request"))
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "project_id",
            "coalesce(index + 1, 0) AS metric_position",
            "project_name",
            "request.field_name",
            "request.aggregation_type",
            "if(status = 'ok', request.source_field, NULL) AS source_field",
            "status",
        )
    )


class Projects:
    """A lookup over the ``projects`` table that can be joined to any DataFrame with a ``project_id``.

    The following settings can be requested by name and are never null:

    * ``dimension_names``: the project's configured dimension fields.
    * ``metric_keys``: every metadata key referenced by its metrics, including invalid entries.
    * ``valid_metrics``: its distinct valid entries, as ``field_name``, ``aggregation_type`` and ``source_field``.
    """

    _SETTINGS = {
        "dimension_names": "coalesce(dimensions, array())",
        "metric_keys": "array_distinct(array_compact(coalesce(metrics.field_name, array())))",
        "valid_metrics": f"array_distinct(filter({_METRIC_REQUESTS_SQL}, request -> {_METRIC_ERROR_SQL} IS NULL))",
    }

    def __init__(self, projects: DataFrame):
        setting_exprs = (
            f"{expression} AS {name}" for name, expression in self._SETTINGS.items()
        )
        self._lookup = LookupTable(
            projects.selectExpr("project_id", *setting_exprs), ["project_id"]
        )

    def route(self, df: DataFrame, *settings: str) -> DataFrame:
        """Filter to rows of configured projects and add the requested settings as columns."""
        if not settings:
            return self._lookup.join(df, "left_semi")
        return self._lookup.join(df).drop(
            *(name for name in self._SETTINGS if name not in settings)
        )

    def named_fields(self) -> DataFrame:
        """List each project's configured fields, with ``used_as`` set to ``dimension`` or the aggregation type."""
        field_usages_sql = """array_union(
            transform(array_compact(dimension_names), name -> struct(name AS field_name, 'dimension' AS used_as)),
            transform(valid_metrics, each -> struct(each.source_field AS field_name, each.aggregation_type AS used_as))
        )"""
        return self._lookup.rows.selectExpr("project_id", f"inline({field_usages_sql})")

    def mark(self, df: DataFrame) -> DataFrame:
        """Add an ``is_configured`` flag without filtering any rows."""
        joined = self._lookup.join(df, "left")
        return joined.withColumn("is_configured", F.isnotnull("metric_keys")).drop(
            *self._SETTINGS
        )

    @cached_property
    def marker(self) -> Callable[[DataFrame], DataFrame]:
        """A variant of ``mark`` for many small DataFrames.

        With few projects, the IDs are inlined as an IN list, which avoids one broadcast per DataFrame.
        """
        project_ids = [
            row.project_id
            for row in self._lookup.rows.select("project_id").take(_MAX_IN_LIST_IDS + 1)
        ]
        if len(project_ids) > _MAX_IN_LIST_IDS or len(set(project_ids)) < len(
            project_ids
        ):
            return self.mark
        is_configured = F.coalesce(F.col("project_id").isin(project_ids), F.lit(False))
        return lambda df: df.withColumn("is_configured", is_configured)
