"""Operators for the partial rollup store, which has one row per metric and may hold duplicates from batch replays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions import times
from tallyfold.functions.numbers import finite_or_null
from tallyfold.functions.statistics import merge_summaries
from tallyfold.operators.rollup import metric_rows

# Maps the store's dimension columns, other than geohash, to their source fields.
STORED_DIMENSIONS = {"event_type": "EventType", "platform": "Device_Platform"}

_MEASURES = ("min_value", "max_value", "avg_value", "sum_value")


def to_stored_rollups(documents: DataFrame) -> DataFrame:
    """Convert nested documents to a ``stored_rollups`` table, aggregating over the dimensions it does not store."""
    dimensions = [
        F.expr(
            f"map_from_arrays(dimensions.name, dimensions.text)['{field}'] AS {column}"
        )
        for column, field in STORED_DIMENSIONS.items()
    ]
    group_columns = ["batch_start", "project_id", "bucket_start", "geohash"]
    return (
        metric_rows(documents, *group_columns, *dimensions)
        .groupBy(*group_columns, *STORED_DIMENSIONS, "metric")
        .agg(*merge_summaries())
        .select(F.monotonically_increasing_id().alias("row_id"), "*")
    )


def deduplicate_rollups(rollups: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``row_id``, keeping the smallest ID and the row count as ``copies``."""
    content_columns = [column for column in rollups.columns if column != "row_id"]
    normalized = rollups.withColumns(
        {column: finite_or_null(F.col(column)) for column in _MEASURES}
    )
    return normalized.groupBy(content_columns).agg(
        F.min("row_id").alias("row_id"), F.count("*").alias("copies")
    )


def with_content_id(rollups: DataFrame) -> DataFrame:
    """Add ``content_id``, a hash of all columns except ``row_id``, which a row shares only with its duplicates."""
    content_columns = [
        finite_or_null(F.col(name)) if name in _MEASURES else name
        for name in rollups.columns
        if name != "row_id"
    ]
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return rollups.withColumn(
        "content_id",
        F.unhex(F.sha2(F.to_json(F.struct(*content_columns), json_options), 256)),
    )


def get_batch_period_range(rollups: DataFrame, period_seconds: int) -> tuple[int, int]:
    """Return the period numbers of the earliest and latest ``batch_start``, for periods of ``period_seconds``."""
    bounds = [
        times.period_number(agg_fn("batch_start"), period_seconds)
        for agg_fn in (F.min, F.max)
    ]
    first_period, last_period = rollups.agg(*bounds).collect()[0]
    return first_period or 0, last_period or 0


def build_hourly_series(rollups: DataFrame, metric: str) -> DataFrame:
    """Return a metric's statistics per project and ``hour_start``, gap-filled over the stored batches' time range."""
    first_hour, last_hour = get_batch_period_range(rollups, times.HOUR)
    deduplicated = deduplicate_rollups(rollups.filter(F.col("metric") == metric))
    with_hour = deduplicated.withColumn(
        "hour", times.period_number(F.col("bucket_start"), times.HOUR)
    )
    hour_spine = (
        rollups.select("project_id")
        .distinct()
        .selectExpr(
            "project_id",
            f"explode(sequence({first_hour}L, {last_hour}L)) AS hour",
            "0L AS value_count",
        )
    )
    return (
        with_hour.filter(F.col("hour").between(first_hour, last_hour))
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(
            "project_id",
            times.from_epoch_seconds(F.col("hour") * times.HOUR).alias("hour_start"),
        )
        .agg(*merge_summaries())
    )
