"""Day-ahead forecasts of each project's hourly volume: its mean daily volume, distributed by its hourly profile."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.events import with_arrival_day, filter_has_project
from tallyfold.workspace import materialize

HOURS = 24
# Prior strength: a project's own hourly profile outweighs the global one once it has more events than this.
PRIOR_EVENTS = 500


def fit(events: DataFrame, prior_events: int = PRIOR_EVENTS) -> DataFrame:
    """Return ``predicted_events`` and a uniform ``baseline_events`` per ``project_id`` and ``hour`` of the day.

    Hourly counts are noisy for low-volume projects, so each project's profile is shrunk towards the global one.
    """
    counts = (
        with_arrival_day(events)
        .groupBy("project_id", "arrival_day", F.hour("arrived_at").alias("hour"))
        .count()
    )
    counts = materialize(counts, "hourly-volumes")
    num_days, global_total = counts.agg(
        F.count_distinct("arrival_day"), F.sum("count")
    ).collect()[0]
    global_counts = dict(counts.groupBy("hour").agg(F.sum("count")).collect())
    global_shares = [
        global_counts.get(hour, 0) / (global_total or 1) for hour in range(HOURS)
    ]

    project_counts = filter_has_project(counts)
    hour_grid = (
        project_counts.select("project_id")
        .distinct()
        .withColumn("hour", F.explode(F.lit(list(range(HOURS)))))
    )
    hourly_counts = (
        hour_grid.unionByName(project_counts, allowMissingColumns=True)
        .groupBy("project_id", "hour")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("events"))
    )
    project_total = F.sum("events").over(Window.partitionBy("project_id"))
    share = (F.col("events") + prior_events * F.get(F.lit(global_shares), "hour")) / (
        project_total + prior_events
    )
    day_mean = project_total / max(num_days, 1)
    return hourly_counts.select(
        "project_id",
        "hour",
        (day_mean * share).alias("predicted_events"),
        (day_mean / HOURS).alias("baseline_events"),
    )


def score(model: DataFrame, events: DataFrame, day_start: Column) -> DataFrame:
    """Join the forecast for the 24 hours starting at ``day_start`` with that day's ``actual_events``."""
    actual_counts = events.groupBy(
        "project_id", F.hour("arrived_at").alias("hour")
    ).count()
    return model.join(actual_counts, ["project_id", "hour"], "left").select(
        "project_id",
        (day_start + F.expr("hour * INTERVAL 1 HOUR")).alias("hour_start"),
        F.coalesce("count", F.lit(0)).alias("actual_events"),
        "predicted_events",
        "baseline_events",
    )


def sum_absolute_errors(scored: DataFrame) -> DataFrame:
    """Sum the absolute model and baseline errors per project, with a grand total under a null ``project_id``."""
    return scored.rollup("project_id").agg(
        F.sum("actual_events").alias("actual_events"),
        F.expr("sum(abs(actual_events - predicted_events))").alias("model_error"),
        F.expr("sum(abs(actual_events - baseline_events))").alias("baseline_error"),
    )
