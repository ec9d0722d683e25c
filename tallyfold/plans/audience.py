"""Audience analytics jobs: distinct users, frequent targets, identity stitching and traffic forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import times
from tallyfold.operators import forecast
from tallyfold.operators.components import label_components
from tallyfold.operators.events import (
    assign_time_buckets,
    with_arrival_day,
    filter_has_project,
)
from tallyfold.operators.skew import with_group_aggregates
from tallyfold.plans import inputs
from tallyfold.sinks.tables import write_and_read_back, write_table
from tallyfold.sources.tables import load
from tallyfold.workspace import materialize, new_temp_path

# HLL sketches with 2 ** 12 registers take at most about 2 kB and have a standard error of 1.6%.
SKETCH_LG_K = 12
TRAILING_HOURS = 24
FREQUENT_THRESHOLD_PERCENT = 2


def _user_sketch() -> Column:
    return F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("user_sketch")


def _merged_user_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("user_sketch"))


def _load_signed_in_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_time_buckets(filter_has_project(inputs.feed(spark, data_dir))).filter(
        "user_id IS NOT NULL"
    )


def distinct_merge_levels(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an HLL sketch of users per bucket, and merge them into hourly, daily and overall distinct counts.

    Distinct counts are not additive, but ``sketches`` can be merged without rescanning the events. Returns
    one row per project, grain and period.
    """
    output = output or new_temp_path(spark, "user-sketches")
    sketches = (
        _load_signed_in_events(spark, data_dir)
        .groupBy("project_id", "bucket_start")
        .agg(_user_sketch())
    )
    bucket_start = F.col("bucket_start")
    period_starts = {
        "hour": times.hour_start(bucket_start),
        "day": times.period_start(bucket_start, times.DAY),
        "all": F.lit(None).cast("timestamp_ntz"),
    }
    return (
        write_and_read_back(sketches, f"{output}/sketches")
        .withColumns(period_starts)
        .unpivot(
            ["project_id", "user_sketch"], list(period_starts), "grain", "period_start"
        )
        .groupBy("project_id", "grain", "period_start")
        .agg(F.count("*").alias("buckets"), _merged_user_estimate().alias("users"))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's distinct users over the trailing 24 hours, for every hour with activity.

    Unlike a daily count, this does not reset at midnight. Events are aggregated into hourly sketches first,
    so only the sketches are replicated across the sliding windows.
    """
    hour = times.period_number(F.col("event_time"), times.HOUR).alias("hour")
    hourly = (
        _load_signed_in_events(spark, data_dir)
        .groupBy("project_id", hour)
        .agg(F.count("*").alias("events"), _user_sketch())
    )
    window_end = times.from_epoch_seconds((F.col("hour") + F.col("age")) * times.HOUR)
    return (
        hourly.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(TRAILING_HOURS - 1)))
        )
        .groupBy("project_id", window_end.alias("hour_start"))
        .agg(
            F.sum("events").alias("events_24h"),
            _merged_user_estimate().alias("users_24h"),
            F.min("age").alias("age"),
        )
        .filter("age = 0")
        .drop("age")
    )


def frequent_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the targets that account for at least 2% of a project's daily events; roll-ups only count targets.

    Returns one row per project, arrival day and frequent target. The target's count and the daily total are
    both exact.
    """
    group_keys = ["project_id", "arrival_day"]
    events = with_arrival_day(
        filter_has_project(load(spark, data_dir, "app_events")).filter(
            "target_id IS NOT NULL"
        )
    )
    counts = events.groupBy(*group_keys, "target_id").agg(
        F.count("*").alias("estimated_events")
    )
    return (
        with_group_aggregates(
            counts, group_keys, "target_id", day_events=(F.sum, "estimated_events")
        )
        .filter(f"100 * estimated_events >= {FREQUENT_THRESHOLD_PERCENT} * day_events")
        .select(*group_keys, "target_id", "day_events", "estimated_events")
    )


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group a project's installations into connected components, linked by the users who sign in on them.

    A component ties together signed-in and anonymous activity across devices. Returns one row per
    installation, with its component's id (``circle_id``) and size.

    Each user is represented by their minimum installation id, the anchor. The graph then contains only
    installations, with one edge per sign-in pair even for an account shared by thousands of devices.
    """
    node_keys = ["project_id", "installation_id"]
    pairs = (
        load(spark, data_dir, "app_events")
        .select(*node_keys, "user_id")
        .dropna(subset=node_keys)
        .distinct()
    )
    pairs = materialize(pairs, "sign-ins")
    signed_in = pairs.filter("user_id IS NOT NULL")
    user_keys = ["project_id", "user_id"]
    anchored = with_group_aggregates(
        signed_in, user_keys, "installation_id", target=(F.min, "installation_id")
    )
    anchored = materialize(anchored, "anchored-sign-ins")

    installations = (
        anchored.unionByName(pairs.filter("user_id IS NULL"), allowMissingColumns=True)
        .groupBy(node_keys)
        .agg(F.expr("count_if(installation_id = target)").alias("anchored_users"))
    )
    edges = anchored.withColumnRenamed("installation_id", "source")
    components = label_components(
        installations, "installation_id", edges, "circle_id", ["project_id"]
    )
    return with_group_aggregates(
        components,
        ["project_id", "circle_id"],
        "installation_id",
        installations=(F.sum, F.lit(1)),
        users=(F.sum, "anchored_users"),
    ).select(*node_keys, "circle_id", "installations", "users")


def traffic_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the last arrival day's hourly volumes from earlier days, and compare them with the actuals.

    Writes the ``model``, the ``forecast``, and the ``errors`` of the model and of a flat-average baseline.
    """
    output = output or new_temp_path(spark, "forecast")
    events = load(spark, data_dir, "app_events")
    day_start = inputs.get_last_day_start(events)
    is_held_out = F.col("arrived_at") >= day_start
    model = write_and_read_back(
        forecast.fit(events.filter(~is_held_out)), f"{output}/model"
    )
    scored = write_and_read_back(
        forecast.score(model, events.filter(is_held_out), day_start),
        f"{output}/forecast",
    )
    write_table(forecast.sum_absolute_errors(scored), f"{output}/errors")
    return scored.drop("baseline_events")
