import random
from collections import Counter
from datetime import datetime, time, timedelta

import pyarrow.parquet as pq
import pytest

from tallyfold.plans import audience
from tests import odd_rows, plain
from tests.dataset import (
    Dataset,
    assert_job_matches_sql,
    assert_close_estimates,
    assert_rows_equal,
    to_tuples,
)


def get_signed_in_events(data):
    return [row for row in data.feed if row.user_id is not None]


def test_distinct_merge_levels(spark, data, tmp_path):
    truncate_by_grain = {
        "hour": plain.hour,
        "day": lambda ts: plain.hour(ts).replace(hour=0),
        "all": lambda ts: None,
    }
    keyed_rows = [
        ((row.project_id, grain, truncate(row.time)), row)
        for row in get_signed_in_events(data)
        for grain, truncate in truncate_by_grain.items()
    ]
    expected = {
        (*key, len({row.bucket for _, row in group})): len(
            {row.user_id for _, row in group}
        )
        for key, group in plain.group_by(keyed_rows, lambda pair: pair[0]).items()
    }
    actual = to_tuples(audience.distinct_merge_levels(spark, data.path, str(tmp_path)))
    assert_rows_equal([row[:4] for row in actual], expected)
    assert_close_estimates((row[4], expected[row[:4]]) for row in actual)
    sketches = pq.read_table(tmp_path / "sketches")["user_sketch"].to_pylist()
    assert len(sketches) == len(
        {(row.project_id, row.bucket) for row in get_signed_in_events(data)}
    )
    assert max(map(len, sketches)) < 5000


def test_rolling_active_users(spark, data):
    expected = {}
    for project, rows in plain.group_by(
        get_signed_in_events(data), lambda row: row.project_id
    ).items():
        rows_by_hour = plain.group_by(rows, lambda row: plain.hour(row.time))
        for end_hour in rows_by_hour:
            window_rows = [
                row
                for hour in rows_by_hour
                if timedelta() <= end_hour - hour < timedelta(days=1)
                for row in rows_by_hour[hour]
            ]
            expected[project, end_hour, len(window_rows)] = len(
                {row.user_id for row in window_rows}
            )
    actual = to_tuples(audience.rolling_active_users(spark, data.path))
    assert_rows_equal([row[:3] for row in actual], expected)
    assert_close_estimates((row[3], expected[row[:3]]) for row in actual)


def test_frequent_targets(spark, data):
    assert_job_matches_sql(audience.frequent_targets, spark, data)


def test_identity_stitching(spark, data):
    valid_rows = [
        row
        for row in data.rows("app_events")
        if None not in (row.project_id, row.installation_id)
    ]
    expected = []
    for project, rows in plain.group_by(valid_rows, lambda row: row.project_id).items():
        edges = [
            (row.installation_id, row.user_id)
            for row in rows
            if row.user_id is not None
        ]
        for component in plain.connected_components(
            (row.installation_id for row in rows), edges
        ):
            installations = sorted(node for node in component if isinstance(node, str))
            node_counts = len(installations), len(component) - len(installations)
            expected += [
                (project, installation, installations[0], *node_counts)
                for installation in installations
            ]
    assert_rows_equal(audience.identity_stitching(spark, data.path), expected)


def check_forecast(spark, data, output_dir) -> list[tuple]:
    *training_days, held_out_day = sorted(
        {row.arrived_at.date() for row in data.rows("app_events")}
    )
    rows = [row for row in data.rows("app_events") if row.project_id is not None]
    training_counts = Counter(
        row.project_id for row in rows if row.arrived_at.date() < held_out_day
    )
    hourly_counts = Counter(
        (row.project_id, plain.hour(row.arrived_at)) for row in rows
    )
    forecast_keys = [
        (project, datetime.combine(held_out_day, time(hour)))
        for project in training_counts
        for hour in range(24)
    ]

    forecast = to_tuples(audience.traffic_forecast(spark, data.path, str(output_dir)))
    assert_rows_equal(
        [row[:3] for row in forecast],
        [(*key, hourly_counts[key]) for key in forecast_keys],
    )
    assert all(0 <= row[3] < float("inf") for row in forecast)
    model_error = sum(abs(row[2] - row[3]) for row in forecast)
    baseline_error = sum(
        abs(row[2] - training_counts[row[0]] / 24 / len(training_days))
        for row in forecast
    )
    if sum(row[2] for row in forecast) >= 1000:
        assert model_error <= 0.85 * baseline_error
    (overall_errors,) = [
        row
        for row in pq.read_table(output_dir / "errors").to_pylist()
        if row["project_id"] is None
    ]
    assert (
        overall_errors["model_error"],
        overall_errors["baseline_error"],
    ) == pytest.approx((model_error, baseline_error))
    return forecast


def test_traffic_forecast(spark, data, tmp_path):
    check_forecast(spark, data, tmp_path)


def test_forecast_learns_daily_seasonality_without_leaking_held_out_day(
    spark, tmp_path
):
    rng = random.Random(2)
    rows_by_day = [
        [
            odd_rows.make_feed_row(
                odd_rows.at(days=day, hours=rng.triangular(-12, 11.9, 7))
            )
            for _ in range(1200)
        ]
        for day in range(4)
    ]
    training_rows = [row for rows in rows_by_day[:-1] for row in rows]
    full_data = Dataset.build(
        tmp_path / "whole", {"app_events": training_rows + rows_by_day[-1]}
    )
    truncated_data = Dataset.build(
        tmp_path / "barely", {"app_events": training_rows + rows_by_day[-1][:1]}
    )
    full_forecast = check_forecast(spark, full_data, tmp_path / "a")
    truncated_forecast = check_forecast(spark, truncated_data, tmp_path / "b")
    assert_rows_equal(
        [(row[1], row[3]) for row in full_forecast],
        [(row[1], row[3]) for row in truncated_forecast],
    )
