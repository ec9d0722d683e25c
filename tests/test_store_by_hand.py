"""Boundary tests for the store jobs, using small synthetic inputs and hand-computed expected results."""

from datetime import datetime

import pytest

from tallyfold.plans import backfill, store
from tests import odd_rows
from tests.dataset import Dataset, assert_rows_equal
from tests.odd_rows import NOON, at, make_stored_row


def test_deduplicates_only_rows_identical_except_for_id(spark, make_data):
    rows = [make_stored_row(batch, NOON) for batch in (NOON, NOON, at(minutes=1))] + [
        make_stored_row(NOON, NOON, 2.0)
    ]
    deduplicated_df = store.store_drop_replays(
        spark, make_data(stored_rollups=rows).path
    ).select("row_id", "copies")
    assert_rows_equal(
        deduplicated_df,
        [(rows[0]["row_id"], 2), (rows[2]["row_id"], 1), (rows[3]["row_id"], 1)],
    )


def test_compaction_computes_weighted_average(spark, make_data):
    stats = {
        "count": 3,
        "min_value": 1.0,
        "max_value": 3.0,
        "avg_value": 2.0,
        "sum_value": 6.0,
    }
    rows = [
        make_stored_row(NOON, NOON, **stats),
        make_stored_row(NOON, NOON, **stats),
        make_stored_row(at(minutes=9), NOON, 10.0),
    ]
    rows.append(make_stored_row(NOON, NOON, None, 0, platform="tv"))
    expected = [
        (
            "7",
            NOON,
            None,
            None,
            None,
            "Latency",
            1.0,
            10.0,
            4.0,
            16.0,
            4,
            2,
            at(minutes=9),
        ),
        ("7", NOON, None, None, "tv", "Latency", None, None, None, None, 0, 1, NOON),
    ]
    assert_rows_equal(
        store.store_compact(spark, make_data(stored_rollups=rows).path), expected
    )


def test_downsampling_changes_grain_at_two_and_seven_days(spark, make_data):
    rows = [
        make_stored_row(NOON, at(days=-age, minutes=35), geohash="u4pruy")
        for age in (-1, 1, 2, 6, 7)
    ]
    downsampled_df = store.store_coarsen(
        spark, make_data(stored_rollups=rows).path
    ).select("grain", "period_start", "geohash")
    expected = [
        ("five_minutes", datetime(2024, 3, 1, 12, 35), "u4pruy"),
        ("five_minutes", datetime(2024, 2, 28, 12, 35), "u4pruy"),
        ("hour", datetime(2024, 2, 27, 12), "u4pr"),
        ("hour", datetime(2024, 2, 23, 12), "u4pr"),
        ("day", datetime(2024, 2, 22), "u4"),
    ]
    assert_rows_equal(downsampled_df, expected)


def test_rows_over_thirty_days_late_or_future_dated_are_quarantined(spark, make_data):
    buckets = [
        at(hours=11),
        at(days=-30, hours=-12),
        at(days=-31, hours=11),
        at(hours=12),
    ]
    data = make_data(
        stored_rollups=[make_stored_row(NOON, bucket, count=5) for bucket in buckets]
    )
    moves = [
        ("rollup-7-20240229", 1, 5),
        ("rollup-7-20240130", 1, 5),
        ("rollup-7-suspect", 2, 10),
    ]
    assert_rows_equal(
        store.store_refile_by_event_day(spark, data.path),
        [("rollup-7-20240229", *move) for move in moves],
    )


def test_time_series_fills_gaps_and_uses_24_hour_rolling_window(spark, make_data):
    rows = [
        make_stored_row(NOON, at(minutes=55), 8.0),
        make_stored_row(at(hours=24), at(hours=23), 2.0),
    ]
    rows += [
        make_stored_row(NOON, at(minutes=-5), 99.0),
        make_stored_row(NOON, NOON, 99.0, metric="latency"),
    ]
    expected = [
        ("7", NOON, 1, 8.0, 8.0, 8.0),
        *(("7", at(hours=hour), 0, None, None, 8.0) for hour in range(1, 23)),
    ]
    expected += [
        ("7", at(hours=23), 1, 2.0, 2.0, 5.0),
        ("7", at(hours=24), 0, None, None, 2.0),
    ]
    assert_rows_equal(
        store.store_time_series(spark, make_data(stored_rollups=rows).path), expected
    )


def test_heatmap_breaks_tie_at_rank_twenty_by_ascending_geohash(spark, make_data):
    tied_cells = [f"s000{char}" for char in "0123456789bcdefghjkm"]
    rows = [make_stored_row(NOON, NOON, 3.0, geohash=f"{cell}0") for cell in tied_cells]
    rows += [
        make_stored_row(NOON, NOON, 10.0, 5, geohash="zzzzzz"),
        make_stored_row(NOON, NOON, count=99, geohash="S00000"),
    ]
    ranked = (
        store.store_heatmap(spark, make_data(stored_rollups=rows).path)
        .orderBy("cell_rank")
        .collect()
    )
    assert [row.cell for row in ranked] == ["zzzzz", *tied_cells[:19]]
    # A five-character geohash cell spans 360 / 8192 degrees in both longitude and latitude.
    assert ranked[1][3:] == pytest.approx((180 / 8192, 180 / 8192, 1, 3.0, 1 / 25))
    assert ranked[0][5:] == (5, 2.0, 0.2)


def test_spike_alert_requires_over_threefold_change_and_minimum_volume_of_ten(
    spark, make_data
):
    volumes = {"surge": (3, 10), "threefold": (4, 12), "small": (1, 9)}
    volumes |= {"drop": (10, 3), "third": (12, 4), "low": (9, 0)}
    rows = [
        make_stored_row(at(days=day), at(days=day), count=count, project_id=project)
        for project, (baseline, current) in volumes.items()
        for day, count in enumerate(
            [baseline, 900, baseline, 900, baseline, 0, 0, current]
        )
    ]
    expected = [
        ("surge", at(days=7), "surge", 10, 3),
        ("drop", at(days=7), "drop", 3, 10),
    ]
    assert_rows_equal(
        store.store_spike_alerts(spark, make_data(stored_rollups=rows).path), expected
    )


def test_upsert_merges_each_new_event_exactly_once(spark, tmp_path):
    bucket = at(minutes=-5)
    existing_rows = [
        make_stored_row(NOON, bucket, 1.0),
        make_stored_row(NOON, bucket, 7.0, event_type="old"),
    ]
    first_event = odd_rows.make_feed_row(latency=2)
    second_event = odd_rows.make_feed_row(latency=6)
    loads = {
        "a": [first_event, first_event],
        "b": [first_event, second_event, odd_rows.make_feed_row(event_value=0.5)],
    }
    for name in "abb":
        tables = {
            "stored_rollups": existing_rows,
            "app_events": loads[name],
            "projects": [odd_rows.project("7")],
        }
        merged_df = store.store_upsert(
            spark, Dataset.build(tmp_path / name, tables).path, str(tmp_path / "out")
        )
    expected = [
        ("7", bucket, None, "Latency", 1.0, 6.0, 3.0, 9.0, 3, "updated"),
        ("7", bucket, "old", "Latency", 7.0, 7.0, 7.0, 7.0, 1, "unchanged"),
        ("7", bucket, None, "Value", 0.5, 0.5, 0.5, 0.5, 1, "inserted"),
    ]
    assert_rows_equal(merged_df, expected)


def test_backfill_merges_each_missed_record_exactly_once(spark, tmp_path):
    record_1, record_2, record_4, record_8 = (
        odd_rows.record(odd_rows.wrap_in_envelope(odd_rows.event(Latency=n)))
        for n in (1, 2, 4, 8)
    )
    loads = {
        "a": ([record_1], [record_1, record_2]),
        "b": ([record_4], [record_1, record_2, record_4, record_8]),
    }
    for name in "abb":
        tables = dict(
            zip(("stream_records", "archive_records"), loads[name]),
            projects=[odd_rows.project("7")],
        )
        totals_df = backfill.backfill_missed_merge(
            spark, Dataset.build(tmp_path / name, tables).path, f"{tmp_path}/out"
        )
    assert_rows_equal(totals_df, [("7", at(minutes=-5), 4, 2, 4, 15.0, "updated")])
    missed_df = spark.read.parquet(f"{tmp_path}/out/missed").select("record_id")
    assert_rows_equal(missed_df, [(record_2["record_id"],), (record_8["record_id"],)])
