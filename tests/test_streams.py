import itertools
import math
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tallyfold.plans import streams
from tests import odd_rows, plain
from tests.dataset import (
    assert_job_matches_sql,
    assert_close_estimates,
    assert_rows_equal,
    to_tuples,
)


def get_non_future_events(data):
    return [row for row in data.feed if row.time <= row.arrived_at]


def test_bigint_sum_overflow_stays_null_without_failing_stream(
    spark, make_data, tmp_path
):
    latencies = [2**63 - 1, 2**63 - 1, 0, 0, 5, 5]
    data = make_data(
        app_events=[
            odd_rows.make_feed_row(odd_rows.at(minutes=n), latency=latency)
            for n, latency in enumerate(latencies)
        ],
        projects=[odd_rows.project("7")],
    )
    (row,) = streams.stream_upsert_rollup(
        spark, data.path, str(tmp_path / "out"), deliveries=2
    ).collect()
    assert (row.max_latency, row.sum_latency, row.count_latency) == (2**63 - 1, None, 6)
    with pytest.raises(FileExistsError, match="earlier run"):
        streams.stream_upsert_rollup(spark, data.path, str(tmp_path / "out"))


def test_stream_union_shards(spark, data, tmp_path):
    assert_job_matches_sql(streams.stream_union_shards, spark, data, tmp_path)
    records = data.rows("stream_records")
    raw_records = pq.read_table(
        tmp_path / "raw_records", columns=list(vars(records[0]))
    )
    assert_rows_equal(raw_records, [tuple(vars(record).values()) for record in records])
    assert len(list((tmp_path / "checkpoint" / "sources").iterdir())) == len(
        {record.shard_id for record in records}
    )


def test_stream_late_events(spark, data, tmp_path):
    assert_job_matches_sql(streams.stream_late_events, spark, data, tmp_path)
    late, on_time = (
        pq.read_table(tmp_path / name, columns=["event_id"])
        for name in ("late_events", "timely_events")
    )
    assert_rows_equal(
        to_tuples(late) + to_tuples(on_time),
        [(row.event_id,) for row in get_non_future_events(data)],
    )


def test_schema_registry_daily(spark, data):
    expected = [
        (*key, name, field_type, min(event.batch for event in events))
        for key, events in plain.group_by_project_day(
            data.configured(data.line_events)
        ).items()
        for name, field_type in plain.pinned_schema(events).items()
    ]
    assert_rows_equal(streams.schema_registry_daily(spark, data.path), expected)


def test_stream_new_fields(spark, data):
    observed_fields = [
        (
            event.project,
            name,
            plain.infer_type(value),
            event.row.arrived_at,
            event.row.line_id,
        )
        for event in data.configured(data.line_events)
        for name, value in event.fields.items()
        if plain.is_dynamic_field(name)
    ]
    assert_rows_equal(
        streams.stream_new_fields(spark, data.path),
        map(min, plain.group_by(observed_fields, lambda row: row[:3]).values()),
    )


def test_stream_catch_up(spark, data, tmp_path):
    shards = plain.group_by(data.rows("stream_records"), lambda record: record.shard_id)
    batch_size = max(map(len, shards.values())) // 3
    expected, expected_log = [], []
    for shard_id, records in shards.items():
        ids = sorted(record.record_id for record in records)
        event_count = len(plain.decode_record_events(records))
        expected.append(
            (
                shard_id,
                len(ids),
                event_count,
                ids[0],
                ids[-1],
                math.ceil(len(ids) / batch_size),
                min(batch_size, len(ids)),
            )
        )
        expected_log += [
            (batch_id, shard_id, len(batch), batch[0], batch[-1])
            for batch_id, batch in enumerate(itertools.batched(ids, batch_size))
        ]

    assert_rows_equal(
        streams.stream_catch_up(spark, data.path, str(tmp_path), batch_size), expected
    )
    log_columns = [
        "micro_batch",
        "shard_id",
        "records",
        "first_record_id",
        "last_record_id",
    ]
    assert_rows_equal(
        pq.read_table(tmp_path / "intake_log", columns=log_columns), expected_log
    )
    written_events = pq.read_table(
        tmp_path / "events", columns=["record_id", "event_position"]
    )
    assert_rows_equal(
        written_events,
        [(event.row.record_id, event.position) for event in data.stream_events],
    )


def test_stream_watermark_rollup(spark, data):
    five_minutes = timedelta(minutes=5)
    events_by_arrival = plain.group_by(
        get_non_future_events(data), lambda row: row.arrived_at
    )
    arrival_times = sorted(events_by_arrival)
    max_event_times = dict(
        zip(
            arrival_times,
            itertools.accumulate(
                (
                    max(row.time for row in events_by_arrival[ts])
                    for ts in arrival_times
                ),
                max,
            ),
        )
    )
    watermark = max_event_times[arrival_times[-1]] - five_minutes

    rows = to_tuples(streams.stream_watermark_rollup(spark, data.path))
    actual = {row[:2]: row[2:] for row in rows}
    groups = plain.group_by(
        get_non_future_events(data), lambda row: (row.project_id, row.bucket)
    )
    closed_windows = {
        key: events
        for key, events in groups.items()
        if key[1] + five_minutes <= watermark
    }
    assert len(actual) == len(rows)
    assert actual.keys() <= closed_windows.keys()
    for key, events in closed_windows.items():
        on_time = [
            row
            for row in events
            if max_event_times[row.arrived_at] - row.time <= five_minutes
        ]
        event_count, latency_count = actual.get(key, (0, 0))
        assert len(on_time) <= event_count <= len(events)
        assert (
            sum(row.latency is not None for row in on_time)
            <= latency_count
            <= sum(r.latency is not None for r in events)
        )


def test_first_event_before_unix_epoch_is_not_late(spark, make_data):
    feed = [
        odd_rows.make_feed_row(event_date="1969-12-31T10:01:00"),
        odd_rows.make_feed_row(odd_rows.at(minutes=1)),
    ]
    closed_windows_df = streams.stream_watermark_rollup(
        spark, make_data(app_events=feed).path, deliveries=1
    )
    assert_rows_equal(closed_windows_df, [("7", datetime(1969, 12, 31, 10), 1, 0)])


def test_stream_daily_users(spark, data):
    daily_events = plain.group_by(
        data.feed, lambda row: (row.project_id, row.time.date())
    )
    actual = to_tuples(streams.stream_daily_users(spark, data.path))
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*key, len(rows)) for key, rows in daily_events.items()],
    )
    assert_close_estimates(
        (row[3], plain.distinct(event.user_id for event in daily_events[row[:2]]))
        for row in actual
    )
    assert_close_estimates(
        (
            row[4],
            plain.distinct(event.installation_id for event in daily_events[row[:2]]),
        )
        for row in actual
    )
