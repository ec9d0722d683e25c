"""Test the event feed and raw stream jobs on a small synthetic dataset against hand-computed results."""

import math

import pytest

from tallyfold.plans import (
    aggregates,
    audience,
    backfill,
    fields,
    geo,
    ingest,
    places,
    streams,
)
from tests.dataset import Dataset, assert_rows_equal
from tests.odd_rows import NOON, at, make_address_block, make_feed_row, project, record

BUCKET, EARLY = at(minutes=-5), at(minutes=-15)
KM_PER_DEGREE = 6371 * math.pi / 180


def with_row_numbers(rows: list[dict], column: str) -> list[dict]:
    return [row | {column: row_number} for row_number, row in enumerate(rows, 1)]


FEED = [
    make_feed_row(
        place=(0, 0),
        ip_address="10.0.0.0",
        latency=2,
        user_id=1,
        target_id="t",
        pairs=[("n", "x"), ("n", "07")],
    ),
    make_feed_row(
        at(seconds=59),
        ip_address="10.255.255.255",
        latency=4,
        user_id=1,
        pairs=[("s", "1"), ("n", None)],
    ),
    make_feed_row(
        at(minutes=1),
        event_date="2024-02-29T11:49:59+01:00",
        ip_address="10.1.0.9",
        pairs=[("s", "")],
    ),
    make_feed_row(
        at(minutes=2),
        event_date="2024-02-30T11:58:00",
        place=(91, 0),
        ip_address="010.0.0.1",
        latency=9,
    ),
]
RECORDS = [
    record("[]"),
    record("[]", at(minutes=5)),
    record("[]", at(minutes=10, microseconds=1)),
    record("[]", at(minutes=10, microseconds=2), "shard-01", "other"),
]
STREAM = with_row_numbers(RECORDS, "record_id")
TABLES = {
    "app_events": with_row_numbers(FEED, "event_id"),
    "stream_records": [*STREAM, STREAM[0]],
    "archive_records": [
        STREAM[0],
        STREAM[2] | {"payload": b"["},
        STREAM[1] | {"record_id": 9},
    ],
    "ip4_blocks": [
        make_address_block("10.0.0.0/8", 0, 1),
        make_address_block("10.1.0.0/16"),
        make_address_block("10.1.0.1/24", 5, 5),
    ],
    "projects": [
        project("7", metrics=[("n", "sum"), ("n", "sum"), ("n", "SUM"), ("", "min")]),
        project("8"),
    ],
}
# The geohash of (0, 0) is s00000, and that of (0, 1) is s008nb00.
EXPECTED = {
    ingest.event_time_bucket: [
        (1, at(minutes=-2), BUCKET, 120),
        (2, at(minutes=-2), BUCKET, 179),
        (3, at(seconds=-601), EARLY, 661),
    ],
    ingest.shard_load: [
        ("shard-00", NOON, 4, 8, 2, 0, "sender", 4),
        ("shard-01", NOON, 1, 2, 1, 0, "other", 1),
    ],
    ingest.project_config_load: [
        ("7", 1, 'Ünit "7"', "n", "sum", "Metadata_n", "ok"),
        ("7", 2, 'Ünit "7"', "n", "sum", None, "repeated"),
        ("7", 3, 'Ünit "7"', "n", "SUM", None, "unknown_aggregation"),
        ("7", 4, 'Ünit "7"', "", "min", None, "no_field"),
        ("8", 0, 'Ünit "8"', None, None, None, "no_metrics"),
    ],
    geo.geo_blocks_load: [
        ("10.0.0.0/8", "ok", 0x0A000000, 0x0AFFFFFF, None),
        ("10.1.0.0/16", "no_point", 0x0A010000, 0x0A01FFFF, "10.0.0.0/8"),
        ("10.1.0.1/24", "malformed", None, None, None),
    ],
    geo.geohash_coords: [
        (1, "s00000", (0.0, 0.0)),
        (2, None, None),
        (3, None, None),
        (4, None, None),
    ],
    geo.geo_ip_lookup: [
        (1, "10.0.0.0/8", 0.0, 1.0, "s008nb"),
        (2, "10.0.0.0/8", 0.0, 1.0, "s008nb"),
        (3, "10.1.0.0/16", None, None, None),
        (4, None, None, None, None),
    ],
    geo.geo_coverage: [("7", NOON.date(), 4, 1, 0, 1, 0, 1, 1, 2)],
    geo.geo_ip_error: [("7", 1, KM_PER_DEGREE, KM_PER_DEGREE, KM_PER_DEGREE, 0, 0)],
    geo.geohash_precision_cost: [
        *(("7", length, 1, 1, "s00"[:length], 2) for length in (1, 2, 3)),
        *(("7", length, 2, 2, "s0000000"[:length], 1) for length in (4, 5, 6, 7, 8)),
    ],
    places.adaptive_geohash_cells: [("7", "s", 1, 2, False)],
    fields.metadata_key_types: [
        ("7", "n", 1, 0, 1, True, None),
        ("7", "s", 1, 1, 0, False, ""),
    ],
    aggregates.agg_default_suite: [
        ("7", BUCKET, None, "Latency", 2.0, 4.0, 3.0, 6.0, 2),
        ("7", BUCKET, None, "Metadata_n", 7.0, 7.0, 7.0, 7.0, 1),
    ],
    aggregates.rollup_declared_wide: [
        (
            "7",
            BUCKET,
            "s00000",
            None,
            None,
            2,
            2,
            2.0,
            2,
            1,
            None,
            None,
            None,
            None,
            0,
            1,
            1,
        ),
        (
            "7",
            BUCKET,
            "s008nb",
            None,
            None,
            4,
            4,
            4.0,
            4,
            1,
            None,
            None,
            None,
            None,
            0,
            1,
            0,
        ),
        (
            "7",
            EARLY,
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            0,
            None,
            None,
            None,
            None,
            0,
            0,
            0,
        ),
    ],
    aggregates.sink_daily_targets: [("rollup-7-20240229", 2, 3, EARLY, BUCKET)],
    aggregates.watermark_loss: [
        *(("7", delay, 3, 1, 1, 1 / 3) for delay in (1, 5)),
        *(("7", delay, 3, 0, 0, 0.0) for delay in (15, 60, 1440)),
    ],
    audience.frequent_targets: [("7", NOON.date(), "t", 1, 1)],
    backfill.reconcile_stream_archive: [("shard-00", NOON, 1, 1, 1, 1)],
    streams.stream_union_shards: [(NOON, 5, 4, 2, 10)],
    streams.stream_drop_redeliveries: [
        (1, "sender", NOON, 2),
        (3, "sender", at(minutes=10, microseconds=1), 2),
        (4, "other", at(minutes=10, microseconds=2), 2),
    ],
    streams.stream_microbatch_rollup: [
        ("7", NOON, BUCKET, None, 2, 2, 4, 3.0, 6, 2),
        ("7", at(minutes=1), EARLY, None, 1, None, None, None, None, 0),
    ],
    streams.stream_upsert_rollup: [
        ("7", BUCKET, None, 2, 2, 4, 3.0, 6, 2, at(seconds=59)),
        ("7", EARLY, None, 1, None, None, None, None, 0, at(minutes=1)),
    ],
    streams.stream_late_events: [(3, "7", at(minutes=1), EARLY, at(minutes=-7))],
}


@pytest.fixture(scope="module")
def few_rows(tmp_path_factory) -> Dataset:
    return Dataset.build(tmp_path_factory.mktemp("few"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_jobs_match_hand_computed_results(spark, few_rows, job):
    assert_rows_equal(job(spark, few_rows.path), EXPECTED[job])


def test_geohash_cell_is_split_above_twenty_events(spark, make_data):
    feed_rows = [make_feed_row(place=(0, 0)) for _ in range(21)] + [
        make_feed_row(place=(90, 180)) for _ in range(20)
    ]
    expected = [("7", "s0000000", 8, 21, True), ("7", "z", 1, 20, False)]
    assert_rows_equal(
        places.adaptive_geohash_cells(spark, make_data(app_events=feed_rows).path),
        expected,
    )
