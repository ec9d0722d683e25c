import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyfold.plans import geo
from tests import plain
from tests.dataset import assert_job_matches_sql, assert_rows_equal, to_tuples


@pytest.mark.parametrize(
    "job",
    [
        geo.geohash_coords,
        geo.geo_ip_lookup,
        geo.geo_coverage,
        geo.geo_ip_error,
        geo.geohash_precision_cost,
    ],
)
def test_reports_match_reference_sql(spark, data, job):
    assert_job_matches_sql(job, spark, data)


def test_geo_blocks_load(spark, data, tmp_path):
    assert_job_matches_sql(geo.geo_blocks_load, spark, data, tmp_path)
    valid, malformed = (
        pq.read_table(tmp_path / name) for name in ("blocks", "quarantine")
    )
    assert valid["first_address"].null_count == 0
    assert valid.num_rows + malformed.num_rows == len(data.rows("ip4_blocks"))


def test_geo_ipv6_lookup(spark, data):
    blocks = plain.Blocks(data.rows("ip6_blocks"), version=6)
    address_counts = Counter(
        row.ip_address
        for row in data.rows("app_events")
        if plain.parse_ip_address(row.ip_address, 6) is not None
    )
    expected = [
        (
            address,
            count,
            blocks.find(address) and blocks.find(address).network,
            plain.geohash(blocks.point(address)),
        )
        for address, count in address_counts.items()
    ]
    assert_rows_equal(geo.geo_ipv6_lookup(spark, data.path), expected)


def test_geo_dual_stack(spark, data):
    ipv6_blocks = plain.Blocks(data.rows("ip6_blocks"), version=6)
    expected = []
    for row in data.once("app_events"):
        block = (
            None
            if plain.coordinates(row)
            else data.blocks.find(row.ip_address) or ipv6_blocks.find(row.ip_address)
        )
        location = (
            plain.point(block.latitude, block.longitude)
            if block
            else plain.coordinates(row)
        )
        source = "none" if location is None else "ip" if block else "coordinates"
        point = location or (None, None)
        expected.append(
            (
                row.event_id,
                source,
                block and block.network,
                *point,
                plain.geohash(location),
            )
        )
    assert_rows_equal(geo.geo_dual_stack(spark, data.path), expected)


def test_geo_enrich(spark, data, tmp_path):
    expected, expected_bodies = [], {}
    for event in data.line_events:
        location = event.location(data.blocks)
        source = "coordinates" if event.coordinates else "ip" if location else "none"
        expected.append(
            (
                event.row.line_id,
                source,
                *(location or (None, None)),
                plain.geohash(location),
            )
        )
        expected_bodies[event.row.line_id] = {
            **event.value,
            "Geohash": plain.geohash(location),
        }
        if event.coordinates:
            expected_bodies[event.row.line_id]["Geolocation"] = [
                location[1],
                location[0],
            ]

    assert_rows_equal(geo.geo_enrich(spark, data.path, str(tmp_path)), expected)
    written_rows = to_tuples(
        pq.read_table(tmp_path / "events", columns=["line_id", "event_json"])
    )
    assert {
        line_id: json.loads(event_json) for line_id, event_json in written_rows
    } == expected_bodies
