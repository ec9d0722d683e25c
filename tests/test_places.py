import itertools
import random
from collections import Counter
from statistics import fmean

import pyarrow.parquet as pq

from tallyfold.plans import places
from tests import odd_rows, plain
from tests.dataset import assert_job_matches_sql, assert_rows_equal, to_tuples


def get_events_with_coordinates(data):
    return [row for row in data.once("app_events") if plain.coordinates(row)]


def get_busiest_cell_centres(points, length: int, count: int):
    cell_counts = Counter(plain.geohash(point, length) for point in points)
    return [
        plain.cell_centre(cell)
        for cell in sorted(cell_counts, key=lambda cell: (-cell_counts[cell], cell))[
            :count
        ]
    ]


def test_adaptive_geohash_cells(spark, data):
    assert_job_matches_sql(places.adaptive_geohash_cells, spark, data)


def test_busy_cell_regions(spark, data):
    events_by_cell = plain.group_by(
        get_events_with_coordinates(data),
        lambda row: plain.geohash(plain.coordinates(row)),
    )
    busy_cells = {
        cell: len(rows)
        for cell, rows in events_by_cell.items()
        if plain.distinct(row.installation_id for row in rows) > 1
    }

    def get_neighbours(cell):
        latitude, longitude = plain.cell_centre(cell)
        for lat_offset, lon_offset in itertools.product((-1, 0, 1), repeat=2):
            shifted_point = (
                latitude + lat_offset * 180 / 2**15,
                (longitude + lon_offset * 360 / 2**15 + 180) % 360 - 180,
            )
            yield plain.geohash(plain.point(*shifted_point))

    regions = plain.connected_components(
        busy_cells,
        [
            (cell, other)
            for cell in busy_cells
            for other in get_neighbours(cell)
            if other in busy_cells
        ],
    )
    region_totals = [
        (region, min(region), sum(busy_cells[cell] for cell in region))
        for region in regions
    ]
    expected = [
        (cell, busy_cells[cell], region_id, len(region), event_count)
        for region, region_id, event_count in region_totals
        for cell in region
    ]
    assert_rows_equal(places.busy_cell_regions(spark, data.path), expected)


def test_location_clusters(spark, data, tmp_path):
    clusters = sorted(
        to_tuples(places.location_clusters(spark, data.path, str(tmp_path)))
    )
    centres = [(latitude, longitude) for _, latitude, longitude, _ in clusters]
    assert [cluster[0] for cluster in clusters] == list(range(len(set(centres))))
    assert len(centres) <= 16

    points = {
        row.event_id: plain.coordinates(row)
        for row in get_events_with_coordinates(data)
    }
    nearest_centres = {
        point: min(centres, key=lambda centre: plain.chord_distance(point, centre))
        for point in set(points.values())
    }
    assignments = {
        event_id: centres.index(nearest_centres[point])
        for event_id, point in points.items()
    }
    assert dict(to_tuples(pq.read_table(tmp_path / "assignments"))) == assignments
    assert {cluster[0]: cluster[3] for cluster in clusters} == Counter(
        assignments.values()
    )

    def compute_cost(candidates):
        weights = Counter(points.values())
        return sum(
            n * min(plain.chord_distance(point, centre) for centre in candidates) ** 2
            for point, n in weights.items()
        )

    assert compute_cost(centres) <= compute_cost(
        get_busiest_cell_centres(points.values(), 2, 16)
    )


def test_fewer_distinct_points_than_clusters(spark, make_data):
    rows = [
        odd_rows.make_feed_row(place=point)
        for point in [(0.0, 180.0), (0.0, -180.0), (10.0, 20.0), (10.0, 20.0)]
    ]
    clusters_df = places.location_clusters(spark, make_data(app_events=rows).path)
    actual = [
        (round(row.latitude), round(abs(row.longitude)), row.events)
        for row in clusters_df.collect()
    ]
    assert_rows_equal(actual, [(0, 180, 2), (10, 20, 2)])


def check_address_locations(spark, data, output_dir) -> int:
    """Validate the predicted locations and return the number of distinct IP addresses in the evaluation set."""
    last_day = max(row.arrived_at for row in data.rows("app_events")).date()
    ipv4_rows = [
        row
        for row in data.once("app_events")
        if plain.parse_ip_address(row.ip_address, 4) is not None
    ]
    holdout_rows = [row for row in ipv4_rows if row.arrived_at.date() == last_day]
    actual = to_tuples(
        places.learn_address_locations(spark, data.path, str(output_dir))
    )
    assert_rows_equal(
        [row[:2] for row in actual],
        [(row.event_id, row.ip_address) for row in holdout_rows],
    )
    predictions = {
        address: plain.point(latitude, longitude)
        for _, address, latitude, longitude in actual
    }
    assert all(
        predictions[address] == (latitude, longitude)
        for _, address, latitude, longitude in actual
    )

    eval_rows = [row for row in holdout_rows if plain.coordinates(row)]
    address_count = len({row.ip_address for row in eval_rows})
    if address_count >= 100:
        training_points = [
            plain.coordinates(row)
            for row in ipv4_rows
            if row.arrived_at.date() < last_day
        ]
        (baseline_point,) = get_busiest_cell_centres(
            filter(None, training_points), 3, 1
        )
        model_error = fmean(
            plain.distance_km(plain.coordinates(row), predictions[row.ip_address])
            for row in eval_rows
        )
        baseline_error = fmean(
            plain.distance_km(plain.coordinates(row), baseline_point)
            for row in eval_rows
        )
        assert model_error <= baseline_error / 2
    return address_count


def test_learn_address_locations(spark, data, tmp_path):
    check_address_locations(spark, data, tmp_path)
    model = pq.read_table(tmp_path / "model")
    assert {"network", "latitude", "longitude"} <= set(model.column_names)


def test_unseen_addresses_are_located_from_neighbouring_addresses(
    spark, make_data, tmp_path
):
    rng = random.Random(1)
    towns = [(rng.uniform(-60, 60), rng.uniform(-179, 179)) for _ in range(12)]

    def make_event_row(day, town_index, host):
        point = rng.choice(towns) if rng.random() < 0.1 else towns[town_index]
        return odd_rows.make_feed_row(
            odd_rows.at(days=day), place=point, ip_address=f"9.{town_index}.{host}.1"
        )

    rows = [
        make_event_row(host % 2, town_index, host)
        for town_index in range(len(towns))
        for host in range(30)
    ]
    assert (
        check_address_locations(spark, make_data(app_events=rows), tmp_path / "out")
        == 180
    )
