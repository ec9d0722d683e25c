import math

import pytest

from tallyfold.operators.typed import (
    infer_column_roles,
    flatten_columns,
    roll_up_columns,
)
from tallyfold.plans.aggregates import rollup_typed_table
from tests import plain
from tests.dataset import assert_loose_estimates, assert_rows_equal, to_tuples


@pytest.fixture
def flat(spark):
    nested_df = spark.range(4).selectExpr(
        "if(id = 3, NULL, named_struct('os', 'web', 'screen', named_struct('px.wide', int(id)))) AS device",
        "decimal(7) AS serial",
        "array(1) AS `odd``name`",
        "if(id = 0, map('a', 1, 'b', 2), map('b', 2, 'a', 1)) AS tags",
        "if(id = 0, double('nan'), id) AS price",
    )
    return flatten_columns(nested_df)


def test_infers_metrics_and_dimensions_from_column_types(flat):
    roles = infer_column_roles(flat.schema)
    assert roles.metrics == ["device_screen_px_wide", "price"]
    assert roles.dimensions == ["device_os", "serial", "odd`name", "tags"]


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="A_b, a_b"):
        flatten_columns(
            spark.range(1).selectExpr("named_struct('b', 1) AS a", "2 AS A_b")
        )


def test_rollup_handles_configured_aggregations_and_missing_columns(flat):
    rollup_df = roll_up_columns(
        flat,
        [],
        distinct=["absent"],
        configured=[("sum", "price"), ("count", "unsent")],
    )
    stat_columns = [
        f"{aggregation}(device_screen_px_wide)"
        for aggregation in plain.AGGREGATIONS[:5]
    ]
    extra_columns = ["sum(price)", "count(unsent)", "approx_count_distinct(absent)"]
    assert rollup_df.columns[4:] == ["count(*)", *stat_columns, *extra_columns]
    expected = [
        ("web", 3, 0, 2, 1.0, 3, 3, 3.0, 0, 0),
        (None, 1, None, None, None, None, 0, 3.0, 0, 0),
    ]
    assert_rows_equal([(row[0], *row[4:]) for row in rollup_df.collect()], expected)
    with pytest.raises(ValueError, match="median"):
        roll_up_columns(flat, [], configured=[("median", "price")])


def test_rollup_typed_table(spark, data):
    def get_group_key(row):
        location = plain.coordinates(row) or data.blocks.point(row.ip_address)
        return (
            row.project_id,
            row.bucket,
            plain.geohash(location),
            row.event_type,
            row.platform,
        )

    def compute_finite_stats(values):
        return plain.compute_statistics(
            value for value in values if value is not None and math.isfinite(value)
        )

    groups = plain.group_by(
        (row for row in data.feed if row.project_id in data.projects), get_group_key
    )
    actual = to_tuples(rollup_typed_table(spark, data.path))
    assert_rows_equal(
        [row[:6] for row in actual], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for row in actual:
        latencies, values = zip(
            *((event.latency, event.event_value) for event in groups[row[:5]]),
            strict=True,
        )
        assert row[6:16] == pytest.approx(
            (*compute_finite_stats(latencies), *compute_finite_stats(values))
        )
    for index, column in ((16, "user_id"), (17, "target_id")):
        assert_loose_estimates(
            (row[index], plain.distinct(vars(e)[column] for e in groups[row[:5]]))
            for row in actual
        )
