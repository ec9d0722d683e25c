import math

import pyarrow.parquet as pq
import pytest

from tallyfold.plans import aggregates
from tests import plain
from tests.dataset import (
    assert_job_matches_sql,
    assert_close_estimates,
    assert_loose_estimates,
    assert_rows_equal,
    to_tuples,
)


def group_by_bucket(data):
    return plain.group_by(data.feed, lambda row: (row.project_id, row.bucket))


@pytest.mark.parametrize(
    "job",
    [
        aggregates.agg_default_suite,
        aggregates.rollup_declared_wide,
        aggregates.watermark_loss,
    ],
)
def test_reports_match_reference_sql(spark, data, job):
    assert_job_matches_sql(job, spark, data)


def test_sink_daily_targets(spark, data, tmp_path):
    assert_job_matches_sql(aggregates.sink_daily_targets, spark, data, tmp_path)
    for partition_dir in tmp_path.glob("target_name=*"):
        target_names = {
            f"rollup-{row['project_id']}-{row['batch_start']:%Y%m%d}"
            for row in pq.read_table(partition_dir).to_pylist()
        }
        assert target_names == {partition_dir.name.removeprefix("target_name=")}


def test_rejects_negative_partition_count_before_writing(spark, data, tmp_path):
    with pytest.raises(ValueError, match="negative"):
        aggregates.sink_daily_targets(
            spark, data.path, str(tmp_path), partitions=(0, -1)
        )
    assert not list(tmp_path.iterdir())


def test_agg_approx_distinct(spark, data):
    groups = group_by_bucket(data)
    actual = to_tuples(aggregates.agg_approx_distinct(spark, data.path))
    assert_rows_equal(
        [row[:3] for row in actual], [(*key, len(rows)) for key, rows in groups.items()]
    )
    for column_index, column in ((3, "user_id"), (4, "target_id")):
        pairs = [
            (
                row[column_index],
                plain.distinct(getattr(event, column) for event in groups[row[:2]]),
            )
            for row in actual
        ]
        assert_loose_estimates(pairs)
        if high_cardinality_pairs := [pair for pair in pairs if pair[1] >= 20]:
            assert_loose_estimates(high_cardinality_pairs)


def test_agg_project_metrics(spark, data):
    expected, distinct_counts = [], {}
    for (project, bucket), rows in group_by_bucket(data).items():
        for key, aggregation in (
            data.projects[project].requests if project in data.projects else ()
        ):
            texts = [
                text
                for row in rows
                if (text := plain.metadata(row).get(key)) is not None
            ]
            numbers = list(map(plain.number, texts))
            exact_value = (
                *plain.compute_statistics(numbers)[:4],
                float(len(texts)),
                None,
            )[plain.AGGREGATIONS.index(aggregation)]
            expected.append((project, bucket, key, aggregation, exact_value))
            if aggregation == "approx_count_distinct":
                values = {
                    text if number is None else number
                    for text, number in zip(texts, numbers, strict=True)
                }
                distinct_counts[project, bucket, key, aggregation] = len(values)
    actual = to_tuples(aggregates.agg_project_metrics(spark, data.path))
    assert_rows_equal([row[:5] for row in actual], expected)
    assert all((row[5] is not None) == (row[:4] in distinct_counts) for row in actual)
    assert_close_estimates(
        (row[5], distinct_counts[row[:4]])
        for row in actual
        if row[:4] in distinct_counts
    )


def test_metric_percentiles(spark, data):
    expected = {}
    for key, rows in plain.group_by(
        data.feed, lambda row: (row.project_id, row.arrived_at.date())
    ).items():
        metrics = {
            "Latency": [row.latency for row in rows],
            "Value": [row.event_value for row in rows],
            "Delay": [
                (row.arrived_at.replace(microsecond=0) - row.time).total_seconds()
                for row in rows
            ],
        }
        for metric, values in metrics.items():
            if values := [
                value for value in values if value is not None and math.isfinite(value)
            ]:
                expected[*key, metric, len(values)] = values
    actual = to_tuples(aggregates.metric_percentiles(spark, data.path))
    assert_rows_equal([row[:4] for row in actual], expected)
    for row in actual:
        values = expected[row[:4]]
        assert row[4] <= row[5] <= row[6]
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )
