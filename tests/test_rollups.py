import json
import re

import pyarrow.parquet as pq

from tallyfold.plans import rollups
from tests import plain
from tests.dataset import assert_rows_equal
from tests.documents import assert_flat_documents


def build_project_typed_events(data, events=None):
    configured_events = data.configured(data.line_events if events is None else events)
    return plain.build_typed_events(
        data, plain.group_by_project(configured_events), plain.schema
    )


def test_rollup_dynamic(spark, data, tmp_path):
    typed_events = build_project_typed_events(data)
    expected = plain.metric_rows(
        typed_events,
        lambda e, name: (e.event.project, e.event.bucket, e.dims, name),
        keep_empty=True,
    )
    assert_rows_equal(rollups.rollup_dynamic(spark, data.path, str(tmp_path)), expected)
    partition_dirs = {
        path.name for path in (tmp_path / "rollups").iterdir() if path.is_dir()
    }
    assert partition_dirs == {
        f"project_id={typed_event.event.project}" for typed_event in typed_events
    }


def test_project_rollup_wide(spark, data, tmp_path):
    result_table = rollups.project_rollup_wide(
        spark, data.path, str(tmp_path)
    ).toArrow()
    arrow_types = {
        "bigint": "int64",
        "double": "double",
        "boolean": "bool",
        "timestamp": "timestamp[us]",
    }
    expected = []
    for project_id, typed_events in plain.group_by(
        build_project_typed_events(data, data.stream_events), lambda e: e.event.project
    ).items():
        table = pq.read_table(tmp_path / project_id)
        expected += [
            (project_id, frozenset(n for n, v in row.items() if v is not None))
            for row in table.to_pylist()
        ]
        table = table.rename_columns(
            [re.sub(r"\.\d+\Z", "", name) for name in table.column_names]
        )
        columns = data.projects[project_id].columns(typed_events[0].schema)
        assert {field.name: str(field.type) for field in table.schema} == {
            name: arrow_types.get(column_type, "string")
            for name, column_type in columns.items()
        }
        assert_flat_documents(
            table.to_pylist(), typed_events, data.projects[project_id]
        )
    assert_rows_equal(
        [
            (row["project_id"], frozenset(json.loads(row["document"])))
            for row in result_table.to_pylist()
        ],
        expected,
    )


def test_rollup_configured_dimensions(spark, data):
    def get_group_key(event):
        dimensions = {
            name: plain.to_text(event.fields.get(name))
            for name in data.projects[event.project].listed - {None}
        }
        return event.project, event.bucket, plain.label(dimensions)

    groups = plain.group_by(
        (event for event in data.configured(data.line_events) if event.time),
        get_group_key,
    )
    expected = [
        (*key, len(events), *plain.compute_statistics(e.latency for e in events))
        for key, events in groups.items()
    ]
    assert_rows_equal(rollups.rollup_configured_dimensions(spark, data.path), expected)


def test_rollup_reduction(spark, data):
    expected = []
    for project, typed_events in plain.group_by(
        build_project_typed_events(data), lambda e: e.event.project
    ).items():
        groups = plain.group_by(
            typed_events, lambda e: (e.event.bucket, e.geohash, *e.dimensions.values())
        ).values()
        batch_rows = sum(
            len({typed_event.event.batch for typed_event in group}) for group in groups
        )
        singleton_count = sum(len(group) == 1 for group in groups)
        expected.append(
            (
                project,
                len(typed_events),
                batch_rows,
                len(groups),
                singleton_count,
                len(typed_events) / batch_rows,
            )
        )
    assert_rows_equal(rollups.rollup_reduction(spark, data.path), expected)


def expected_pruning_steps(typed_events):
    def count_rollup_rows(names):
        return len(
            {
                (e.event.bucket, *(e.dimensions[name] for name in names))
                for e in typed_events
            }
        )

    def get_cardinality(name):
        return plain.distinct(
            typed_event.dimensions[name] for typed_event in typed_events
        )

    remaining = set(typed_events[0].dimensions)
    yield None, len(remaining), count_rollup_rows(remaining)
    while remaining and count_rollup_rows(remaining) > len(typed_events) / 2:
        removed = min(
            remaining,
            key=lambda name: (
                count_rollup_rows(remaining - {name}),
                -get_cardinality(name),
                name,
            ),
        )
        remaining.remove(removed)
        yield removed, len(remaining), count_rollup_rows(remaining)


def test_dimension_pruning(spark, data):
    expected = [
        (project, step_number, *step)
        for project, typed_events in plain.group_by(
            build_project_typed_events(data), lambda e: e.event.project
        ).items()
        for step_number, step in enumerate(expected_pruning_steps(typed_events))
    ]
    assert_rows_equal(rollups.dimension_pruning(spark, data.path), expected)
