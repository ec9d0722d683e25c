"""Tests for wide rollups, which have one column per dimension and aggregate. The inline events are synthetic."""

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tallyfold.plans import rollups
from tests import plain
from tests.dataset import assert_rows_equal
from tests.odd_rows import at, event, line, project, record, wrap_in_envelope

ARROW_TYPES = {
    "bigint": "int64",
    "double": "double",
    "boolean": "bool",
    "timestamp": "timestamp[us]",
}


def build_pinned_typed_events(data, events):
    return plain.build_typed_events(
        data, plain.group_by_project_day(data.configured(events)), plain.pinned_schema
    )


def test_wide_tables_keep_all_columns_with_per_project_names(
    spark, make_data, tmp_path
):
    bodies = [
        event(7, Kind="upper", kind="lower", **{f"m{n}": n for n in range(250)}),
        event(8, kind="own"),
    ]
    bodies += [event(n, **{f"only{n}": n}) for n in range(9, 59)]
    data = make_data(
        stream_records=[record(wrap_in_envelope(*bodies))],
        projects=[project(str(n)) for n in range(7, 59)],
    )
    rows_by_project = {
        row.project_id: row
        for row in rollups.project_rollup_wide(
            spark, data.path, f"{tmp_path}/wide"
        ).collect()
    }

    (project_7_row,), (project_8_row,) = (
        pq.read_table(tmp_path / "wide" / project_id).to_pylist() for project_id in "78"
    )
    assert len(project_7_row) == 1250 + 6 and [
        project_7_row[f"sum(m{n})"] for n in range(250)
    ] == list(range(250))
    assert (
        project_7_row["Kind"],
        project_7_row["kind.2"],
        project_8_row["kind"],
        len(project_8_row),
    ) == ("upper", "lower", "own", 5)
    assert (
        len(rows_by_project) == 52
        and json.loads(rows_by_project["58"].document)["max(only58)"] == 58
    )


def test_targets_unite(spark, data):
    field_types = defaultdict(list)
    document_counts = Counter()
    metric_values = defaultdict(list)
    events_by_project_day = plain.group_by(
        build_pinned_typed_events(data, data.line_events),
        lambda e: (e.event.project, e.event.day),
    )
    for (project_id, _), typed_events in events_by_project_day.items():
        for role, field_names in (
            ("dimension", ["Geohash", *typed_events[0].dimensions]),
            ("metric", typed_events[0].metrics),
        ):
            for field in field_names:
                field_types[project_id, field, role].append(
                    "string" if field == "Geohash" else typed_events[0].schema[field]
                )
        for group in plain.group_by(
            typed_events, lambda typed_event: typed_event.document
        ).values():
            dimensions = group[0].dimensions | {"Geohash": group[0].geohash}
            document_counts.update(
                (project_id, field, "dimension")
                for field, text in dimensions.items()
                if text is not None
            )
            for field in group[0].metrics:
                values = [
                    typed_event.metrics[field]
                    for typed_event in group
                    if typed_event.metrics[field] is not None
                ]
                document_counts[project_id, field, "metric"] += bool(values)
                metric_values[project_id, field, "metric"] += values

    widest_types = {"metric": "double", "dimension": "string"}
    expected = [
        (
            *key,
            types[0] if len(set(types)) == 1 else widest_types[key[2]],
            len(types),
            document_counts[key],
            total,
        )
        for key, types in field_types.items()
        for total in [plain.compute_statistics(metric_values[key])[3]]
    ]
    assert_rows_equal(rollups.targets_unite(spark, data.path), expected)


def test_field_that_changes_role_keeps_metric_and_dimension_columns(
    spark, make_data, tmp_path
):
    daily_events = [
        event(N=1, Flag=True),
        event(N=0.5, Flag=[1]),
        event(N="many", **{"sum(N)": "text"}),
    ]
    data = make_data(
        event_lines=[line(body, at(days=n)) for n, body in enumerate(daily_events)],
        projects=[project("7")],
    )
    rollups.targets_unite(spark, data.path, str(tmp_path))
    union_table = pq.read_table(tmp_path / "united" / "7")
    expected = [
        ("rollup-7-20240229", 1.0, None, "true", None),
        ("rollup-7-20240301", 0.5, None, "[1]", None),
        ("rollup-7-20240302", None, "many", None, "text"),
    ]
    assert_rows_equal(
        union_table.select(
            ["rollup.target", "sum(N)", "N", "Flag", "sum(N).dimension"]
        ),
        expected,
    )
