from collections import Counter

import pyarrow.parquet as pq

from tallyfold.plans import fields
from tests import plain
from tests.dataset import assert_job_matches_sql, assert_rows_equal


def test_metadata_typing(spark, data):
    expected = []
    for row in data.once("app_events"):
        for key, text in plain.metadata(row).items():
            number = plain.number(text)
            expected.append(
                (
                    row.event_id,
                    key,
                    number,
                    text if number is None else plain.format_double(number),
                )
            )
    assert_rows_equal(fields.metadata_typing(spark, data.path), expected)


def test_metadata_key_types(spark, data):
    assert_job_matches_sql(fields.metadata_key_types, spark, data)


def test_flatten_events(spark, data):
    expected = [
        (
            event.row.line_id,
            leaf.name,
            len(leaf.path),
            leaf.type,
            plain.to_text(leaf.value),
        )
        for event in data.line_events
        for leaf in event.leaves
    ]
    assert_rows_equal(fields.flatten_events(spark, data.path), expected)


def test_field_clashes(spark, data):
    expected = []
    for project, events in plain.group_by_project(
        event for event in data.line_events if event.project
    ).items():
        paths_by_name = plain.group_by(
            {(leaf.name, leaf.path) for event in events for leaf in event.leaves},
            lambda pair: pair[0],
        )
        object_paths = {
            member.path
            for event in events
            for member in event.members
            if member.type == "object"
        }
        lowercase_name_counts = Counter(map(plain.ascii_lower, paths_by_name))
        for name, pairs in paths_by_name.items():
            line_ids = [event.row.line_id for event in events if name in event.fields]
            conflicts = {
                "same_name": len(pairs) > 1,
                "letter_case": lowercase_name_counts[plain.ascii_lower(name)] > 1,
                "object_and_value": any(path in object_paths for _, path in pairs),
            }
            expected += [
                (project, name, conflict, len(line_ids), min(line_ids))
                for conflict, detected in conflicts.items()
                if detected
            ]
    assert_rows_equal(fields.field_clashes(spark, data.path), expected)


def test_drop_noise_fields(spark, data, tmp_path):
    expected, expected_fields = [], {}
    for event in data.line_events:
        retained_fields = {
            name: plain.to_text(value)
            for name, value in event.fields.items()
            if not plain.is_noise_field(name)
        }
        expected_fields[event.row.line_id] = retained_fields
        expected.append(
            (
                event.row.line_id,
                ",".join(sorted(retained_fields)),
                len(retained_fields),
                len(event.fields) - len(retained_fields),
            )
        )
    assert_rows_equal(
        fields.drop_noise_fields(spark, data.path, str(tmp_path)), expected
    )
    written_rows = pq.read_table(tmp_path / "events").to_pylist()
    assert {
        row["line_id"]: {field["name"]: field["text"] for field in row["fields"]}
        for row in written_rows
    } == expected_fields


def test_required_fields_check(spark, data):
    expected = []
    for (project, day), events in plain.group_by_project_day(
        data.configured(data.line_events)
    ).items():
        batches = plain.group_by(events, lambda event: event.batch).values()
        for name in {"EventDate", "Identity_UserId", "TargetId"} | data.projects[
            project
        ].fields - {"Metadata_"}:
            events_missing = sum(name not in event.fields for event in events)
            batches_missing = sum(
                all(name not in event.fields for event in batch) for batch in batches
            )
            expected.append(
                (
                    project,
                    day,
                    name,
                    len(events),
                    events_missing,
                    len(batches),
                    batches_missing,
                )
            )
    assert_rows_equal(fields.required_fields_check(spark, data.path), expected)
