"""Validate each column of flattened rollup documents against the source events."""

import pytest

from tests import plain
from tests.dataset import assert_close_estimates


def _expected_aggregates(
    events: list[plain.TypedEvent], project: plain.Project
) -> dict:
    expected = {}
    for name in events[0].metrics:
        statistics = plain.compute_statistics(event.metrics[name] for event in events)
        expected |= {
            f"{aggregation}({name})": value
            for aggregation, value in zip(plain.AGGREGATIONS, statistics)
        }
    for name in ("Identity_UserId", "TargetId"):
        expected[f"approx_count_distinct({name})"] = plain.distinct(
            plain.to_text(e.event.fields.get(name)) for e in events
        )
    for key, aggregation in project.requests:
        name = f"Metadata_{key}"
        values = [plain.to_text(e.event.read(name, e.schema.get(name))) for e in events]
        results = (
            *plain.compute_statistics(map(plain.number, values))[:4],
            len(values) - values.count(None),
            plain.distinct(values),
        )
        expected[f"{aggregation}({name})"] = results[
            plain.AGGREGATIONS.index(aggregation)
        ]
    return expected


def assert_flat_documents(
    documents: list[dict], events: list[plain.TypedEvent], project: plain.Project
) -> None:
    """Assert that ``documents`` are the rollup of ``events``, which must share a schema. Treat a missing count as 0."""
    columns = ["Geohash", *project.dimension_columns(events[0].schema)]
    docs_by_key = {
        (doc["EventDate"], *(plain.to_text(doc.get(name)) for name in columns)): doc
        for doc in documents
    }
    groups = plain.group_by(
        events, lambda e: (e.event.bucket, e.geohash, *e.dimensions.values())
    )
    assert len(documents) == len(groups)

    estimates = []
    for key, group in groups.items():
        for name, expected in _expected_aggregates(group, project).items():
            actual = docs_by_key[key].get(name)
            if name.startswith("approx_count_distinct("):
                estimates.append((actual, expected))
            elif name.startswith("count("):
                assert (actual or 0) == expected, name
            else:
                assert actual == expected or actual == pytest.approx(expected), name
    assert_close_estimates(estimates)
