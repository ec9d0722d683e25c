"""Access a test data directory from Spark, DuckDB or Python, and compare query results."""

import math
from collections import Counter, defaultdict
from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyfold.plans import sql
from tallyfold.sources.tables import SCHEMAS
from tests import plain


def _arrow_schema(table: str) -> pa.Schema:
    string = pa.string()
    double = pa.float64()
    timestamp = pa.timestamp("us")
    long = pa.int64()

    def string_fields(*names):
        return dict.fromkeys(names, string)

    location_fields = {"latitude": double, "longitude": double}
    record_fields = {"record_id": long, "arrived_at": timestamp, "shard_id": string}
    fields_by_table = {
        "stream_records": {
            **record_fields,
            "partition_key": string,
            "payload": pa.binary(),
        },
        "archive_records": {
            **record_fields,
            "file_name": string,
            "payload": pa.binary(),
        },
        "event_lines": {"line_id": long, "arrived_at": timestamp, "body": string},
        "app_events": {
            "event_id": long,
            "arrived_at": timestamp,
            **string_fields("project_id", "event_date", "event_type"),
            "user_id": long,
            **string_fields("installation_id", "target_id", "platform"),
            "geolocation": pa.struct(location_fields),
            "ip_address": string,
            "latency": long,
            "event_value": double,
            "metadata": pa.list_(pa.struct(string_fields("meta_key", "meta_value"))),
        },
        "stored_rollups": {
            "row_id": long,
            "batch_start": timestamp,
            "project_id": string,
            "bucket_start": timestamp,
            **string_fields("geohash", "event_type", "platform", "metric"),
            **dict.fromkeys(
                ["min_value", "max_value", "avg_value", "sum_value"], double
            ),
            "value_count": long,
        },
        "projects": {
            **string_fields("project_id", "project_name"),
            "dimensions": pa.list_(string),
            "metrics": pa.list_(
                pa.struct(string_fields("field_name", "field_type", "aggregation_type"))
            ),
        },
    }
    return pa.schema(fields_by_table.get(table, {"network": string, **location_fields}))


def write_rows(
    table: str, rows: list[dict], path: Path, base: str | None = None
) -> None:
    """Write ``rows`` to Parquet with the schema of ``table``, after its rows from the ``base`` directory, if given."""
    arrow_table = pa.Table.from_pylist(rows, _arrow_schema(table))
    if base:
        arrow_table = pa.concat_tables(
            [
                pq.read_table(f"{base}/{table}.parquet").cast(arrow_table.schema),
                arrow_table,
            ]
        )
    pq.write_table(arrow_table, path)


class Dataset:
    def __init__(self, path):
        self.path = str(path)

    @classmethod
    def build(
        cls,
        data_dir: Path,
        rows_by_table: dict[str, list[dict]],
        base: str | None = None,
    ) -> "Dataset":
        data_dir.mkdir(exist_ok=True)
        for name in SCHEMAS:
            write_rows(
                name, rows_by_table.get(name, []), data_dir / f"{name}.parquet", base
            )
        return cls(data_dir)

    @cache
    def rows(self, table: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.path}/{table}.parquet").to_pylist()
        ]

    def once(self, table: str) -> list[SimpleNamespace]:
        """Return the table's rows deduplicated on its first column."""
        return list(
            {next(iter(vars(row).values())): row for row in self.rows(table)}.values()
        )

    def query(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.read_parquet(f"{self.path}/{name}.parquet").create_view(name)
            return pa.table(connection.sql(statement))

    @cached_property
    def projects(self) -> dict[str, plain.Project]:
        return {row.project_id: plain.Project(row) for row in self.rows("projects")}

    @cached_property
    def blocks(self) -> plain.Blocks:
        return plain.Blocks(self.rows("ip4_blocks"), version=4)

    @cached_property
    def line_events(self) -> list[plain.Event]:
        parsed = ((row, plain.parse(row.body)) for row in self.rows("event_lines"))
        return [
            plain.Event(value, row) for row, value in parsed if isinstance(value, dict)
        ]

    @cached_property
    def stream_events(self) -> list[plain.Event]:
        return plain.decode_record_events(self.rows("stream_records"))

    @cached_property
    def feed(self) -> list[SimpleNamespace]:
        """Return the ``app_events`` rows with a project ID and a valid event time, adding ``time`` and ``bucket``."""
        rows_with_time = (
            (row, plain.event_time(row.event_date)) for row in self.rows("app_events")
        )
        return [
            SimpleNamespace(
                **vars(row), time=event_time, bucket=plain.bucket(event_time)
            )
            for row, event_time in rows_with_time
            if event_time and row.project_id is not None
        ]

    def configured(self, events: list[plain.Event]) -> list[plain.Event]:
        return [event for event in events if event.project in self.projects]


def to_tuples(result) -> list[tuple]:
    """Convert a DataFrame or Arrow table to row tuples. List values also become tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        [tuple(v) if isinstance(v, list) else v for v in column.to_pylist()]
        for column in table.columns
    ]
    return list(zip(*columns, strict=True))


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, allowing for floating-point error caused by summation order."""

    def group_floats(rows):
        floats_by_key = defaultdict(list)
        for row in rows:
            key = tuple(float if isinstance(value, float) else value for value in row)
            floats_by_key[key].append(
                [value for value in row if isinstance(value, float)]
            )
        return floats_by_key, Counter(
            {key: len(group) for key, group in floats_by_key.items()}
        )

    actual_floats, actual_counts = group_floats(
        actual if isinstance(actual, list) else to_tuples(actual)
    )
    expected_floats, expected_counts = group_floats(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra or missing:
        raise AssertionError(
            f"{len(extra)} surplus rows: {extra[:4]}\n{len(missing)} missing rows: {missing[:4]}"
        )
    for key, rows in actual_floats.items():
        for left, right in zip(sorted(rows), sorted(expected_floats[key]), strict=True):
            is_close = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                for a, b in zip(left, right, strict=True)
            )
            assert all(is_close), f"{key}: {left} != {right}"


def assert_result_matches_sql(result, dataset: Dataset, statement: str) -> None:
    expected = dataset.query(statement)
    assert result.columns == expected.column_names
    assert expected.num_rows > 0
    assert_rows_equal(result, to_tuples(expected))


def assert_job_matches_sql(job, spark, dataset: Dataset, *args) -> None:
    """Assert that a job returns the same result as its reference SQL."""
    assert_result_matches_sql(
        job(spark, dataset.path, *map(str, args)),
        dataset,
        sql.load_job_sql(job.__name__),
    )


def assert_close_estimates(pairs) -> None:
    """Assert that 99% of (estimate, exact) pairs differ by at most max(2, 20%), and that all zeros match."""
    pairs = list(pairs)
    assert pairs
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)
    assert sum(
        abs(estimate - exact) <= max(2, 0.2 * exact) for estimate, exact in pairs
    ) >= 0.99 * len(pairs)


def assert_loose_estimates(pairs) -> None:
    """Assert that (estimate, exact) pairs have an RMS relative error of at most 0.39, and that all zeros match."""
    pairs = list(pairs)
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)
    squared_errors = [(estimate / exact - 1) ** 2 for estimate, exact in pairs if exact]
    assert math.sqrt(sum(squared_errors) / len(squared_errors)) <= 0.39
