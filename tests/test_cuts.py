"""Streaming tests on incrementally delivered synthetic rows: results must not depend on micro-batch boundaries."""

import itertools
import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tallyfold.operators.locations import AddressIndex
from tallyfold.operators.projects import Projects
from tallyfold.sources.projects import write_project_file
from tallyfold.sources.tables import SCHEMAS, load
from tallyfold.streaming import intake, rollups
from tallyfold.streaming.runs import Run
from tests.dataset import Dataset, assert_rows_equal, write_rows
from tests.odd_rows import (
    NOON,
    at,
    event,
    make_feed_row,
    line,
    project,
    record,
    wrap_in_envelope,
)


class StreamSource:
    """A Parquet file source for one input table: the input directory and the streaming DataFrame that reads it."""

    def __init__(self, spark, folder, table: str):
        self.folder = folder / "source"
        self.table = table
        self._numbers = itertools.count()
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.folder))

    def deliver(self, *rows: dict) -> None:
        write_rows(
            self.table, list(rows), self.folder / f"{next(self._numbers)}.parquet"
        )


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data = Dataset.build(
        tmp_path_factory.mktemp("settings"), {"projects": [project("7"), project("8")]}
    )
    return lambda name: load(spark, data.path, name)


@pytest.fixture
def run(tmp_path) -> Run:
    return Run.under(str(tmp_path / "out"))


def make_record_at(second: int, shard_id: str = "hot", **event_fields) -> dict:
    return record(wrap_in_envelope(event(**event_fields)), at(seconds=second), shard_id)


def select_metric_sums(documents_df):
    return documents_df.selectExpr("batch_start", "metrics.name", "metrics.sum")


@pytest.mark.parametrize("configured", [0, 3, 300])
def test_configured_projects_are_flagged_for_any_project_count(
    spark, make_data, configured
):
    data = make_data(projects=[project(str(number)) for number in range(configured)])
    events_df = spark.range(-1, 310).selectExpr("string(nullif(id, -1)) AS project_id")
    flagged_df = Projects(load(spark, data.path, "projects")).marker(events_df)
    assert_rows_equal(
        flagged_df,
        [(None, False), *((str(number), number < configured) for number in range(310))],
    )


def test_minute_split_across_micro_batches_has_one_row_and_one_watermark(
    spark, tmp_path, tables, run
):
    source = StreamSource(spark, tmp_path, "app_events")
    late_events_run = Run.under(str(tmp_path / "diverted"))
    for second, minute in ((1, 58), (2, 10), (3, 10), (60, 10)):
        source.deliver(
            make_feed_row(at(seconds=second), event_date=f"2024-02-29T11:{minute}:00")
        )
        rollups.start_batch_rollups(
            source.stream, Projects(tables("projects")), run
        ).awaitTermination()
        rollups.start_late_event_routing(
            source.stream, late_events_run
        ).awaitTermination()
    rollups_df = rollups.BATCH_ROLLUPS.read(spark, run.output).selectExpr(
        "batch_start", "minute(bucket_start)", "events"
    )
    assert_rows_equal(
        rollups_df, [(NOON, 55, 1), (NOON, 10, 2), (at(minutes=1), 10, 1)]
    )
    assert_rows_equal(
        rollups.LATE_EVENTS.read(spark, late_events_run.output).select("arrived_at"),
        [(at(minutes=1),)],
    )


def test_backlog_is_skipped_on_first_start_but_not_on_restart(
    spark, tmp_path, tables, run
):
    source = StreamSource(spark, tmp_path, "stream_records")
    for second in (1, 2, 3):
        source.deliver(make_record_at(second))
        intake.start_bucket_counts(
            source.stream, Projects(tables("projects")), run
        ).awaitTermination()
    expected = [("7", at(minutes=-5), 1, at(seconds=second)) for second in (2, 3)]
    assert_rows_equal(intake.BUCKET_COUNTS.read(spark, run.output), expected)


def test_running_query_picks_up_new_project(spark, tmp_path, tables, run):
    source = StreamSource(spark, tmp_path, "app_events")
    config_path = str(tmp_path / "projects.json")
    source.deliver(make_feed_row(), make_feed_row(project_id="8"))
    write_project_file(
        tables("projects").filter("project_id = '7'"), config_path, version=1
    )
    query = rollups.start_configured_counts(
        source.stream, config_path, replace(run, interval_seconds=0)
    )
    query.processAllAvailable()
    write_project_file(tables("projects"), config_path, version=2)
    spark.read.parquet(f"{source.folder}/0.parquet").write.parquet(
        str(source.folder), mode="append"
    )
    query.processAllAvailable()
    query.stop()
    counts_df = rollups.CONFIGURED_COUNTS.read(spark, run.output).select(
        "project_id", "config_version", "events"
    )
    assert_rows_equal(counts_df, [("7", 1, 1), ("7", 2, 1), ("8", 2, 1)])
