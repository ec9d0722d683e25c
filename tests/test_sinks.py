"""Tests for sink failure recovery and idempotency."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyfold import workspace
from tallyfold.sinks import upsert
from tallyfold.sinks.snapshots import publish_snapshot, read_snapshot
from tallyfold.sinks.tables import MicroBatchState, replace_partitions
from tests.dataset import assert_rows_equal

MONDAY = date(2024, 2, 26)
TUESDAY = date(2024, 2, 27)
COUNTS_SCHEMA = "day date, name string, events bigint"


@pytest.fixture
def counts(tmp_path):
    return upsert.UpsertTable(
        str(tmp_path),
        COUNTS_SCHEMA,
        ["day", "name"],
        "day",
        [F.sum("events").alias("events")],
    )


def test_upsert_rewrites_only_affected_partitions(spark, counts, tmp_path):
    counts.upsert(
        spark.createDataFrame([(MONDAY, "a", 1), (TUESDAY, None, 2)], COUNTS_SCHEMA), 0
    )
    monday_files = set(tmp_path.glob(f"period={MONDAY}/*"))
    counts.upsert(
        spark.createDataFrame([(TUESDAY, None, 3), (TUESDAY, "b", 4)], COUNTS_SCHEMA), 1
    )
    assert_rows_equal(
        counts.read(spark), [(MONDAY, "a", 1), (TUESDAY, None, 5), (TUESDAY, "b", 4)]
    )
    assert monday_files and monday_files == set(tmp_path.glob(f"period={MONDAY}/*"))


@pytest.mark.parametrize("failing_load", [0, 1])
def test_upsert_retry_after_partition_overwrite_does_not_double_count(
    spark, counts, monkeypatch, failing_load
):
    def replace_then_fail(*args):
        replace_partitions(*args)
        raise OSError("lost the machine")

    updates_df = spark.createDataFrame([(MONDAY, "a", 1)], COUNTS_SCHEMA)
    for load_id in (0, 1):
        if load_id == failing_load:
            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(upsert, "replace_partitions", replace_then_fail)
                counts.upsert(updates_df, load_id)
        counts.upsert(updates_df, load_id)
    assert_rows_equal(counts.read(spark), [(MONDAY, "a", 2)])


def test_next_merge_recovers_merge_that_failed_after_recording_ids(
    spark, counts, monkeypatch
):
    def merge_events(ids: range) -> None:
        events_df = spark.range(ids.start, ids.stop).select(
            "id", F.lit(MONDAY).alias("day"), F.lit("a").alias("name")
        )
        counts.merge_new(
            events_df,
            "id",
            lambda df: df.groupBy("day", "name").agg(F.count("*").alias("events")),
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(upsert, "replace_partitions", None)
        merge_events(range(3))
    merge_events(range(2, 5))
    assert_rows_equal(counts.read(spark), [(MONDAY, "a", 5)])


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    publish_snapshot(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish_snapshot(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id"),
            str(tmp_path),
        )
    assert read_snapshot(spark, str(tmp_path), "id bigint").count() == 2
    publish_snapshot(spark.range(3), str(tmp_path))
    assert read_snapshot(spark, str(tmp_path), "id bigint").count() == 3


def test_retried_micro_batch_reads_state_from_previous_batch(spark, tmp_path):
    state = MicroBatchState("ids", "id bigint")
    state_dir = str(tmp_path)
    for batch_id, state_df in enumerate(
        [spark.range(1), spark.range(2), spark.range(0)]
    ):
        state.hand_on(state_df, state_dir, batch_id)
    assert [
        state.received(spark, state_dir, batch_id).count() for batch_id in (2, 3)
    ] == [2, 0]


def test_intermediate_tables_use_shared_dir_and_are_cleaned_up(spark):
    def get_table_dir(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    with workspace.staged(spark.range(3)) as staged_df:
        staging_dir = get_table_dir(staged_df)
        assert staging_dir.is_relative_to(
            spark.conf.get(workspace.SHARED_FOLDER_SETTING)
        )
        checkpoint = workspace.IterationCheckpoint()
        first_df = checkpoint.advance(staged_df)
    second_df = checkpoint.advance(first_df)
    assert not staging_dir.exists() and not get_table_dir(first_df).exists()
    assert second_df.count() == 3


def test_cluster_requires_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.get_shared_dir(cluster_session)
