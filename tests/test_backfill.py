import pyarrow.parquet as pq
from tallyfold.plans import backfill
from tests import plain
from tests.dataset import assert_job_matches_sql, assert_rows_equal


def test_backfill_rollup_job(spark, data, tmp_path):
    records = data.once("archive_records")
    typed_events = plain.build_typed_events(
        data,
        plain.group_by_project_day(
            data.configured(plain.decode_record_events(records))
        ),
        plain.schema,
    )
    expected = plain.metric_rows(
        typed_events, lambda e, name: (e.event.target, e.event.bucket, e.geohash, name)
    )
    malformed = [
        (r.record_id, r.file_name, r.payload)
        for r in records
        if plain.parse(r.payload) is plain.MALFORMED
    ]

    for _ in range(2):
        assert_rows_equal(
            backfill.backfill_rollup_job(spark, data.path, str(tmp_path)), expected
        )
        quarantine = pq.read_table(
            tmp_path / "backup_quarantine",
            columns=["record_id", "file_name", "payload"],
        )
        assert_rows_equal(quarantine, malformed)


def test_backfill_missed_merge(spark, data, tmp_path):
    stream_records_by_id = {
        record.record_id: record for record in data.rows("stream_records")
    }
    missed_records = [
        record
        for record in data.once("archive_records")
        if record.record_id not in stream_records_by_id
    ]
    events = [
        event
        for event in data.configured(
            plain.decode_record_events(
                [*stream_records_by_id.values(), *missed_records]
            )
        )
        if event.time
    ]
    expected = []
    for key, group in plain.group_by(
        events, lambda event: (event.project, event.bucket)
    ).items():
        recovered_count = sum(
            event.row.record_id not in stream_records_by_id for event in group
        )
        *_, latency_sum, latency_count = plain.compute_statistics(
            event.latency for event in group
        )
        outcome = {0: "unchanged", len(group): "inserted"}.get(
            recovered_count, "updated"
        )
        expected.append(
            (*key, len(group), recovered_count, latency_count, latency_sum, outcome)
        )

    for _ in range(2):
        assert_rows_equal(
            backfill.backfill_missed_merge(spark, data.path, str(tmp_path)), expected
        )
        assert_rows_equal(
            pq.read_table(tmp_path / "missed", columns=["record_id"]),
            [(r.record_id,) for r in missed_records],
        )


def test_reconcile_stream_archive(spark, data, tmp_path):
    assert_job_matches_sql(backfill.reconcile_stream_archive, spark, data, tmp_path)
    summary_rows = pq.read_table(tmp_path / "balance").to_pylist()
    mismatch_count = sum(
        row["other_payload"] + row["only_stream"] + row["only_archive"]
        for row in summary_rows
    )
    assert pq.read_table(tmp_path / "differences").num_rows == mismatch_count
