"""Tests for quarantining invalid input. All records, including the malformed ones, are synthetic."""

import pyarrow.parquet as pq
import pytest

from tallyfold.operators.skew import BROADCAST_LIMIT_SETTING
from tallyfold.plans import ingest
from tests.dataset import assert_rows_equal
from tests.odd_rows import event, project, record, wrap_in_envelope


@pytest.mark.parametrize("limit", [10_000, 300])
def test_quarantine_sizes_errors_without_collecting_them(
    spark, make_data, tmp_path, configure, fetched, limit
):
    mixed_record = record(wrap_in_envelope(event(), "1", event(99), "2"))
    null_payload_record = record("", None, None) | {"payload": None}
    null_id_record = record(wrap_in_envelope(event(), "1")) | {"record_id": None}
    data = make_data(
        stream_records=[
            mixed_record,
            mixed_record,
            null_payload_record,
            null_id_record,
            record("[]"),
        ],
        projects=[project("7")],
    )
    configure(BROADCAST_LIMIT_SETTING, limit)
    quarantined_df = ingest.quarantine_bad_input(spark, data.path, f"{tmp_path}/out")

    # Only the project config is fetched for sizing. Errors over the limit are not broadcast, so hot-key detection runs.
    fetched_tables = [
        file.rpartition("/")[2] for files in fetched for file in files or ["cache"]
    ]
    assert fetched_tables == ["projects.parquet"] + ["stream_records.parquet"] * (
        limit < 10_000
    )
    expected_errors = [
        (mixed_record["record_id"], *error)
        for error in ((2, "not_object"), (3, "unconfigured"), (4, "not_object"))
    ]
    assert_rows_equal(
        quarantined_df.select("record_id", "event_position", "reason"),
        [*expected_errors, (null_payload_record["record_id"], 0, "malformed")],
    )
    valid_events = pq.read_table(
        tmp_path / "out" / "good_events", columns=["record_id", "event_position"]
    )
    assert_rows_equal(valid_events, [(mixed_record["record_id"], 1), (None, 1)])


@pytest.mark.parametrize(
    ("payloads", "reasons"),
    [([], []), ([wrap_in_envelope(event())], []), (["7"], [("no_list",)])],
)
def test_quarantine_handles_empty_all_valid_and_all_invalid_input(
    spark, make_data, payloads, reasons
):
    data = make_data(
        stream_records=list(map(record, payloads)), projects=[project("7")]
    )
    assert_rows_equal(
        ingest.quarantine_bad_input(spark, data.path).select("reason"), reasons
    )
