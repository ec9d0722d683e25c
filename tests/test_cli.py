"""CLI tests that run in the shared test Spark session, using synthetic records and configuration."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfold.cli import main
from tallyfold.plans.catalog import JOBS
from tallyfold.sources.tables import load
from tests import odd_rows
from tests.dataset import assert_rows_equal, write_rows

SERVICE_OPTIONS = {
    "--batch-seconds": 60,
    "--output-partitions": 2,
    "--output": "out",
    "--checkpoint": "checkpoint",
}


class Deployment:
    """Input and configuration files for running the service and the backfill."""

    def __init__(self, folder: Path):
        self.folder = folder
        (folder / "records").mkdir()
        (folder / "ip4.csv").write_text(
            "network,owner,latitude,longitude\n9.1.0.0/16,x,1.5,2.5\n"
        )
        (folder / "ip6.csv").write_text("network,latitude,longitude\nfd00::/8,-30,40\n")

    def configure(self, *project_ids: int) -> None:
        (self.folder / "projects.json").write_text(
            json.dumps([{"projectId": project_id} for project_id in project_ids])
        )

    def deliver(self, arrived_at, *bodies: str) -> dict:
        record = odd_rows.record(odd_rows.wrap_in_envelope(*bodies), arrived_at)
        write_rows(
            "stream_records",
            [record],
            self.folder / "records" / f"{record['record_id']}.parquet",
        )
        return record

    def run(self, command: str, *extra_args: str) -> None:
        paths = {"projects": "projects.json", "ip4-blocks": "ip4.csv", "output": "out"}
        main(
            [
                command,
                *(f"--{option}={self.folder / name}" for option, name in paths.items()),
                *extra_args,
            ]
        )

    def serve(self, *extra_args: str) -> None:
        path_args = (
            f"--records={self.folder}/records",
            f"--checkpoint={self.folder}/checkpoint",
        )
        self.run(
            "serve",
            *path_args,
            "--batch-seconds=60",
            "--output-partitions=2",
            "--until-idle",
            *extra_args,
        )


@pytest.mark.parametrize("missing", SERVICE_OPTIONS)
def test_serve_fails_without_required_option(capsys, missing):
    args = [
        f"{option}={value}"
        for option, value in SERVICE_OPTIONS.items()
        if option != missing
    ]
    with pytest.raises(SystemExit):
        main(
            ["serve", "--records=in", "--projects=p.json", "--ip4-blocks=b.csv", *args]
        )
    assert f"required: {missing}\n" in capsys.readouterr().err


def test_export_writes_targets_to_stored_rollups(spark, tmp_path):
    deployment = Deployment(tmp_path)
    deployment.configure(7)
    bodies = [
        odd_rows.event(
            EventType="buy", Device={"Platform": "tv"}, Tag=str(n), Latency=n
        )
        for n in (1, 4)
    ]
    write_rows(
        "archive_records",
        [odd_rows.record(odd_rows.wrap_in_envelope(*bodies))],
        tmp_path / "backup.parquet",
    )
    deployment.run("backfill", f"--backup={tmp_path}/backup.parquet", "--format=orc")
    main(
        [
            "export",
            f"--output={tmp_path}/out",
            "--format=orc",
            f"--store={tmp_path}/stored_rollups.parquet",
        ]
    )
    expected = (
        odd_rows.NOON,
        "7",
        odd_rows.at(minutes=-5),
        None,
        "buy",
        "tv",
        "Latency",
        1.0,
        4.0,
        2.5,
        5.0,
        2,
    )
    assert_rows_equal(
        load(spark, str(tmp_path), "stored_rollups").drop("row_id"), [expected]
    )


def test_serve_and_backfill_write_same_flat_documents_to_connector(spark, tmp_path):
    def read_connector_output() -> list[dict]:
        lines = (
            line
            for file in tmp_path.glob("sent/rollup-7-20240229/**/part-*")
            for line in file.open()
        )
        return sorted(map(json.loads, lines), key=lambda document: document["Kind"])

    deployment = Deployment(tmp_path)
    deployment.configure(7)
    record = deployment.deliver(
        odd_rows.at(), odd_rows.event(Kind="a", Latency=2), odd_rows.event(Kind="b")
    )
    connector_args = "--connector", "json", f"{tmp_path}/sent/{{target}}"
    deployment.serve("--start=earliest", "--intake-cap=5", *connector_args)
    service_output = read_connector_output()
    assert [
        (document["Kind"], document.get("sum(Latency)")) for document in service_output
    ] == [("a", 2), ("b", None)]
    assert not (tmp_path / "out" / "targets").exists()

    write_rows("archive_records", [record], tmp_path / "backup.parquet")
    deployment.run("backfill", f"--backup={tmp_path}/backup.parquet", *connector_args)
    assert read_connector_output() == service_output


def test_run_command_executes_job(spark, data, tmp_path):
    main(
        [
            "run",
            "project_config_load",
            data.path,
            f"--output={tmp_path}",
            f"--result={tmp_path}/result",
        ]
    )
    assert len(json.loads((tmp_path / "projects.json").read_text())) == len(
        data.projects
    )
    assert set(pq.read_table(tmp_path / "result")["project_id"].to_pylist()) == set(
        data.projects
    )
    with pytest.raises(SystemExit, match="writes no tables"):
        main(["run", "shard_load", data.path, f"--output={tmp_path}"])


def test_every_job_is_listed_and_documented(capsys):
    main(["jobs"])
    assert [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ] == list(JOBS)
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in job_docs] == []
