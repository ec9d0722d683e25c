import json

import pytest

from tallyfold.sources.projects import read_project_file, write_project_file
from tallyfold.sources.tables import load


def test_project_config_round_trips_through_file(spark, data, tmp_path):
    projects_df = load(spark, data.path, "projects")
    path = str(tmp_path / "projects.json")
    write_project_file(projects_df, path, version=3)
    snapshot_df = read_project_file(spark, path)
    write_project_file(projects_df.limit(0), path)
    assert sorted(snapshot_df.collect()) == sorted(
        projects_df.selectExpr("*", "3").collect()
    )
    assert read_project_file(spark, path).isEmpty()


def test_large_project_config_is_written_as_single_json_array(spark, tmp_path):
    columns = (
        "string(id) AS project_id",
        "'' AS project_name",
        "NULL AS dimensions",
        "NULL AS metrics",
    )
    write_project_file(
        spark.range(100_001).selectExpr(*columns), f"{tmp_path}/projects.json"
    )
    assert len(json.loads((tmp_path / "projects.json").read_text())) == 100_001
    assert read_project_file(spark, f"{tmp_path}/projects.json").count() == 100_001


def test_malformed_project_config_raises(spark, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "projects.json").write_text('[{"projectId": 7}, {"projectId"')
    with pytest.raises(Exception, match="projects.json|MALFORMED"):
        read_project_file(spark, str(tmp_path / "projects.json"))
