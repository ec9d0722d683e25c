import pyarrow.parquet as pq
import pytest

from tallyfold.operators.store import deduplicate_rollups
from tallyfold.plans import store
from tallyfold.sources.tables import SCHEMAS
from tests.dataset import assert_job_matches_sql


@pytest.mark.parametrize(
    "job", [store.store_time_series, store.store_heatmap, store.store_spike_alerts]
)
def test_reports_match_reference_sql(spark, data, job):
    assert_job_matches_sql(job, spark, data)


@pytest.mark.parametrize(
    "job", [store.store_compact, store.store_upsert, store.store_refile_by_event_day]
)
def test_store_jobs_are_idempotent(spark, data, tmp_path, job):
    assert_job_matches_sql(job, spark, data, tmp_path)
    assert_job_matches_sql(job, spark, data, tmp_path)


def test_deduplication_is_idempotent(spark, data, tmp_path):
    assert_job_matches_sql(store.store_drop_replays, spark, data, tmp_path)
    deduplicated_df = spark.read.schema(SCHEMAS["stored_rollups"]).parquet(
        str(tmp_path / "rollups")
    )
    assert deduplicated_df.columns[-2:] == ["project", "batch_day"]
    assert deduplicate_rollups(deduplicated_df).count() == deduplicated_df.count()


def test_downsampling_writes_one_table_per_retention_tier(spark, data, tmp_path):
    assert_job_matches_sql(store.store_coarsen, spark, data, tmp_path)
    for tier in store.RETENTION_TIERS:
        assert set(pq.read_table(tmp_path / tier.name)["grain"].to_pylist()) == {
            tier.name
        }
