"""Jobs that reconcile the stream with its raw backup and backfill roll-ups from the backup or a quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import times
from tallyfold.functions.statistics import merge_summaries
from tallyfold.operators import events, rollup
from tallyfold.operators.columns import declare_columns
from tallyfold.operators.locations import AddressIndex
from tallyfold.operators.projects import Projects
from tallyfold.operators.reading import inferred_reading
from tallyfold.operators.schemas import PER_PROJECT_DAY
from tallyfold.operators.skew import repartition_if_small
from tallyfold.plans import inputs
from tallyfold.sinks.connector import ConnectorStore
from tallyfold.sinks.documents import DocumentStore
from tallyfold.sinks.quarantine import EventQuarantine
from tallyfold.sinks.tables import (
    rebalance_for_write,
    read_table,
    replace_partitions,
    write_and_read_back,
    write_table,
)
from tallyfold.sinks.upsert import UpsertTable
from tallyfold.sources.projects import read_project_file, write_project_file
from tallyfold.sources.tables import SCHEMAS, load, table_path
from tallyfold.workspace import cached, new_temp_path, staged


def rebuild_targets(
    spark: SparkSession,
    backup: str,
    store: DocumentStore | ConnectorStore,
    quarantine: str,
    projects: Projects,
    addresses: AddressIndex,
) -> None:
    """Roll up the Parquet backup at ``backup``, and overwrite the daily targets that it has events for.

    An overwritten target contains only the backup's events, so the backup must cover whole days. Records are
    deduplicated, and each day's schema is inferred from all of its events, so schema pinning loses no data.
    """
    records = (
        spark.read.schema(SCHEMAS["archive_records"])
        .parquet(backup)
        .dropDuplicates(["record_id"])
    )
    filtered = projects.mark(events.decode_records(records, *rollup.MEMBERS)).filter(
        "is_configured OR kind = 'malformed'"
    )
    with staged(events.with_batch(events.with_arrival_day(filtered))) as decoded:
        malformed = decoded.filter("kind = 'malformed'").select(
            *records.columns, "arrival_day"
        )
        replace_partitions(
            rebalance_for_write(malformed, ["arrival_day"]), quarantine, ["arrival_day"]
        )
        with inferred_reading(
            decoded.filter("is_configured"), projects, PER_PROJECT_DAY
        ) as inferred:
            use_sketches = isinstance(store, DocumentStore) and store.is_flat
            documents = rollup.roll_up(
                inferred, addresses, "batch_start", sketches=use_sketches
            )
            store.replace(
                documents, declare_columns(inferred.schema, projects, PER_PROJECT_DAY)
            )


def backfill_rollup_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild daily targets from the raw backup, to repair days on which the service was down.

    The job is idempotent and overwrites only the ``targets`` that the backup has events for. Non-JSON
    payloads go to ``backup_quarantine``. Returns one row per target, bucket, geohash and metric.
    """
    output = output or new_temp_path(spark, "backfill")
    store = DocumentStore(f"{output}/targets")
    rebuild_targets(
        spark,
        table_path(data_dir, "archive_records"),
        store,
        f"{output}/backup_quarantine",
        inputs.projects(spark, data_dir),
        inputs.load_address_index(spark, data_dir),
    )
    keys = ["target_name", "bucket_start", "geohash"]
    return (
        rollup.metric_rows(store.read(spark), *keys)
        .groupBy(*keys, "metric")
        .agg(*merge_summaries())
    )


def _aggregate_bucket_totals(
    records: DataFrame, projects: Projects, recovered: bool
) -> DataFrame:
    """Aggregate totals per project and bucket. Deduplicates after decoding to avoid shuffling payloads."""
    decoded = events.extract_record_events(
        repartition_if_small(records),
        events.PROJECT_ID,
        events.EVENT_TIME,
        events.LATENCY,
    )
    routed = events.assign_time_buckets(projects.route(decoded))
    return (
        routed.select(
            "record_id", "event_position", "project_id", "bucket_start", "latency"
        )
        .distinct()
        .groupBy("project_id", "bucket_start")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.lit(recovered)).alias("recovered_events"),
            F.count("latency").alias("latency_count"),
            F.sum("latency").alias("latency_sum"),
        )
    )


def backfill_missed_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert records found only in the backup into the stream's totals, without rebuilding any day.

    Writes the ``totals`` and the list of ``missed`` records. The totals table tracks merged record ids, so
    reruns on the same ``output`` are incremental and idempotent. Returns one row per project and bucket, with
    the number of recovered events and whether the row was inserted, updated or unchanged.
    """
    output = output or new_temp_path(spark, "missed-records")
    projects = inputs.projects(spark, data_dir)
    stream = load(spark, data_dir, "stream_records")
    totals = UpsertTable(
        f"{output}/totals",
        "project_id string, bucket_start timestamp_ntz, "
        "events bigint, recovered_events bigint, latency_count bigint, latency_sum double",
        keys=["project_id", "bucket_start"],
        time_column="bucket_start",
        merges=[
            F.sum(name).alias(name)
            for name in ("events", "recovered_events", "latency_count", "latency_sum")
        ],
    )
    totals.merge_new(
        stream,
        "record_id",
        lambda records: _aggregate_bucket_totals(records, projects, recovered=False),
    )

    backup = events.with_arrival_day(load(spark, data_dir, "archive_records"))
    backup_metadata = backup.drop("payload").dropDuplicates(["record_id"])
    logged_ids = read_table(spark, f"{output}/missed", backup_metadata.schema).select(
        "record_id"
    )
    known_ids = totals.merged_ids(spark, "record_id", "bigint").union(logged_ids)
    missed = rebalance_for_write(
        backup_metadata.join(known_ids, "record_id", "left_anti"), ["arrival_day"]
    )
    missed.write.parquet(f"{output}/missed", "append", "arrival_day")
    totals.merge_new(
        backup,
        "record_id",
        lambda records: _aggregate_bucket_totals(records, projects, recovered=True),
    )
    outcome = "CASE recovered_events WHEN 0 THEN 'unchanged' WHEN events THEN 'inserted' ELSE 'updated' END AS outcome"
    return totals.read(spark).selectExpr("*", outcome)


def quarantine_redrive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register projects that sent events before they were configured, and replay their quarantined events.

    A first pass writes the daily ``targets`` and a ``quarantine`` of events it cannot roll up. Unconfigured
    projects found there are added to ``projects.json``, and the quarantine is replayed. Returns one row per project
    and arrival day, with the recovered and remaining event counts and the target's resulting buckets and latency.
    """
    output = output or new_temp_path(spark, "redrive")
    store = DocumentStore(f"{output}/targets")
    configured = load(spark, data_dir, "projects")
    addresses = AddressIndex(load(spark, data_dir, "ip4_blocks"), reusable=True)
    quarantine = EventQuarantine(f"{output}/quarantine", store, addresses)
    quarantine.admit(inputs.records(spark, data_dir), Projects(configured))

    unconfigured = (
        quarantine.read(spark)
        .select("project_id")
        .distinct()
        .join(configured, "project_id", "left_anti")
    )
    updated_config = configured.unionByName(
        unconfigured.selectExpr("*", "project_id AS project_name"),
        allowMissingColumns=True,
    )
    write_project_file(updated_config, f"{output}/projects.json", version=2)
    quarantine.replay(
        spark, Projects(read_project_file(spark, f"{output}/projects.json"))
    )

    written = store.read(spark).selectExpr(
        "project_id",
        "date(batch_start) AS arrival_day",
        "bucket_start",
        "get(filter(metrics, metric -> metric.name = 'Latency'), 0) AS latency",
    )
    quarantined = events.with_arrival_day(quarantine.read(spark)).select(
        *PER_PROJECT_DAY, "is_recovered"
    )
    return (
        written.unionByName(quarantined, allowMissingColumns=True)
        .groupBy(*PER_PROJECT_DAY)
        .agg(
            F.expr("count_if(is_recovered) AS recovered"),
            F.expr("count_if(NOT is_recovered) AS remaining"),
            F.expr("count(DISTINCT bucket_start) AS buckets"),
            F.expr("coalesce(sum(latency.count), 0) AS latency_count"),
            F.expr("sum(latency.sum) AS latency_sum"),
        )
    )


def reconcile_stream_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check that the stream and the backup contain the same records over the backup's time range.

    Writes the ``differences``. Returns one row per shard and hour, counting the records that match, differ
    or exist on one side only.

    Payloads are compared by SHA-256, so only digests are shuffled. The stream is filtered to records within
    the backup's time range or id range.
    """
    output = output or new_temp_path(spark, "reconciliation")
    backup = load(spark, data_dir, "archive_records")
    min_id, max_id, earliest, latest = backup.selectExpr(
        "min(record_id)",
        "max(record_id)",
        "string(min(arrived_at))",
        "string(max(arrived_at))",
    ).collect()[0]
    in_time_range = F.col("arrived_at").between(
        F.lit(earliest).cast("timestamp_ntz"), F.lit(latest).cast("timestamp_ntz")
    )
    stream = load(spark, data_dir, "stream_records").filter(
        in_time_range | F.col("record_id").between(min_id, max_id)
    )

    def hash_records(records: DataFrame, alias: str) -> DataFrame:
        summary = F.struct(
            "shard_id", "arrived_at", F.sha2("payload", 256).alias("digest")
        )
        return records.select("record_id", summary.alias(alias)).distinct()

    match_status = (
        F.when(F.isnull("backup"), "only_stream")
        .when(F.isnull("stream"), "only_archive")
        .when(F.expr("stream.digest = backup.digest"), "same_payload")
        .otherwise("other_payload")
    )
    compared = (
        hash_records(stream, "stream")
        .join(hash_records(backup, "backup"), "record_id", "full")
        .select(
            "record_id",
            F.coalesce("stream", "backup").alias("seen"),
            match_status.alias("verdict"),
        )
        .select("record_id", "seen.shard_id", "seen.arrived_at", "verdict")
        .filter(in_time_range | (F.col("verdict") != "only_stream"))
    )
    statuses = ("same_payload", "other_payload", "only_stream", "only_archive")
    with cached(compared):
        write_table(
            rebalance_for_write(compared.filter("verdict != 'same_payload'")),
            f"{output}/differences",
        )
        status_counts = compared.groupBy(
            "shard_id", times.hour_start(F.col("arrived_at")).alias("hour_start")
        ).agg(
            *(
                F.count_if(F.col("verdict") == status).alias(status)
                for status in statuses
            )
        )
        return write_and_read_back(status_counts, f"{output}/balance")
