"""Ingestion jobs that decode, route and audit incoming records."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import times
from tallyfold.functions.json_text import value_at
from tallyfold.functions.statistics import most_frequent
from tallyfold.operators import events
from tallyfold.operators.events import EVENT_JSON, EVENT_TIME, PROJECT_ID, EventColumn
from tallyfold.operators.projects import validate_metrics
from tallyfold.operators.skew import LookupTable
from tallyfold.plans import inputs
from tallyfold.sinks.tables import rebalance_for_write, write_and_read_back, write_table
from tallyfold.sources.projects import read_project_file, write_project_file
from tallyfold.sources.records import SHARD_RECORDS_PER_SECOND
from tallyfold.sources.tables import load
from tallyfold.workspace import cached, materialize, new_temp_path

WELL_KNOWN_MEMBERS = (
    PROJECT_ID,
    EventColumn("event_type", value_at("EventType"), events.as_text),
    EventColumn("user_id", value_at("Identity", "UserId"), events.as_text),
    EventColumn("target_id", value_at("TargetId"), events.as_text),
    EventColumn("platform", value_at("Device", "Platform"), events.as_text),
    EventColumn("latency", value_at("Latency"), events.as_bigint),
    EventColumn(
        "screen_width", value_at("Device", "Screen", "Width"), events.as_bigint
    ),
    EventColumn("event_value", value_at("Value"), events.as_double),
    events.LATITUDE,
)

# Conservative estimate of the errors' broadcast size: one row per record and reason, with an array of positions.
_ERROR_BYTES_SQL = """
    160 * approx_count_distinct(if(reason IS NULL, NULL, xxhash64(record_id, reason))) + 4 * count(reason) AS bytes
"""


def envelope_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record's envelope, and count the elements and events it contains.

    This helps identify producers that wrap their events incorrectly. Returns one row per record; its ``kind``
    is ``wrapped``, ``bare``, ``other`` or ``malformed``.
    """
    records = inputs.records(spark, data_dir).withColumn(
        "payload_bytes", F.octet_length("payload").cast("bigint")
    )
    return (
        events.parse_envelopes(records)
        .select("record_id", "kind", "elements", "events", "payload_bytes")
        .distinct()
    )


def explode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode records into one row per event, keeping the record id and position for lineage.

    Each row has the event's project, type, date and latency, and its JSON with duplicate keys removed.
    """
    event_columns = (
        PROJECT_ID,
        events.EVENT_TYPE,
        events.EVENT_DATE,
        events.LATENCY,
        events.MEMBER_COUNT,
        EVENT_JSON,
    )
    exploded = events.extract_record_events(
        inputs.records(spark, data_dir), *event_columns
    )
    return exploded.select(
        "record_id", "event_position", *(spec.column for spec in event_columns)
    )


def quarantine_bad_input(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every record or element that cannot be rolled up, and return each with its rejection reason.

    Writes ``good_events`` and ``quarantine``. The quarantine has one row per record and reason, with the
    original payload and the rejected positions, so the payload is not duplicated for each element.
    """
    output = output or new_temp_path(spark, "quarantine")
    decoded = events.decode_records(
        inputs.records(spark, data_dir), PROJECT_ID, EVENT_TIME, EVENT_JSON
    )
    validated = (
        inputs.projects(spark, data_dir)
        .mark(decoded)
        .withColumn("reason", events.rejection_reason())
    )
    columns = [
        "record_id",
        "event_position",
        "arrived_at",
        "project_id",
        "event_time",
        "event_json",
    ]

    with cached(validated.select(*columns, "reason").distinct()) as elements:
        # Estimate the errors' size during the write; otherwise the lookup would compute them twice.
        size_observation = Observation()
        valid = elements.observe(size_observation, F.expr(_ERROR_BYTES_SQL)).filter(
            "reason IS NULL AND event_position > 0"
        )
        write_table(valid.select(columns), f"{output}/good_events")
        errors = (
            elements.filter("reason IS NOT NULL")
            .groupBy("record_id", "reason")
            .agg(
                F.sort_array(F.collect_list("event_position")).alias("event_positions")
            )
        )
        source_records = LookupTable(
            errors, ["record_id"], size_observation.get["bytes"]
        ).join(load(spark, data_dir, "stream_records"))
        rejected = events.with_arrival_day(
            source_records.dropDuplicates(["record_id", "reason"])
        )
        quarantine = write_and_read_back(
            rejected, f"{output}/quarantine", ["reason", "arrival_day"]
        )
    return quarantine.select(
        "record_id",
        F.explode("event_positions").alias("event_position"),
        "reason",
        "shard_id",
        "arrived_at",
    )


def event_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the records and events received on each arrival day with their processing outcomes.

    Every event is counted either as ``rolled_up`` or under its rejection reason, so none is dropped silently.
    """
    decoded = events.decode_records(
        inputs.records(spark, data_dir), PROJECT_ID, EVENT_TIME
    )
    flagged = inputs.projects(spark, data_dir).mark(events.with_arrival_day(decoded))
    return (
        flagged.withColumn("reason", events.rejection_reason())
        .withColumns(
            {
                "opens_record": F.expr("event_position <= 1"),
                "good": F.expr("is_event AND reason IS NULL"),
            }
        )
        .groupBy("arrival_day")
        .agg(
            F.count_if("opens_record").alias("records"),
            (F.count_if("opens_record") - F.count_distinct("record_id")).alias(
                "redelivered"
            ),
            F.expr("count_if(opens_record AND events = 0)").alias("eventless_records"),
            F.count_if("is_event").alias("events"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in ("no_project", "unconfigured", "no_event_time")
            ),
            F.count_if("good").alias("rolled_up"),
            F.expr("count_if(good AND date(event_time) != arrival_day)").alias(
                "other_day"
            ),
        )
    )


def project_config_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the configuration as ``projects.json``, read that file, and check every configured metric.

    The service skips faulty entries without a word. Returns a row per entry, whose ``status`` says why.
    """
    path = f"{output or new_temp_path(spark, 'configuration')}/projects.json"
    write_project_file(load(spark, data_dir, "projects"), path)
    return validate_metrics(read_project_file(spark, path))


def project_route(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition the shared stream by configured project and day, so each partition can be delivered separately.

    Returns the event, record and batch counts written per project and arrival day.
    """
    output = output or new_temp_path(spark, "routed")
    decoded = events.extract_record_events(
        inputs.records(spark, data_dir), PROJECT_ID, EVENT_JSON
    )
    routed = events.with_arrival_day(inputs.projects(spark, data_dir).route(decoded))
    written = write_and_read_back(
        routed, f"{output}/events", ["project_id", "arrival_day"]
    )
    return (
        events.with_batch(
            written.groupBy(
                "project_id", "arrival_day", "record_id", "arrived_at"
            ).count()
        )
        .groupBy("project_id", "arrival_day")
        .agg(
            F.sum("count").alias("events"),
            F.count("*").alias("records"),
            F.count_distinct("batch_start").alias("batches"),
        )
    )


def unconfigured_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the projects whose events are dropped because the project is not configured.

    Returns one row per project, with its event and sender counts, first and last arrival, and share of all events.
    """
    decoded = events.extract_record_events(inputs.records(spark, data_dir), PROJECT_ID)
    # Group all other events under a null project id, so they count only towards the total.
    masked = (
        inputs.projects(spark, data_dir)
        .mark(decoded)
        .selectExpr(
            "if(is_configured, NULL, project_id) AS project_id",
            "if(is_configured, NULL, partition_key) AS partition_key",
            "arrived_at",
        )
    )
    per_project = masked.groupBy("project_id").agg(
        F.count("*").alias("events"),
        F.count_distinct("partition_key").alias("senders"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    per_project = materialize(per_project, "unconfigured")
    total_events = per_project.agg(F.sum("events")).collect()[0][0]
    return events.filter_has_project(per_project).withColumn(
        "event_share", F.col("events") / F.lit(total_events).cast("bigint")
    )


def declared_schema_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the well-known fields of event lines into typed columns; values that do not fit the type become null.

    Writes the typed ``events``, and a ``quarantine`` with the raw text of all non-event lines. Returns one row
    per line, including quarantined lines.
    """
    output = output or new_temp_path(spark, "declared")
    columns = ["line_id", "is_event", *(spec.column for spec in WELL_KNOWN_MEMBERS)]
    decoded = events.decode_lines(
        inputs.load_event_lines(spark, data_dir), *WELL_KNOWN_MEMBERS
    )
    with cached(
        decoded.withColumn("body", F.expr("if(is_event, NULL, body)"))
    ) as lines:
        typed = write_and_read_back(
            lines.filter("is_event").drop("body"), f"{output}/events"
        )
        rejected = lines.filter("NOT is_event").select(
            "line_id", "arrived_at", "is_event", "body"
        )
        rejected = write_and_read_back(
            rebalance_for_write(rejected), f"{output}/quarantine"
        )
    return typed.unionByName(rejected, allowMissingColumns=True).select(columns)


def event_time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event with a valid event time to its five-minute bucket, and compute its arrival delay.

    Event times are not corrected for clock skew, so the delay is negative if the device's clock runs ahead.
    """
    bucketed = events.assign_time_buckets(
        inputs.once(inputs.feed(spark, data_dir), "event_time", "arrived_at")
    )
    delay = times.delay_seconds(F.col("event_time"), F.col("arrived_at"))
    return bucketed.select(
        "event_id", "event_time", "bucket_start", delay.alias("delay_seconds")
    )


def shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's hourly load against its throughput limit, along with its hottest partition key.

    Adding shards only helps if no single key saturates one. Returns one row per shard and arrival hour.
    """
    keys = ["shard_id", "hour_start"]
    records = load(spark, data_dir, "stream_records").withColumn(
        "hour_start", times.hour_start(F.col("arrived_at"))
    )
    throughput = (
        records.groupBy(*keys, times.epoch_seconds(F.col("arrived_at")))
        .agg(
            F.count("*").alias("records"),
            F.sum(F.octet_length("payload")).alias("payload_bytes"),
        )
        .groupBy(keys)
        .agg(
            F.sum("records").alias("records"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.max("records").alias("peak_per_second"),
            F.count_if(F.col("records") > SHARD_RECORDS_PER_SECOND).alias(
                "seconds_over_cap"
            ),
        )
    )
    hot_keys = (
        records.groupBy(*keys, "partition_key")
        .count()
        .groupBy(keys)
        .agg(
            most_frequent(F.col("partition_key"), F.col("count")).alias("top_key"),
            F.max("count").alias("top_key_records"),
        )
    )
    return throughput.join(hot_keys, keys)
