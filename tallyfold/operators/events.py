"""Parse raw records, log lines and the columnar feed into one row per event.

A job requests the columns it needs, e.g. ``extract_record_events(records, PROJECT_ID, EVENT_TIME)``. Each JSON
document is decoded once, and the requested columns are added to those of its source record or line.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions import fields, geohash, json_text, times
from tallyfold.functions.numbers import finite_or_null

ENVELOPE_LIST_KEY = "data"


@dataclass(frozen=True)
class EventColumn:
    """An event column definition: its name, its JSON extractor, and a conversion for the extracted value."""

    column: str
    part: json_text.Extractor
    interpret: Callable[[Column], Column] = lambda value: value


def as_text(value: Column) -> Column:
    return value["text"]


def as_string(value: Column) -> Column:
    return F.when(value["type"] == "string", value["text"])


def as_digits(value: Column) -> Column:
    return F.when(value["type"].isin(*fields.INTEGER_TYPES), value["text"])


def as_bigint(value: Column) -> Column:
    return F.when(value["type"] == "bigint", value["text"].cast("bigint"))


def as_double(value: Column) -> Column:
    return F.when(
        value["type"].isin(*fields.NUMBER_TYPES),
        finite_or_null(value["text"].try_cast("double")),
    )


PROJECT_ID = EventColumn(
    "project_id", json_text.value_at(fields.PROJECT_FIELD), as_digits
)
EVENT_DATE = EventColumn("event_date", json_text.value_at(fields.TIME_FIELD), as_string)
EVENT_TIME = EventColumn(
    "event_time", EVENT_DATE.part, lambda value: times.event_time(value["text"])
)
EVENT_TYPE = EventColumn("event_type", json_text.value_at("EventType"), as_string)
LATENCY = EventColumn("latency", json_text.value_at("Latency"), as_double)
LATITUDE = EventColumn(
    "latitude", json_text.value_at("Geolocation", "Latitude"), as_double
)
LONGITUDE = EventColumn(
    "longitude", json_text.value_at("Geolocation", "Longitude"), as_double
)
IP_ADDRESS = EventColumn("ip_address", json_text.value_at("IPAddress"), as_string)
POSITION = (LATITUDE, LONGITUDE, IP_ADDRESS)
EVENT_JSON = EventColumn("event_json", json_text.COMPACT_TEXT)
MEMBER_COUNT = EventColumn("members", json_text.MEMBER_COUNT)
FIELDS = EventColumn("fields", json_text.flattened(fields.METADATA_KEY))
FIELDS_BY_PATH = EventColumn(
    "fields", json_text.flattened(fields.METADATA_KEY, with_paths=True)
)


def _column_extractors(
    event_columns: tuple[EventColumn, ...],
) -> dict[str, json_text.Extractor]:
    return {spec.column: spec.part for spec in event_columns or (MEMBER_COUNT,)}


def _column_expressions(event_columns: tuple[EventColumn, ...]) -> dict[str, Column]:
    column_exprs = {
        spec.column: spec.interpret(F.col(f"_event.{spec.column}"))
        for spec in event_columns
    }
    return {"is_event": F.isnotnull("_event"), **column_exprs}


def _decode_envelope(event_columns: tuple[EventColumn, ...]) -> Column:
    return json_text.decode_list(
        F.col("payload"), ENVELOPE_LIST_KEY, _column_extractors(event_columns)
    )


def decode_lines(lines: DataFrame, *event_columns: EventColumn) -> DataFrame:
    """Decode every line, setting ``is_event`` to whether its ``body`` is a single JSON object."""
    decoded = lines.withColumn(
        "_event",
        json_text.decode_object(F.col("body"), _column_extractors(event_columns)),
    )
    return decoded.withColumns(_column_expressions(event_columns)).drop("_event")


def line_events(lines: DataFrame, *event_columns: EventColumn) -> DataFrame:
    return (
        decode_lines(lines, *event_columns).filter("is_event").drop("is_event", "body")
    )


def parse_envelopes(records: DataFrame, *event_columns: EventColumn) -> DataFrame:
    """Add the envelope ``kind`` and the ``elements`` and ``events`` counts to every record.

    The kinds are ``wrapped`` (``{"data": [...]}``), ``bare`` (``[...]``), ``other`` (JSON without a
    list) and ``malformed``.
    """
    return _with_envelope_columns(records, _decode_envelope(event_columns))


def _with_envelope_columns(records: DataFrame, envelope: Column) -> DataFrame:
    return records.withColumn("_envelope", envelope).selectExpr(
        "*",
        """CASE
            WHEN _envelope IS NULL THEN 'malformed'
            WHEN _envelope.elements IS NULL THEN 'other'
            WHEN _envelope.wrapped THEN 'wrapped'
            ELSE 'bare'
        END AS kind""",
        "coalesce(array_size(_envelope.elements), 0) AS elements",
        "coalesce(array_size(array_compact(_envelope.elements)), 0) AS events",
    )


def decode_records(records: DataFrame, *event_columns: EventColumn) -> DataFrame:
    """Explode records into one row per list element, with a 1-based ``event_position`` and ``is_event`` for objects.

    A record with no elements produces one row at position 0, so every record is accounted for. ``payload`` is
    retained only for malformed records, to avoid copying it to every event.
    """
    return build_record_decoder(*event_columns)(records)


def build_record_decoder(
    *event_columns: EventColumn,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``decode_records`` that builds its expressions once, for use on many small DataFrames."""
    envelope = _decode_envelope(event_columns)
    column_exprs = _column_expressions(event_columns)

    def decode(records: DataFrame) -> DataFrame:
        parsed = _with_envelope_columns(records, envelope).withColumn(
            "payload", F.expr("if(kind = 'malformed', payload, NULL)")
        )
        exploded = parsed.selectExpr(
            "*", "posexplode_outer(_envelope.elements) AS (_index, _event)"
        )
        decoded = exploded.withColumns(
            {"event_position": F.expr("coalesce(_index + 1, 0)"), **column_exprs}
        )
        return decoded.drop("_envelope", "_index", "_event")

    return decode


def extract_record_events(records: DataFrame, *event_columns: EventColumn) -> DataFrame:
    decoded = decode_records(records, *event_columns)
    return decoded.filter("is_event").drop(
        "is_event", "payload", "kind", "elements", "events"
    )


def rejection_reason() -> Column:
    """Return the reason a decoded row is excluded from rollups, or null for valid events and empty lists.

    Requires an ``is_configured`` column.
    """
    return F.expr("""CASE
            WHEN kind = 'malformed' THEN 'malformed'
            WHEN kind = 'other' THEN 'no_list'
            WHEN event_position = 0 THEN NULL
            WHEN NOT is_event THEN 'not_object'
            WHEN project_id IS NULL THEN 'no_project'
            WHEN NOT is_configured THEN 'unconfigured'
            WHEN event_time IS NULL THEN 'no_event_time'
        END""")


def with_event_time(feed: DataFrame) -> DataFrame:
    return feed.withColumn("event_time", times.event_time(F.col("event_date")))


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Align the columnar feed with the schema of decoded JSON events, so the same transformations apply to both."""
    return with_event_time(feed).withColumns(
        {
            "latitude": F.col("geolocation.latitude"),
            "longitude": F.col("geolocation.longitude"),
            "event_value": finite_or_null(F.col("event_value")),
        }
    )


def unpivot_feed_metrics(
    events: DataFrame, keys: Sequence[str], **extra_metrics: Column
) -> DataFrame:
    """Unpivot latency, event value and ``extra_metrics`` into ``keys``, ``metric`` and ``value``, dropping nulls."""
    metrics = {
        "Latency": F.col("latency"),
        "Value": F.col("event_value"),
        **extra_metrics,
    }
    metric_cols = [value.cast("double").alias(name) for name, value in metrics.items()]
    return (
        events.select(*keys, *metric_cols)
        .unpivot(list(keys), None, "metric", "value")
        .filter("value IS NOT NULL")
    )


def with_arrival_day(events: DataFrame) -> DataFrame:
    return events.withColumn("arrival_day", F.col("arrived_at").cast("date"))


def with_batch(
    events: DataFrame, batch_seconds: int = times.BATCH_SECONDS
) -> DataFrame:
    return events.withColumn(
        "batch_start", times.batch_start(F.col("arrived_at"), batch_seconds)
    )


def filter_has_project(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``project_id``, whether or not the project is configured."""
    return events.filter("project_id IS NOT NULL")


def filter_valid_coordinates(events: DataFrame) -> DataFrame:
    """Keep events whose own latitude and longitude are valid coordinates."""
    return events.filter(geohash.is_valid_point(F.col("latitude"), F.col("longitude")))


def with_bucket(events: DataFrame) -> DataFrame:
    return events.withColumn("bucket_start", times.bucket_start(F.col("event_time")))


def assign_time_buckets(events: DataFrame) -> DataFrame:
    """Keep events that have an event time, and add their five-minute ``bucket_start``."""
    return with_bucket(events.filter("event_time IS NOT NULL"))
