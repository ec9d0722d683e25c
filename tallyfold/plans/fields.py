"""Event field jobs: metadata type inference, flattening, and checks for fields that would break a roll-up."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.functions import fields
from tallyfold.functions.numbers import double_text, parse_number
from tallyfold.functions.statistics import most_frequent
from tallyfold.operators import schemas
from tallyfold.operators.events import (
    FIELDS,
    FIELDS_BY_PATH,
    PROJECT_ID,
    with_arrival_day,
    with_batch,
    filter_has_project,
)
from tallyfold.operators.metadata import explode_metadata
from tallyfold.plans import inputs
from tallyfold.sinks.tables import write_and_read_back
from tallyfold.sources.tables import load
from tallyfold.workspace import new_temp_path

REQUIRED_FIELDS = (fields.TIME_FIELD, fields.USER_FIELD, fields.TARGET_FIELD)


def metadata_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse metadata values as numbers where possible, since clients send all metadata as strings.

    Returns one row per event and key, with the numeric value and the normalized string used for dimensions:
    ``7.0`` for both ``7`` and ``007``.
    """
    entries = explode_metadata(
        inputs.once(load(spark, data_dir, "app_events"), "metadata")
    )
    text_value = F.coalesce(double_text(F.col("number_value")), "meta_value")
    return entries.select(
        "event_id", "meta_key", "number_value", text_value.alias("text_value")
    )


def metadata_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of a project's metadata keys are metrics, and which non-numeric values disqualify the rest.

    A single ``n/a`` turns a metric into a dimension. Returns one row per project and key, with its counts of
    numeric, non-numeric and null values and the most frequent non-numeric value.
    """
    keys = ["project_id", "meta_key"]
    value, count = F.col("meta_value"), F.col("count")
    value_counts = (
        explode_metadata(filter_has_project(load(spark, data_dir, "app_events")))
        .groupBy(*keys, value)
        .count()
    )
    kind = (
        F.when(value.isNull(), "null")
        .when(parse_number(value).isNull(), "text")
        .otherwise("numeric")
    )
    key_stats = (
        value_counts.withColumn("kind", kind)
        .groupBy(keys)
        .agg(
            *(
                F.expr(f"sum(if(kind = '{name}', count, 0)) AS {name}_values")
                for name in ("numeric", "text", "null")
            ),
            most_frequent(F.when(F.col("kind") == "text", value), count).alias(
                "top_text"
            ),
        )
    )
    is_metric = F.expr("numeric_values > 0 AND text_values = 0 AS is_metric")
    return key_stats.select(
        *keys, "numeric_values", "text_values", "null_values", is_metric, "top_text"
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten JSON events of any shape into one row per non-null leaf.

    Each row has the field's name, depth, type and text, so events can be queried without knowing their keys.
    """
    events = inputs.load_logged_events(spark, data_dir, FIELDS_BY_PATH).withColumn(
        "layout", schemas.layout_struct()
    )
    field_rows = schemas.explode_layout_fields(events).selectExpr(
        "line_id",
        "field_name",
        "size(get(fields.paths, position)) AS depth",
        "value_type AS field_type",
        "get(fields.texts, position) AS field_text",
    )
    return field_rows.filter("field_text IS NOT NULL")


def field_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field names that would be ambiguous as columns of a project's table.

    The conflict types are ``same_name`` (two key paths flatten to the name), ``letter_case`` (another name
    differs only in ASCII case) and ``object_and_value`` (its path holds an object in other events). Returns
    one row per project, name and conflict type, with the number of affected events and a sample line id.
    """
    events = filter_has_project(
        inputs.load_logged_events(spark, data_dir, PROJECT_ID, FIELDS_BY_PATH)
    )
    layouts = events.groupBy(
        "project_id", schemas.layout_struct().alias("layout"), "fields.paths"
    ).agg(F.count("*").alias("events"), F.min("line_id").alias("line_id"))
    # Count each event once per field name, at the first path with that name that has a value.
    names_with_values = F.zip_with(
        fields.split_on_dots("layout.names"),
        fields.split_on_dots("layout.types"),
        lambda name, value_type: F.when(fields.has_value(value_type), name),
    )
    field_rows = schemas.explode_layout_fields(
        layouts.withColumn("valued_names", names_with_values)
    ).selectExpr(
        "*",
        "valued_names[position] IS NOT NULL AS valued",
        "array_position(valued_names, field_name) = position + 1 AS counts",
    )
    path_stats = field_rows.groupBy(
        "project_id", "field_name", F.get("paths", "position")
    ).agg(
        F.expr("any(valued) AS valued"),
        F.expr("any(value_type = 'object') AS is_object"),
        F.expr("sum(events) FILTER (WHERE counts) AS events"),
        F.expr("min(line_id) FILTER (WHERE valued) AS line_id"),
    )
    name_stats = (
        path_stats.filter("valued")
        .groupBy("project_id", "field_name")
        .agg(
            F.expr("count(*) > 1 AS same_name"),
            F.expr("any(is_object) AS object_and_value"),
            F.sum("events").alias("events"),
            F.min("line_id").alias("first_line_id"),
        )
    )
    lowercase_name = F.translate(
        "field_name", string.ascii_uppercase, string.ascii_lowercase
    )
    name_window = Window.partitionBy("project_id", lowercase_name)
    conflicts = F.array(
        *(
            F.when(F.col(conflict), conflict)
            for conflict in ("same_name", "letter_case", "object_and_value")
        )
    )
    return name_stats.withColumn(
        "letter_case", F.count("*").over(name_window) > 1
    ).select(
        "project_id",
        "field_name",
        F.explode(F.array_compact(conflicts)).alias("clash"),
        "events",
        "first_line_id",
    )


def drop_noise_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Drop coordinates, IP addresses, installation ids and processing metadata, which roll-ups must not group by.

    Writes the flattened ``events`` with the remaining fields. Returns one row per event, with those field names.
    """
    output = output or new_temp_path(spark, "denoised")
    cleaned = (
        inputs.load_logged_events(spark, data_dir, FIELDS)
        .withColumn(
            "sent", fields.filter_entries_with_values(fields.to_field_entries("fields"))
        )
        .withColumn(
            "fields",
            F.filter("sent", lambda field: ~fields.is_ignored_field(field["name"])),
        )
        .selectExpr(
            "line_id", "arrived_at", "fields", "size(sent) - size(fields) AS dropped"
        )
    )
    return write_and_read_back(cleaned, f"{output}/events").selectExpr(
        "line_id",
        "array_join(sort_array(fields.name), ',') AS kept_fields",
        "size(fields.name) AS kept",
        "dropped",
    )


def required_fields_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and whole batches that are missing a time, user, target or configured metric.

    The roll-up treats missing fields as null, so these gaps would otherwise go unnoticed. Returns one row per
    project, arrival day and required field.
    """
    keys = ["project_id", "arrival_day", "field_name"]
    events = with_batch(
        with_arrival_day(inputs.load_logged_events(spark, data_dir, PROJECT_ID, FIELDS))
    )
    metric_fields = F.transform(
        F.array_remove("metric_keys", ""), fields.metadata_field
    )
    present_fields = fields.filter_entries_with_values(
        fields.to_field_entries("fields")
    )["name"]
    batches = (
        inputs.projects(spark, data_dir)
        .route(events, "metric_keys")
        .withColumn("required", F.concat(F.lit(list(REQUIRED_FIELDS)), metric_fields))
        .withColumn("missing", F.array_except("required", present_fields))
        .withColumn("field_name", F.explode("required"))
        .groupBy(*keys, "batch_start")
        .agg(
            F.count("*").alias("events"),
            F.expr("count_if(array_contains(missing, field_name)) AS events_missing"),
        )
    )
    return batches.groupBy(keys).agg(
        F.sum("events").alias("events"),
        F.sum("events_missing").alias("events_missing"),
        F.count("*").alias("batches"),
        F.expr("count_if(events_missing = events) AS batches_missing"),
    )
