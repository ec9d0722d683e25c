"""Input loaders shared by several jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import times
from tallyfold.operators.events import EventColumn, normalize_feed, line_events
from tallyfold.operators.locations import AddressIndex
from tallyfold.operators.projects import Projects
from tallyfold.operators.skew import repartition_if_small
from tallyfold.sources.tables import load


def projects(spark: SparkSession, data_dir: str) -> Projects:
    return Projects(load(spark, data_dir, "projects"))


def load_address_index(spark: SparkSession, data_dir: str) -> AddressIndex:
    return AddressIndex(load(spark, data_dir, "ip4_blocks"))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw stream records, repartitioning small inputs to parallelize decoding."""
    return repartition_if_small(load(spark, data_dir, "stream_records"))


def load_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log, repartitioning small inputs to parallelize decoding."""
    return repartition_if_small(load(spark, data_dir, "event_lines"))


def load_logged_events(
    spark: SparkSession, data_dir: str, *event_columns: EventColumn
) -> DataFrame:
    return line_events(load_event_lines(spark, data_dir), *event_columns)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_feed(load(spark, data_dir, "app_events"))


def once(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id`` and the given columns, and deduplicate. Assumes rows that share an id are identical."""
    return events.select("event_id", *columns).distinct()


def get_last_day_start(df: DataFrame) -> Column:
    """Return the start of the day (midnight) of the latest ``arrived_at``."""
    day_number = df.agg(times.period_number(F.max("arrived_at"), times.DAY)).collect()[
        0
    ][0]
    return times.day_start(day_number or 0)
