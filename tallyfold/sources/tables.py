"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "stream_records": """
        record_id bigint, arrived_at timestamp_ntz, shard_id string, partition_key string, payload binary
    """,
    "archive_records": """
        record_id bigint, arrived_at timestamp_ntz, shard_id string, file_name string, payload binary
    """,
    "event_lines": "line_id bigint, arrived_at timestamp_ntz, body string",
    "app_events": """
        event_id bigint, arrived_at timestamp_ntz, project_id string, event_date string, event_type string,
        user_id bigint, installation_id string, target_id string, platform string,
        geolocation struct<latitude: double, longitude: double>, ip_address string, latency bigint,
        event_value double, metadata array<struct<meta_key: string, meta_value: string>>
    """,
    "stored_rollups": """
        row_id bigint, batch_start timestamp_ntz, project_id string, bucket_start timestamp_ntz,
        geohash string, event_type string, platform string, metric string,
        min_value double, max_value double, avg_value double, sum_value double, value_count bigint
    """,
    "projects": """
        project_id string, project_name string, dimensions array<string>,
        metrics array<struct<field_name: string, field_type: string, aggregation_type: string>>
    """,
    "ip4_blocks": "network string, latitude double, longitude double",
    "ip6_blocks": "network string, latitude double, longitude double",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or directory, without schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_address_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read an IP geolocation database from Parquet, or from a CSV file whose header includes the same columns."""
    if not path.endswith((".csv", ".csv.gz")):
        return spark.read.schema(SCHEMAS["ip4_blocks"]).parquet(path)
    return spark.read.csv(path, header=True).selectExpr(
        "network",
        "try_cast(latitude AS double) AS latitude",
        "try_cast(longitude AS double) AS longitude",
    )


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream, including files that are added later."""
    # The file stream source only accepts a single file if the path is a glob pattern, hence the braces.
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, "{" + table_name + "}")
    )
