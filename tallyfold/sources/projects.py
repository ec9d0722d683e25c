"""Read and write the project configuration file, a JSON array with one object per project."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.files import Files
from tallyfold.sources.tables import SCHEMAS
from tallyfold.workspace import IterationCheckpoint

# JSON field names, in the same order as the table's columns.
FILE_SCHEMA = """
    projectId string, projectName string, dimensions array<string>,
    metrics array<struct<fieldName: string, fieldType: string, aggregationType: string>>, configVersion int
"""
_TABLE_SCHEMA = f"{SCHEMAS['projects']}, config_version int"


def _rename_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Rename columns and nested fields by position to match ``schema``."""
    return df.select(F.struct("*").cast(f"struct<{schema}>").alias("row")).select(
        "row.*"
    )


def write_project_file(projects: DataFrame, path: str, version: int = 1) -> None:
    """Atomically publish a ``projects`` table as a JSON file. Running jobs see either the old or the new version.

    The output is a single file, so all projects are streamed through one task.
    """
    spark = projects.sparkSession
    files = Files(projects.sparkSession)
    versioned_df = projects.select(
        "project_id", "project_name", "dimensions", "metrics", F.lit(version)
    )
    json_df = _rename_to_schema(versioned_df, FILE_SCHEMA).selectExpr(
        "1 AS section", "to_json(struct(*)) AS text"
    )
    brackets_df = spark.sql("VALUES (0, '['), (2, ']')")
    sorted_df = (
        json_df.union(brackets_df)
        .repartition(1)
        .sortWithinPartitions("section", "text")
    )
    lines_df = sorted_df.withColumn("line", F.monotonically_increasing_id()).selectExpr(
        "if(section = 1, if(line = 1, '  ', ', '), '') || text"
    )
    with files.new_scratch(path.rpartition("/")[0] or ".") as scratch:
        lines_df.write.text(f"{scratch.path}/draft")
        (part_file,) = (
            name
            for name in files.names_in(f"{scratch.path}/draft")
            if name.startswith("part-")
        )
        files.publish(f"{scratch.path}/draft/{part_file}", path)


def read_project_file(
    spark: SparkSession, path: str, checkpoint: IterationCheckpoint | None = None
) -> DataFrame:
    """Read the current configuration file as a ``projects`` table with a ``config_version`` column.

    The rows are snapshotted to the shared directory, so the file can be replaced while they are in use. Jobs
    that reload the file should reuse one ``checkpoint``, which retains only the latest snapshot. A malformed
    file raises an error instead of producing an empty configuration.
    """
    projects = _rename_to_schema(
        spark.read.json(path, FILE_SCHEMA, multiLine=True, mode="FAILFAST"),
        _TABLE_SCHEMA,
    )
    return (checkpoint or IterationCheckpoint()).advance(projects)
