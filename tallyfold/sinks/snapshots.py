"""Versioned snapshot tables. Each full rebuild is a new version, visible to readers only once it is complete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyfold.files import Files
from tallyfold.sinks.tables import write_table

_COMPLETE_MARKER = "_COMPLETE"


def _list_versions(fs: Files, path: str) -> list[str]:
    return [name for name in fs.folders_in(path) if name.isdecimal()]


def publish_snapshot(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the next version. Earlier versions are immutable, so after a failure readers still see the previous one."""
    fs = Files(df.sparkSession)
    version_path = (
        f"{path}/{max(map(int, _list_versions(fs, path)), default=0) + 1:08d}"
    )
    write_table(df, version_path, partition_by)
    fs.write_text(f"{version_path}/{_COMPLETE_MARKER}")


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the latest complete version."""
    fs = Files(spark)
    for version in reversed(_list_versions(fs, path)):
        if fs.exists(f"{path}/{version}/{_COMPLETE_MARKER}"):
            return spark.read.schema(schema).parquet(f"{path}/{version}")
    raise FileNotFoundError(f"no complete version under {path}")
