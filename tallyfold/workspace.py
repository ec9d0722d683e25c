"""Helpers for persisting intermediate results so that jobs survive executor loss.

* ``cached``: caches a small result that several actions in one block reuse.
* ``staged``: writes a large or expensive result to a temporary table that is deleted when the block exits.
* ``materialize``: writes a result to a table that is retained, because a returned DataFrame still reads it.
* ``IterationCheckpoint``: checkpoints each iteration of a loop and retains only the latest.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyfold.files import Files, Scratch

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by the cluster. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyfold-"))
    return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory. It is safe to delete after the run."""
    return f"{get_shared_dir(spark)}/tallyfold/{spark.sparkContext.applicationId}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application directory."""
    return f"{get_application_dir(spark)}/{prefix}-{uuid4().hex}"


def new_scratch(spark: SparkSession) -> Scratch:
    """Create an empty scratch directory in the application directory. As a context manager, it is deleted on exit."""
    return Files(spark).new_scratch(get_application_dir(spark))


def materialize_at_path(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table at ``path`` and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, truncating the lineage."""
    return materialize_at_path(rows, new_temp_path(rows.sparkSession, prefix))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the block exits."""
    with new_scratch(rows.sparkSession) as scratch:
        yield materialize_at_path(rows, f"{scratch.path}/rows")


def read_staged_tables(tables: Sequence[DataFrame]) -> DataFrame:
    """Read ``staged`` tables with the same schema in a single scan instead of a union of one scan per table."""
    first_df = tables[0]
    if len(tables) == 1:
        return first_df
    table_dirs = dict.fromkeys(
        unquote(file.rpartition("/")[0])
        for table in tables
        for file in table.inputFiles()
    )
    return first_df.sparkSession.read.schema(first_df.schema).parquet(*table_dirs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationCheckpoint:
    """Checkpoints a DataFrame across loop iterations. Each one is fully written before the previous is deleted."""

    def __init__(self):
        self._previous: Scratch | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        scratch = new_scratch(rows.sparkSession)
        checkpointed_df = materialize_at_path(rows, f"{scratch.path}/rows")
        if self._previous is not None:
            self._previous.discard()
        self._previous = scratch
        return checkpointed_df
