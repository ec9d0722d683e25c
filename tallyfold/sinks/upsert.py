"""Exactly-once upserts into a time-partitioned Parquet table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.files import Files
from tallyfold.operators.skew import LookupTable
from tallyfold.sinks.tables import (
    rebalance_for_write,
    get_partition_values,
    read_partitions,
    read_table,
    replace_partitions,
)
from tallyfold.workspace import cached, materialize_at_path

_READY = "_READY"
_INTERNAL_COLUMNS = ("last_load", "period")


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, updated by a single writer using increasing load IDs.

    ``merges`` are the aggregate expressions that combine a key's existing and incoming rows; they can use
    ``last_load`` to distinguish the two. The table is partitioned by the key column ``time_column`` truncated
    to ``period``, and a load only lists, reads and rewrites the affected partitions. Each row stores the ID
    of the last load that updated it in ``last_load``.

    Merged partitions are staged before they overwrite the existing ones. A partially applied load resumes
    from its staged copy instead of being merged again, and a fully applied load is skipped.
    """

    path: str
    schema: str
    keys: Sequence[str]
    time_column: str
    merges: Sequence[Column]
    period: Literal["day", "month", "year"] = "day"

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, last_load bigint, period date"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, self._stored_schema).drop(
            *_INTERNAL_COLUMNS
        )

    def upsert(self, df: DataFrame, load_id: int) -> None:
        """Upsert ``df``, which must have unique keys. Retry a failed load before starting the next one."""
        spark = df.sparkSession
        files = Files(spark)
        if files.exists(f"{self.path}/_applied/{load_id}"):
            return
        staging_dir = f"{self.path}/_staged/{load_id}"
        attempts = (f"{staging_dir}/{name}" for name in files.folders_in(staging_dir))
        if ready_attempt := next(
            (attempt for attempt in attempts if files.exists(f"{attempt}/{_READY}")),
            None,
        ):
            self._apply(
                read_table(spark, f"{ready_attempt}/rows", self._stored_schema), load_id
            )
        elif files.exists(f"{self.path}/_applied"):
            attempt = files.new_scratch(staging_dir)
            self._stage(self._numbered(df, load_id), f"{attempt.path}/rows")
            files.write_text(f"{attempt.path}/{_READY}")
            self._apply(
                read_table(spark, f"{attempt.path}/rows", self._stored_schema), load_id
            )
            attempt.discard()
        else:
            self._apply(self._numbered(df, load_id), load_id)

    def merged_ids(
        self, spark: SparkSession, id_column: str, id_type: str
    ) -> DataFrame:
        """Return the ``id_column`` values already ingested by ``merge_new``."""
        ids = read_table(
            spark,
            f"{self.path}/_loads",
            f"{id_column} {id_type}, load bigint, content string",
        )
        return ids.filter(F.col("content") == id_column).select(id_column)

    def merge_new(
        self,
        source: DataFrame,
        id_column: str,
        summarize: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``summarize`` to the ``source`` rows whose IDs have not been ingested yet, and upsert the result.

        ``id_column`` must be non-null. Loads may overlap or repeat, and load IDs are assigned automatically.
        Each load's source IDs and summarized rows are committed atomically to a write-ahead log before the
        merge, so the next call can complete a failed merge.
        """
        spark = source.sparkSession
        log_dir = f"{self.path}/_loads"
        files = Files(spark)

        def apply_load(logged_id: int) -> None:
            self.upsert(
                read_table(
                    spark, f"{log_dir}/load={logged_id}/content=rows", self.schema
                ),
                logged_id,
            )

        if load_id := len(files.folders_in(log_dir)):
            apply_load(load_id - 1)
        existing_ids = self.merged_ids(
            spark, id_column, source.schema[id_column].dataType.simpleString()
        )
        unseen_ids = (
            source.select(id_column)
            .distinct()
            .join(existing_ids, id_column, "left_anti")
        )
        with files.new_scratch(f"{self.path}/_staged/new") as scratch:
            entry_dir = f"{scratch.path}/load"
            new_ids = materialize_at_path(
                unseen_ids, f"{entry_dir}/content={id_column}"
            )
            if new_ids.isEmpty():
                return
            new_df = (
                LookupTable(new_ids, [id_column]).join(source, "left_semi")
                if load_id
                else source
            )
            summarize(new_df).write.parquet(f"{entry_dir}/content=rows")
            files.make_folder(log_dir)
            files.move(entry_dir, f"{log_dir}/load={load_id}")
        apply_load(load_id)

    def _numbered(self, df: DataFrame, load_id: int) -> DataFrame:
        last_load = F.lit(load_id).cast("bigint")
        day = F.col(self.time_column).cast("date")
        period = day if self.period == "day" else F.trunc(day, self.period)
        return df.withColumns({"last_load": last_load, "period": period})

    def _stage(self, updates_df: DataFrame, path: str) -> None:
        """Merge ``updates_df`` with the affected partitions and write the result to ``path``."""
        with cached(updates_df):
            partitions = get_partition_values(updates_df, "period")
            existing_df = read_partitions(
                updates_df.sparkSession, self.path, self._stored_schema, partitions
            )
            last_load = F.max("last_load").alias("last_load")
            existing_df.unionByName(updates_df).groupBy(*self.keys, "period").agg(
                *self.merges, last_load
            ).write.parquet(path)

    def _apply(self, merged_df: DataFrame, load_id: int) -> None:
        replace_partitions(
            rebalance_for_write(merged_df, ["period"]), self.path, ["period"]
        )
        Files(merged_df.sparkSession).write_text(f"{self.path}/_applied/{load_id}")
