"""Helpers for reading and writing file-based tables."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyfold.files import Files


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    row_type = f"struct<{schema}>" if isinstance(schema, str) else schema.toNullable()
    return (
        spark.range(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table with an explicit schema, or return an empty DataFrame if the path does not exist."""
    if Files(spark).exists(path):
        return spark.read.load(path, file_format, schema, **options)
    return create_empty_df(spark, schema)


def get_partition_values(df: DataFrame, date_column: str) -> set[str]:
    """Return a column's distinct dates as partition value strings. Dates have low cardinality, so collecting is safe."""
    return set(df.agg(F.collect_set(date_column).cast("array<string>")).collect()[0][0])


def read_partitions(
    spark: SparkSession, path: str, schema: str, partition_values: Collection[str]
) -> DataFrame:
    """Read rows whose first partition column is in ``partition_values``, without listing other partitions' files."""
    partition_paths = [
        f"{path}/{name}"
        for name in Files(spark).folders_in(path)
        if name.partition("=")[2] in partition_values
    ]
    return (
        spark.read.load(partition_paths, "parquet", schema, basePath=path)
        if partition_paths
        else create_empty_df(spark, schema)
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance rows so that each output partition has few files. Adaptive query execution splits large partitions.

    Otherwise, every task writes a file to every partition that it has rows for, producing many small files.
    """
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table. Fails if the path exists, so data is never overwritten."""
    output_df = rebalance_for_write(df, partition_by) if partition_by else df
    output_df.write.partitionBy(list(partition_by)).parquet(path)


def write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table, and return a DataFrame that reads from it."""
    write_table(df, path, partition_by)
    return read_table(df.sparkSession, path, df.schema).select(df.columns)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite), so that retries are idempotent."""
    if not partition_by:
        raise ValueError("replacing partitions needs at least one partition column")
    df.write.save(
        path,
        file_format,
        "overwrite",
        list(partition_by),
        partitionOverwriteMode="dynamic",
    )


@dataclass(frozen=True)
class StreamTable:
    """A table in a streaming job's output directory, with one partition appended per micro-batch.

    Spark retries an uncommitted micro-batch with the same batch id. The retry overwrites its own partition,
    so every row is written exactly once.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def append(self, df: DataFrame, output: str, batch_id: int | Column) -> None:
        batch_df = df.select(*self.columns, F.lit(batch_id).alias("micro_batch"))
        replace_partitions(
            batch_df, f"{output}/{self.name}", [*self.partition_by, "micro_batch"]
        )

    def read(
        self,
        spark: SparkSession,
        output: str,
        batch_filter: Callable[[Column], Column] | None = None,
        only: Collection[str] | None = None,
    ) -> DataFrame:
        """Read all rows, or only those whose micro-batch id satisfies ``batch_filter``.

        If ``only`` is given, file listing and reading are pruned to those values of the first partition column.
        """
        path = f"{output}/{self.name}"
        schema = f"{self.schema}, micro_batch bigint"
        df = (
            read_table(spark, path, schema)
            if only is None
            else read_partitions(spark, path, schema, only)
        )
        return (
            df
            if batch_filter is None
            else df.filter(batch_filter(F.col("micro_batch")))
        ).select(self.columns)


@dataclass(frozen=True)
class MicroBatchState:
    """State that is persisted from one micro-batch to the next.

    Writes alternate between two slots (double buffering), so a retried micro-batch can still read the previous
    one's state. Older state is overwritten.
    """

    name: str
    schema: str

    def hand_on(self, df: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
        """Save ``df`` as the state for the next micro-batch, and return it as that micro-batch will read it."""
        state_df = df.withColumns(
            {"micro_batch": F.lit(batch_id).cast("bigint"), "slot": F.lit(batch_id % 2)}
        )
        replace_partitions(state_df, f"{state_dir}/{self.name}", ["slot"])
        return self.received(df.sparkSession, state_dir, batch_id + 1)

    def received(self, spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
        previous_batch_id = batch_id - 1
        state_df = read_table(
            spark,
            f"{state_dir}/{self.name}/slot={previous_batch_id % 2}",
            f"{self.schema}, micro_batch bigint",
        )
        return state_df.filter(f"micro_batch = {previous_batch_id}").drop("micro_batch")

    def latest(
        self, spark: SparkSession, state_dir: str
    ) -> tuple[int | None, DataFrame]:
        """Return the id of the latest micro-batch that saved any rows (or ``None``), and those rows."""
        batch_ids_df = read_table(
            spark, f"{state_dir}/{self.name}", "micro_batch bigint"
        )
        last_batch_id = batch_ids_df.agg(F.max("micro_batch")).collect()[0][0]
        return last_batch_id, (
            create_empty_df(spark, self.schema)
            if last_batch_id is None
            else self.received(spark, state_dir, last_batch_id + 1)
        )
