"""Distributed row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.operators.skew import LookupTable
from tallyfold.workspace import materialize


def with_row_numbers(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add a consecutive, 0-based ``row_number`` within each ``group_col`` value, ordered by ``order_cols``.

    ``group_col`` must not contain nulls.

    A window function would sort an entire group in one task. Instead, rows are range-partitioned and numbered
    in parallel, and only the per-partition counts go through a window. The input partition id is used as a
    tiebreaker so that tied rows can also be split across partitions. The partitions are materialized to keep
    the numbers stable if an executor is lost.
    """
    sort_cols = [group_col, *order_cols, "_origin"]
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*sort_cols)
    index_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*sort_cols).withColumns(index_cols),
        "numbered-rows",
    )

    partition_stats_df = indexed_df.groupBy(group_col, "_range").agg(
        F.count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("_range")
    ) - F.col("_rows")
    offsets_df = partition_stats_df.select(
        group_col, "_range", (preceding_rows - F.col("_first")).alias("_shift")
    )
    joined_df = LookupTable(offsets_df, [group_col, "_range"]).join(indexed_df)
    return joined_df.select(*df.columns, F.expr("_serial + _shift AS row_number"))
