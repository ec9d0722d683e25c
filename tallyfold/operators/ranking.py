"""Exact ranking within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyfold.workspace import new_temp_path, materialize_at_path


def rank_values(
    df: DataFrame, keys: Sequence[str], value_column: str, path: str | None = None
) -> DataFrame:
    """Count the distinct values of ``value_column`` in each group and rank them in ascending order.

    Returns the keys, the value, its frequency (``copies``), the number of preceding rows in the group
    (``before``) and the ``group_size``. A window over the whole group would sort it in a single task, so
    groups are range-partitioned and ranked in parallel, and only the partition sizes are combined. The
    partitions are materialized at ``path``, which must be new, or in the shared workspace by default.
    """
    value_counts = df.groupBy(F.struct(*keys).alias("group"), value_column).agg(
        F.count("*").alias("copies")
    )
    partitioned = value_counts.repartitionByRange("group", value_column).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize_at_path(
        partitioned, path or new_temp_path(df.sparkSession, "ranked-ranges")
    )

    range_sizes = partitioned.groupBy("group", "range").agg(
        F.sum("copies").alias("size")
    )
    group_window = Window.partitionBy("group")
    offsets = range_sizes.select(
        "group",
        "range",
        (F.sum("size").over(group_window.orderBy("range")) - F.col("size")).alias(
            "offset"
        ),
        F.sum("size").over(group_window).alias("group_size"),
    )
    running_count = F.sum("copies").over(
        Window.partitionBy("group", "range").orderBy(value_column)
    )
    preceding_count = F.col("offset") + running_count - F.col("copies")
    return partitioned.join(offsets, ["group", "range"]).select(
        "group.*", value_column, "copies", preceding_count.alias("before"), "group_size"
    )
