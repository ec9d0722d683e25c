"""Count tokens per document in flat, unindexed token files.

Each file is a raw array of token ids in which a separator token terminates each document. Files are split into
blocks that tasks read by byte range and scan in parallel. A document may span any number of blocks, so a prefix
scan over per-block summaries gives each block the number of preceding documents and the previous end offset.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.operators.skew import LookupTable
from tallyfold.workspace import materialize


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path URI to an Arrow file system and path."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + remainder.lstrip("/")
    return FileSystem.from_uri(f"s3:{remainder}" if scheme in ("s3a", "s3n") else path)


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and ``length`` in bytes of the files in a directory or glob, without opening them."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def _split_into_blocks(
    files: DataFrame, bytes_per_token: int, block_tokens: int
) -> DataFrame:
    """Split each file into blocks, each covering the token range from ``first`` to ``end`` (exclusive)."""
    unique_files_df = (
        files.filter("path IS NOT NULL AND length > 0")
        .groupBy("path")
        .agg(F.max("length").alias("length"))
    )
    token_count_expr = f"if(length % {bytes_per_token} = 0, length div {bytes_per_token}, raise_error(path || ' ends inside a token'))"
    file_sizes_df = unique_files_df.selectExpr(
        "path", f"{token_count_expr} AS file_tokens"
    )
    blocks_df = file_sizes_df.selectExpr(
        "*", f"explode(sequence(0, file_tokens - 1, {block_tokens})) AS first"
    )
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks_df.selectExpr(
        "*", f"least(first + {block_tokens}, file_tokens) AS end"
    ).repartition(num_partitions)


def _find_document_boundaries(
    blocks_df: DataFrame, separator: int, token_dtype: np.dtype
) -> DataFrame:
    """Find the token offsets in the file where documents end, per block. EOF ends an unterminated document."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            filesystem, path = locate(block["path"])
            num_tokens = block["end"] - block["first"]
            with filesystem.open_input_file(path) as file:
                data = file.read_at(
                    num_tokens * token_dtype.itemsize,
                    block["first"] * token_dtype.itemsize,
                )
            is_separator = np.frombuffer(data, token_dtype, num_tokens) == separator
            is_unterminated = (
                block["end"] == block["file_tokens"] and not is_separator[-1]
            )
            end_offsets = block["first"] + np.flatnonzero(
                np.append(is_separator, is_unterminated)
            )
            yield pa.RecordBatch.from_pylist([block | {"ends": end_offsets}])

    return blocks_df.mapInArrow(
        scan_blocks,
        "path string, file_tokens long, first long, end long, ends array<long>",
    )


def count_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count the tokens of each document in ``files`` (``path``, ``length``), read as NumPy dtype ``token_type``.

    Returns one row per document with ``path``, ``document`` (0-based index in the file), ``start`` (0-based token
    offset), ``n_tokens`` (excluding the separator) and ``is_terminated``. Tokens after a file's last separator
    form an unterminated document. Consecutive separators produce an empty document, and document length is
    unbounded.

    Empty files and rows with a null path or length are skipped. Files are deduplicated by path, and other columns
    are ignored. The job fails if a file ends mid-token, which indicates corruption or the wrong ``token_type``.
    """
    token_dtype = np.dtype(token_type)
    boundaries_df = materialize(
        _find_document_boundaries(
            _split_into_blocks(files, token_dtype.itemsize, block_tokens),
            separator,
            token_dtype,
        ),
        "token-blocks",
    )

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_summaries_df = boundaries_df.selectExpr(
        "path", "first", "size(ends) AS documents", "array_max(ends) AS last_end"
    )
    block_offsets_df = block_summaries_df.select(
        "path",
        "first",
        F.coalesce(F.sum("documents").over(preceding_window), F.lit(0)).alias(
            "documents_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    document_ends_df = (
        LookupTable(block_offsets_df, ["path", "first"])
        .join(boundaries_df)
        .selectExpr("*", "posexplode(ends) AS (i, stop)")
    )
    return document_ends_df.withColumn(
        "start", F.expr("coalesce(get(ends, i - 1), end_before) + 1")
    ).selectExpr(
        "path",
        "documents_before + i AS document",
        "start",
        "stop - start AS n_tokens",
        "stop < file_tokens AS is_terminated",
    )
