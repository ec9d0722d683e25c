"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.dataset import assert_rows_equal, to_tuples

DOCUMENT_SCHEMA = "doc_id long, text string"

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def get_data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_table_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def words(count: int, seed, vocabulary: int = 100_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(num_words: int, seed, vocabulary: int = 100_000) -> str:
    return " ".join(words(num_words, seed, vocabulary))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def split_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def create_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    """Create a DataFrame from ``rows`` via Arrow, so the data lives in the JVM and scans need no Python worker."""
    empty_df = spark.createDataFrame([], schema)
    columns = list(zip(*rows, strict=True))
    return (
        spark.createDataFrame(
            pa.table(list(map(list, columns)), empty_df.columns), empty_df.schema
        )
        if rows
        else empty_df
    )


def with_conflicting_columns(df, *names: str):
    """Add string columns whose names collide with an operator's internal columns, plus one that needs quoting."""
    return df.selectExpr(
        "*", *(f"'kept' AS `{name}`" for name in (*names, "row", "_salt", "a.b c"))
    )


def assert_matches_sql(result_df, statement: str) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{get_data_dir()}/{table}.parquet").create_view(
                table
            )
        expected = pa.table(connection.sql(statement))
    assert expected.num_rows > 0
    assert_rows_equal(result_df.select(expected.column_names), to_tuples(expected))
