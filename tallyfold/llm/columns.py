"""Column expressions and DataFrame helpers shared by the operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_count(text: Column) -> Column:
    """Count the tokens delimited by ASCII whitespace; 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(WHITESPACE_WORD_PATTERN)), F.lit(0)
    ).cast("long")


def tokenize_words(text: Column) -> Column:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z; empty for null."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(
        F.coalesce(lowercased, F.lit("")), F.lit(ALPHANUMERIC_WORD_PATTERN), 0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be recomputed per element."""
    return F.transform(F.array(value), body)[0]


def document_key() -> Column:
    """Build a non-null key that distinguishes documents with duplicate or null ids. It sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )


def pack_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``extra_cols`` alongside it."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in extra_cols.items())
    )


def unpack_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Reverse ``pack_columns``, keeping ``extra_cols``, which replace any original columns of the same name."""
    return df.withColumn(
        "row", F.col("row").dropFields(*extra_cols) if extra_cols else F.col("row")
    ).select("row.*", *extra_cols)
