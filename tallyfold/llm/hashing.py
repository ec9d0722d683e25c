"""64-bit word hashing utilities for operators that process Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CHUNK_BYTES = 1024 * 1024
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 8 MB, unless the session already configures a limit.

    Several copies of each batch exist across the JVM and Python, all outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return the hash of each string, hashing each distinct value only once."""
    encoded = strings.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]


def word_hashes(
    texts: pa.Array,
    normalize: Callable[[pa.Array], pa.Array],
    hash_words: Callable[[pa.Array], np.ndarray] = string_hashes,
) -> Iterator[np.ndarray]:
    """Yield the word hashes of each text after applying ``normalize`` and splitting on ASCII whitespace.

    Null texts have no words. Texts are tokenized in chunks of about 1 MB, and ``hash_words`` receives each distinct
    word once per chunk. It may return a row of several hashes per word.
    """
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _CHUNK_BYTES
    )
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
    ):
        tokens = pc.ascii_split_whitespace(normalize(texts[start:stop].fill_null("")))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.dictionary_encode()
        hashes = hash_words(encoded.dictionary).take(
            encoded.indices.to_numpy()[is_word], axis=0
        )
        word_offsets = np.concatenate([[0], np.cumsum(is_word)])[
            tokens.offsets.to_numpy()
        ]
        yield from (hashes[begin:end] for begin, end in pairwise(word_offsets.tolist()))


def gram_hashes(words: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash every complete n-gram defined by the ascending ``offsets``; for example, ``(0, 2)`` skips one word."""
    num_grams = max(0, len(words) - offsets[-1])
    hashes = np.full(num_grams, offsets[-1], np.uint64)
    for offset in offsets:
        hashes += words[offset : offset + num_grams]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
