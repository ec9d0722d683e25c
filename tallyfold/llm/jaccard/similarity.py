"""Jaccard similarity threshold, with the length and prefix filters used to prune candidate pairs."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.llm.hashing import distinct, gram_hashes, word_hashes

# With a minimal prefix, a single shingle shared by chance produces a candidate pair. Limiting the suffix to this
# percentage of its maximum length extends the prefix, so matching documents must share several prefix shingles.
_SUFFIX_PERCENT = 97


@dataclass(frozen=True)
class Similarity:
    """Match criterion: two texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive
    words, or the whole text if it is shorter, and is represented by a 64-bit hash.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingle hashes of each text in ascending order."""
        for words in word_hashes(texts, pc.ascii_lower):
            yield distinct(
                gram_hashes(words, range(min(self.shingle_words, max(len(words), 1))))
            )

    def is_link(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def prefix_length(self, size: int) -> int:
        """Return how many leading shingles, in the global shingle order, form the prefix of a set of this size."""
        return size - max(0, size * self.percent * _SUFFIX_PERCENT // 10_000 - 1)

    def may_link(
        self, prefix_overlap: Column, size: Column, min_size: Column, max_size: Column
    ) -> Column:
        """Check whether a set can match another in the given size range, with ``prefix_overlap`` shared in the prefixes.

        Any other common shingle sorts after the prefix that ends first, so the longer suffix bounds their number.
        The required prefix overlap is concave in the other set's size, so its minimum is at an endpoint of the range.
        """
        threshold = self.percent / 100
        min_size = F.greatest(min_size, F.ceil(size.cast("long") * self.percent / 100))
        max_size = F.least(max_size, F.floor(size.cast("long") * 100 / self.percent))

        def required_overlap(other_size: Column) -> Column:
            suffix_length = F.greatest(
                F.lit(0),
                F.greatest(size, other_size) * (threshold * _SUFFIX_PERCENT / 100) - 1,
            )
            return (size + other_size) * (threshold / (1 + threshold)) - suffix_length

        return (min_size <= max_size) & (
            prefix_overlap + 1e-6
            >= F.least(required_overlap(min_size), required_overlap(max_size))
        )
