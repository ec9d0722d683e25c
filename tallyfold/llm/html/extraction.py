"""Train the block classifier on labelled pages and use it to extract the main text of new pages."""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.llm.columns import pack_columns, unpack_columns
from tallyfold.llm.html.blocks import parse_blocks
from tallyfold.llm.html.crf import ChainModel, fit_chains
from tallyfold.llm.html.features import NUM_TRANSITION_TYPES, extract_block_features

_MAX_CHAIN_BLOCKS = 128
_CHAIN_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.list_(pa.string())),
        "joints": pa.list_(pa.int32()),
        "labels": pa.list_(pa.int32()),
    }
)


def _build_training_chains(html: str, main_text: str) -> Iterator[dict]:
    """Yield a page's blocks as bounded-length chains, labelled 1 where they align with lines of ``main_text``."""
    elements, blocks = parse_blocks(html)
    features, transition_types = extract_block_features(elements, blocks)
    labels = [0] * len(blocks)
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    for start, _, size in SequenceMatcher(
        None, [block.text for block in blocks], lines, False
    ).get_matching_blocks():
        labels[start : start + size] = [1] * size
    for start in range(0, len(blocks), _MAX_CHAIN_BLOCKS):
        chunk = slice(start, start + _MAX_CHAIN_BLOCKS)
        yield {
            "features": features[chunk],
            "joints": transition_types[chunk],
            "labels": labels[chunk],
        }


def train_extractor(labelled_pages: DataFrame, max_chains: int = 2000) -> ChainModel:
    """Train a model on pages with ``html`` and ``main_text`` columns, where ``main_text`` has one line per block.

    Pages are parsed on the executors. Training uses a hash-based sample of up to ``max_chains`` chains of at most
    128 blocks each. Rows with a null in either column are ignored, and duplicate rows are not removed. Raises
    ``ValueError`` if there are no blocks to train on.
    """

    def to_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                list(_build_training_chains(**page)), _CHAIN_SCHEMA
            )

    pages = labelled_pages.select(
        *(F.make_valid_utf8(name).alias(name) for name in ("html", "main_text"))
    ).dropna()
    chains = pages.mapInArrow(
        to_chains, "features array<array<string>>, joints array<int>, labels array<int>"
    )
    sample = (
        chains.orderBy(F.xxhash64("features", "labels")).limit(max_chains).toArrow()
    )
    if not len(sample):
        raise ValueError("no labelled page has any text")
    return fit_chains(sample, NUM_TRANSITION_TYPES)


def _extract_page_text(html: str | None, model: ChainModel) -> str:
    elements, blocks = parse_blocks(html)
    return "\n".join(
        block.text
        for block in compress(
            blocks, model.decode(*extract_block_features(elements, blocks))
        )
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` that the model classifies as main text, one per line.

    Null or empty pages yield an empty string. Pages are parsed in full regardless of length, nesting depth or
    malformed markup, and invalid UTF-8 bytes are replaced with U+FFFD. Rows are processed independently without a
    shuffle, so ids are ignored and duplicate rows get identical results. Empty input yields empty output.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_page_text(html.as_py(), model) for html in batch], pa.string()
        )

    return unpack_columns(
        pack_columns(pages, text=extract_text_udf(F.make_valid_utf8("html"))), "text"
    )
