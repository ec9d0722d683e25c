import itertools

import numpy as np
import pytest

from tallyfold.llm.token_counts import count_tokens, list_token_files
from tests.dataset import assert_rows_equal
from tests.llm import corpus

SEPARATOR_TOKEN = 0x0101


def write_tokens(
    path, lengths: list[int], tail_length: int = 0, token_type: str = "<u2"
) -> list[tuple]:
    """Write documents of the given lengths plus an optional unterminated one, and return the expected rows.

    The bytes of adjacent 16-bit tokens form the separator, which exposes misaligned reads.
    """
    documents = [
        np.resize([0x0100, 0x0001], length).tolist()
        for length in (*lengths, tail_length)
    ]
    np.array(
        [token for tokens in documents for token in (*tokens, SEPARATOR_TOKEN)][:-1],
        token_type,
    ).tofile(path)
    offsets = list(itertools.accumulate((length + 1 for length in lengths), initial=0))
    terminated_rows = [
        (path.name, index, offsets[index], length, True)
        for index, length in enumerate(lengths)
    ]
    return terminated_rows + [
        (path.name, len(lengths), offsets[-1], tail_length, False)
    ] * bool(tail_length)


def with_file_name(counts_df):
    return counts_df.selectExpr("substring_index(path, '/', -1)", "* EXCEPT (path)")


@pytest.mark.parametrize(
    ("block_tokens", "token_type"), [(1, "<u2"), (7, ">u4"), (1 << 22, "<u2")]
)
def test_token_counts_are_independent_of_block_boundaries(
    spark, tmp_path, block_tokens, token_type
):
    file_specs = {
        "plain": ([6, 0, 0, 5, 40, 1, 7], 0),
        "open 100%": ([0, 3], 16),
        "endless": ([], 21),
        "empty": ([], 0),
    }
    expected = [
        row
        for name, spec in file_specs.items()
        for row in write_tokens(tmp_path / name, *spec, token_type)
    ]
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)),
        SEPARATOR_TOKEN,
        token_type,
        block_tokens,
    )
    assert_rows_equal(with_file_name(counts_df), expected)


def test_handles_edge_case_file_listings(spark, tmp_path, no_broadcast):
    expected = write_tokens(tmp_path / "long", [300_000, 2])
    file_row = (str(tmp_path / "long"), 600_008)
    files_df = corpus.create_df(
        spark,
        [file_row, file_row, (None, 2), ("absent", None)],
        "path string, length long",
    )
    files_df = corpus.with_conflicting_columns(
        files_df, "first", "document", "n_tokens"
    )
    assert_rows_equal(
        with_file_name(count_tokens(files_df, SEPARATOR_TOKEN, block_tokens=10_000)),
        expected,
    )
    assert count_tokens(files_df.limit(0), SEPARATOR_TOKEN).isEmpty()


def test_raises_on_file_truncated_mid_token(spark, tmp_path):
    # Deliberately truncated in the middle of the second token.
    (tmp_path / "cut").write_bytes(b"\x01\x01\x01")
    with pytest.raises(Exception, match="cut ends inside a token"):
        count_tokens(list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN)
