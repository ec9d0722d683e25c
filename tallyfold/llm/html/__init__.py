"""Main text extraction from web pages using sequence labelling.

* ``blocks``: parses a page into a sequence of leaf text blocks.
* ``features``: extracts model features from each block's ancestors, text and position in the page.
* ``crf``: a linear-chain conditional random field, with training and Viterbi decoding.
* ``extraction``: training and extraction over DataFrames of pages.
"""

from tallyfold.llm.html.extraction import extract_main_text, train_extractor

__all__ = ["extract_main_text", "train_extractor"]
