"""Tests for main-text extraction from HTML. All pages are synthetic."""

import itertools
import random
import re
from html import unescape

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tallyfold.llm.html import extract_main_text, train_extractor
from tallyfold.llm.html.blocks import parse_blocks
from tallyfold.llm.html.crf import ChainModel, fit_chains, pair_marginals
from tallyfold.llm.html.features import extract_block_features
from tests.dataset import assert_rows_equal
from tests.llm import corpus

LABELLED_SCHEMA = "html string, main_text string"
HTML_FRAGMENTS = [
    f"<{slash}{tag}>"
    for tag in "p a li td h1 svg main root script br".split()
    for slash in ("", "/")
]
HTML_FRAGMENTS += [
    "x",
    " ",
    "&nbsp;",
    "<",
    ">",
    "&#",
    "<![",
    "<!--",
    "-->",
    "<?",
    "<div class",
    "<b style hidden>",
    '="',
    "\0",
]
LAYOUTS = (
    "<nav>{menu}</nav><div class=ad>{0}</div><article>{article}</article><aside><p>{1}</p></aside><footer>{2}</footer>",
    "<div id=menu>{menu}</div><div class=post>{article}<div class=promo>{0}</div></div><div id=comments><p>{1}<p>{2}",
    "<div>{menu}</div><div>{article}</div><div>© {0}</div>",
)


def page(seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    texts = [
        corpus.generate_text(rng.choice([1, 3, 9, 60]), rng.random())
        + rng.choice(".. ")
        for _ in range(12)
    ]
    title, *paragraphs = (text.strip() for text in texts[3 : rng.randint(5, 12)])
    article = f"<h1>{title}</h1>" + "".join(f"<p>{text}</p>" for text in paragraphs)
    menu = (
        "<ul>"
        + "".join(f"<li><a href=/>{word}</a>" for word in corpus.words(4, seed))
        + "</ul>"
    )
    return rng.choice(LAYOUTS).format(*texts, menu=menu, article=article), "\n".join(
        [title, *paragraphs]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(
        corpus.create_df(
            spark,
            [*map(page, range(150)), (None, "x"), ("<p>x", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p> a \n<b>b</b>c &amp;amp; &#233;&nbsp;d<br>e<p>f",
            ["a bc &amp; é d", "e", "f"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><style>p{}</style><!-- c -->a<svg><g>s</svg>b',
            ["ab"],
        ),
        ("<div>a<div>b</div>c</div></span></div>d", ["a", "b", "c", "d"]),
        ("<b><p>a</b> b</p><![if x]>1 < 2<![ >", ["a b", "1 < 2"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ('<p>cut off <a href="/x', ["cut off"]),
        pytest.param(
            f"<p>&#{'0' * 5000}65;&#{'9' * 5000}; R&D",
            ["A\ufffd R&D"],
            id="endless references",
        ),
    ],
)
def test_parses_html_into_leaf_blocks(html, texts):
    assert [block.text for block in parse_blocks(html)[1]] == texts


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(strategies.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join)
)
def test_extracts_features_from_malformed_html(html):
    elements, blocks = parse_blocks(html)
    features, transition_types = extract_block_features(elements, blocks)
    assert len(features) == len(transition_types) == len(blocks)
    assert all(
        block.text and block.text == " ".join(block.text.split()) for block in blocks
    )


def test_omitted_end_tags_do_not_nest_siblings():
    elements, blocks = parse_blocks("<ul><li><p><b>a<li><p>b<ul><li>c</ul></ul>")
    containers = [elements[elements[block.element].box] for block in blocks]
    assert (
        elements[containers[0].parent].parent
        == elements[containers[1].parent].parent
        != containers[2].parent
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(5)
    for _ in range(20):
        emissions = rng.normal(size=6)
        transitions = rng.normal(size=(3, 2, 2))
        transition_types = rng.integers(0, 3, 6)
        scores = transitions[transition_types] + emissions[:, None, None] * [0, 1]
        path_indices = {
            labels: (range(6), (0, *labels[:-1]), labels)
            for labels in itertools.product((0, 1), repeat=6)
        }
        expected = np.zeros_like(scores)
        for indices in path_indices.values():
            expected[indices] += np.exp(scores[indices].sum())
        assert np.allclose(
            pair_marginals(scores, list(np.arange(6)[:, None])),
            expected / expected[0].sum(),
        )
        crf = ChainModel(
            dict(zip("abcdef", emissions.tolist(), strict=True)), transitions.tolist()
        )
        assert tuple(crf.decode("abcdef", transition_types)) == max(
            path_indices, key=lambda labels: scores[path_indices[labels]].sum()
        )


def test_labels_propagate_to_neighbours_with_uninformative_features():
    chains = {
        "features": [[["on"], ["?"], ["?"]], [["off"], ["?"], ["?"]]] * 9,
        "joints": [[1, 0, 0]] * 18,
    }
    crf = fit_chains(
        pa.table(chains | {"labels": [[1, 1, 1], [0, 0, 0]] * 9}), joint_kinds=2
    )
    assert crf.decode([["on"], ["?"], ["?"], ["off"], ["?"], ["?"]], [1, 0, 0] * 2) == [
        1,
        1,
        1,
        0,
        0,
        0,
    ]


def test_held_out_pages_are_extracted_exactly(spark, model):
    pages_df = corpus.create_df(
        spark, list(map(page, range(1000, 1200))), LABELLED_SCHEMA
    )
    assert extract_main_text(pages_df, model).filter("text != main_text").isEmpty()


def test_wrapper_and_modifier_classes_do_not_mark_article_as_boilerplate(spark, model):
    article = "<h1>Title</h1><p>Some text.</p>"
    aside = f"<aside><p>{corpus.generate_text(90, 1)}</p></aside>"
    pages = [f"<div class=sidebar-layout><article>{article}</article>{aside}</div>"]
    pages.append(f"<div class='post has-comments tag-ads'>{article}</div>{aside}")
    extracted_df = extract_main_text(
        corpus.create_df(spark, [(html,) for html in pages], "html string"), model
    )
    assert_rows_equal(extracted_df.select("text"), [("Title\nSome text.",)] * 2)


def test_extracts_article_text_from_pages_table(spark, model):
    def extract_article_text(html: str) -> str:
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n".join(
            filter(
                None, (" ".join(unescape(fragment).split()) for fragment in fragments)
            )
        )

    extracted_df = extract_main_text(
        spark.read.parquet(f"{corpus.get_data_dir()}/pages.parquet"), model
    )
    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in corpus.read_table_rows("pages")
    ]
    assert_rows_equal(extracted_df.select("page_id", "text"), expected)


def test_handles_edge_case_pages(spark, model):
    lines = [f"Line {n} of many." for n in range(20_000)]
    long_page = "<article>" + "<span>" * 20_000 + "<p>" + "<p>".join(lines)
    rows = [
        (None, ""),
        ("", ""),
        ("<html><body> </body>", ""),
        page(1),
        page(1),
        (long_page, "\n".join(lines)),
    ]
    pages_df = corpus.with_conflicting_columns(
        corpus.create_df(spark, rows, LABELLED_SCHEMA), "text"
    )
    assert_rows_equal(extract_main_text(pages_df, model).select("html", "text"), rows)
    assert extract_main_text(pages_df.limit(0), model).isEmpty()
    with pytest.raises(ValueError, match="no labelled page"):
        train_extractor(pages_df.limit(0))


def test_invalid_utf8_does_not_fail_the_job(spark, model):
    # Synthetic page with a deliberately invalid UTF-8 byte.
    raw_df = corpus.create_df(
        spark,
        [(b"<article><h1>Caf\xe9</h1><p>Some text.</p></article>",)],
        "html binary",
    )
    extracted_df = extract_main_text(raw_df.selectExpr("string(html) AS html"), model)
    assert_rows_equal(extracted_df.select("text"), [("Caf\ufffd\nSome text.",)])
