"""Tests for main text extraction on handwritten pages and held-out example pages."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citytraits.llm.decision_tree import Split, predict_row, fit_tree
from citytraits.llm.html_blocks import FEATURES, extract_blocks
from citytraits.llm.html_examples import generate_example_pages
from citytraits.llm.html_extraction import extract_main_text, fit_block_tree
from tests.llm.corpus import make_documents, collect_records

ARTICLE_TEXT = " ".join(["The river rose all night and the bridge was closed."] * 5)
COMMENT_TEXT = " ".join(["I was there and I can tell you that it was much worse."] * 3)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'
STORY = f"<h1>Flood</h1><p>{ARTICLE_TEXT}<p>It fell.<p>{ARTICLE_TEXT} Again.</p>"
STORY_TEXT = f"Flood\n{ARTICLE_TEXT}\nIt fell.\n{ARTICLE_TEXT} Again."
HTML_FRAGMENTS = [
    *"<>/&# x\"'=",
    "<p>",
    "</p>",
    "<a href>",
    "</a>",
    "<br>",
    "<![",
    "<!--",
    "<h1>",
    "<svg>",
]
PAGES = {
    "semantic": (
        f"<head><title>Site</title><style>p{{}}</style><script>var t='</p>';</script></head><header><h1>The Site</h1>"
        f"<nav>{MENU_HTML}</nav></header><div id='cookieBanner'>{COMMENT_TEXT}</div><main><article>{STORY}<div class='ad'>Buy now"
        f"</div><section id='comments'><article><p>{COMMENT_TEXT}</article></section></article><form><p>Write to us</form>"
        f"</main><aside><p>{COMMENT_TEXT}</aside><footer>&copy; The Site</footer>",
        STORY_TEXT,
    ),
    "named": (
        f"<body class='has-sidebar'><form><div class='menu'>{MENU_HTML}</div><div class='entry-content'>{STORY}</div>"
        f"<div class='comment-list'><p>{COMMENT_TEXT}</div><div id='footer'>Contact us</div></form>",
        STORY_TEXT,
    ),
    "anonymous": (
        f"<div>{MENU_HTML}</div><div>Buy now</div><div>{STORY}</div><div><div><p>{COMMENT_TEXT}</div></div><div>Contact us</div>",
        STORY_TEXT,
    ),
    "table": (
        f"<table><tr><td>{MENU_HTML}<td>{STORY}<tr><td>Contact us</table>",
        STORY_TEXT,
    ),
    "own_header": (
        f"<article><header><h1>Flood</h1></header><p>{ARTICLE_TEXT}<footer>Filed under news",
        f"Flood\n{ARTICLE_TEXT}",
    ),
    "tiny": (
        f"<nav>{MENU_HTML}</nav><div class='ad'>{COMMENT_TEXT}</div><article><h1>Oh</h1><p><b>Oh<br></article>",
        "Oh\nOh",
    ),
    "inline": (
        "<article><p> Fish &amp;\n\tch<i>ip</i>s<br>cost &#8364;5<!-- x --> &lt;b&gt;<br> <br>Next<p hidden>No</p>",
        "Fish & chips cost €5 <b>\nNext",
    ),
    "huge": (
        "<article>" + "<div>" * 5000 + f"<p>{ARTICLE_TEXT}" * 5000,
        "\n".join([ARTICLE_TEXT] * 5000),
    ),
    "only_menu": (f"<nav>{MENU_HTML}</nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_example_pages(spark))


@pytest.fixture(scope="module")
def extracted(spark, tree) -> list[dict]:
    rows = [(name, html, "replaced") for name, (html, _) in PAGES.items()] * 2
    return collect_records(
        extract_main_text(
            make_documents(spark, rows, "name string, html string, text string"), tree
        )
    )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert [row["text"] for row in extracted if row["name"] == name] == [
        PAGES[name][1]
    ] * 2


def test_block_classifier_accuracy_on_held_out_pages(spark, tree):
    is_correct = [
        predict_row(tree, block.features) == (block.text in main_text.split("\n"))
        for html, main_text in generate_example_pages(spark, 300, seed=1).collect()
        for block in extract_blocks(html)
    ]
    assert np.mean(is_correct) > 0.985


def test_features_describe_block_and_neighbours():
    middle_block = extract_blocks(
        '<p><a href="/">one two</a><p>ab <a href="/">cd</a><p>x y z'
    )[1]
    assert dict(zip(FEATURES[:6], middle_block.features, strict=False)) == {
        "words": 2,
        "link_density": 0.5,
        "previous_words": 2,
        "previous_link_density": 1.0,
        "next_words": 3,
        "next_link_density": 0.0,
    }


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_extract_blocks_handles_malformed_html(fragments):
    assert all(
        block.text == " ".join(block.text.split()) != ""
        for block in extract_blocks("".join(fragments))
    )


def test_fit_tree_splits_on_informative_feature():
    features = np.array([[0, 1], [1, 2], [0, 5], [1, 6]], float)
    labels = np.array([False, False, True, True])
    assert fit_tree(features, labels, max_depth=3, min_leaf=1) == Split(
        1, 3.5, False, True
    )


def test_empty_input(spark, tree):
    empty_df = make_documents(spark, [], "html string, main_text string")
    assert fit_block_tree(empty_df) is False
    assert collect_records(extract_main_text(empty_df, tree)) == []
