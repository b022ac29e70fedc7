"""Extract the main text of web pages with a decision tree that classifies text blocks by structural features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citytraits.llm.batches import make_text_udf
from citytraits.llm.decision_tree import Tree, predict_row, fit_tree
from citytraits.llm.documents import text_or_empty, with_struct_fields
from citytraits.llm.html_blocks import FEATURES, extract_blocks


def fit_block_tree(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    max_depth: int = 9,
    min_leaf: int = 12,
) -> Tree:
    """Fit a block classifier on ``html`` pages. A block is labelled as content if it is a line of ``main_text``.

    The tree is fitted on the ``max_pages`` pages with the lowest hashes. Nulls are treated as empty strings.
    If there are no training blocks, the tree rejects every block.
    """
    pages = labelled_pages.select(
        text_or_empty("html").alias("html"),
        text_or_empty("main_text").alias("main_text"),
    )
    features, labels = [], []
    for html, main_text in (
        pages.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).collect()
    ):
        content_lines = set(main_text.split("\n"))
        for block in extract_blocks(html):
            features.append(block.features)
            labels.append(block.text in content_lines)
    return fit_tree(
        np.array(features, float).reshape(-1, len(FEATURES)),
        np.array(labels, bool),
        max_depth,
        min_leaf,
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add ``text`` (the content blocks of the full ``html``, one per line), ``n_blocks`` and ``n_kept``.

    Character references are decoded, and whitespace within a block, including a single ``<br>``, collapses to one
    space. Null or empty pages, and pages without content blocks, produce an empty string. Each row is processed
    independently, regardless of its id, with no shuffle.
    """

    def extract_page(html: bytes) -> tuple[str, int, int]:
        blocks = extract_blocks(html.decode(errors="replace"))
        content_lines = [
            block.text for block in blocks if predict_row(tree, block.features)
        ]
        return "\n".join(content_lines), len(blocks), len(content_lines)

    extract_udf = make_text_udf(
        lambda batch: map(extract_page, batch),
        "text string, n_blocks long, n_kept long",
    )
    return with_struct_fields(pages, extract_udf(text_or_empty("html")))
