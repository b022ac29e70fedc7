"""Synthetic pages labelled with their main text, for training block extraction when no labelled crawl is available.

The model only uses structural features, so the words are placeholders. Pages come in four styles:
semantic tags, named ``div`` elements, anonymous ``div`` elements, and a flat sequence of paragraphs.
"""

from __future__ import annotations

import itertools
from random import Random

from pyspark.sql import DataFrame, SparkSession

from citytraits.execution import create_local_df

# Maps each page section to its semantic tag (if any) and its typical CSS class.
_MARKUP = {
    "masthead": ("header", "header"),
    "menu": ("nav", "menu"),
    "notice": (None, "cookie-notice"),
    "advert": (None, "ad"),
    "main": ("main", "content"),
    "article": ("article", "post"),
    "links": (None, "related"),
    "comments": (None, "comments"),
    "sidebar": ("aside", "sidebar"),
    "footer": ("footer", "footer"),
}
_STYLES = ("semantic", "named", "anonymous", "flat")


def generate_example_pages(
    spark: SparkSession, count: int = 800, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``html`` and ``main_text``. The output is deterministic for a given seed."""
    rng = Random(seed)
    pages = [
        _ExamplePageBuilder(rng, style).page()
        for style in itertools.islice(itertools.cycle(_STYLES), count)
    ]
    return create_local_df(spark, pages, "html string, main_text string")


class _ExamplePageBuilder:
    def __init__(self, rng: Random, style: str):
        self._random, self._style = rng, style
        self._numbers = itertools.count()
        self._main_blocks = []

    def page(self) -> tuple[str, str]:
        has_containers = self._style != "flat"
        top = [
            self._maybe(
                0.3,
                self._part("notice", f"<p>{self._words(8, 35)} {self._link(1, 2)}</p>"),
            ),
            self._maybe(
                0.6,
                self._part(
                    "masthead",
                    f"<div>{self._link(1, 3)}</div><div>{self._words(2, 8)}</div>",
                ),
            ),
            self._maybe(0.9, self._part("menu", self._links(1, 2))),
            self._maybe(0.5, self._part("advert", self._words(2, 16))),
        ]
        comments = "".join(
            self._box(f"<p>{self._link(1, 2)}<p>{self._words(3, 150)}")
            for _ in self._times(1, 5)
        )
        main = [
            self._part("article", self._article()),
            self._maybe(
                0.3,
                self._part(
                    "links", f"<h3>{self._words(1, 3)}</h3>{self._links(3, 10)}"
                ),
            ),
            self._maybe(
                0.4 * has_containers,
                self._part("comments", f"<h3>{self._words(1, 3)}</h3>{comments}"),
            ),
            self._maybe(
                0.3,
                f"<form><p>{self._words(3, 20)}</p><input><button>Send</button></form>",
            ),
        ]
        sidebar = f"<h3>{self._words(1, 3)}</h3><p>{self._words(8, 120)}</p>{self._links(1, 6)}"
        bottom = [
            self._maybe(0.5 * has_containers, self._part("sidebar", sidebar)),
            self._maybe(0.4 * has_containers, self._box(self._words(3, 80))),
            self._maybe(
                0.9,
                self._part(
                    "footer", self._maybe(0.5, self._links(1, 3)) + self._words(3, 25)
                ),
            ),
        ]
        if self._random.random() < 0.2:
            main, bottom = main[:1], []
        middle = (
            self._part("main", "".join(main))
            if self._random.random() < 0.5
            else "".join(main)
        )
        return "<html><body>{}</body></html>".format(
            "".join([*top, middle, *bottom])
        ), "\n".join(self._main_blocks)

    def _article(self) -> str:
        has_hints = self._style in ("semantic", "named")
        title = self._main("h1", 1, 14) if self._random.random() < 0.85 else ""
        lead = self._main("p", 1 if has_hints else 20, self._random.choice([20, 120]))
        weighted_builders = [
            (9, lambda: self._main("p", 15, 200)),
            (4, lambda: self._main("p", 1, 14)),
            (2, lambda: self._main("h2", 1, 8) + self._main("p", 15, 120)),
            (
                1,
                lambda: "<ul>{}</ul>".format(
                    "".join(self._main("li", 1, 15) for _ in self._times(2, 4))
                ),
            ),
            (
                1 + has_hints,
                lambda: self._box(
                    "".join(self._main("p", 10, 120) for _ in self._times(1, 3))
                ),
            ),
            (
                has_hints,
                lambda: "<table><tr>{}</table>".format(
                    "".join(self._main("td", 1, 6) for _ in range(2))
                ),
            ),
            (1, lambda: self._links(1, 8)),
            (
                1,
                lambda: self._part(
                    "advert", self._words(2, 16) if has_hints else self._link(2, 16)
                ),
            ),
        ]
        weights, builders = zip(*weighted_builders, strict=True)
        body = [
            build()
            for build in self._random.choices(
                builders, weights, k=self._random.randint(0, 9)
            )
        ]
        return "".join(
            [self._box(title) if self._random.random() < 0.3 else title, lead, *body]
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        """Generate an article block, sometimes ending in a link, and record it as main text."""
        self._main_blocks.append(text := self._words(min_words, max_words))
        words = text.split()
        link_start = len(words) - (self._random.random() < 0.3) * self._random.randint(
            0, min(2 * len(words) // 3, 8)
        )
        return f'<{tag}>{" ".join(words[:link_start])} <a href="/">{" ".join(words[link_start:])}</a></{tag}>'

    def _part(self, section: str, inner_html: str) -> str:
        tag, css_class = _MARKUP[section]
        if self._style == "semantic" and tag:
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            self._box(inner_html)
            if self._style in ("anonymous", "flat")
            else f'<div class="{css_class}">{inner_html}</div>'
        )

    def _box(self, inner_html: str) -> str:
        return (
            f"<hr>{inner_html}<hr>"
            if self._style == "flat"
            else f"<div>{inner_html}</div>"
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            [f"w{next(self._numbers)}"] * self._random.randint(min_words, max_words)
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _links(self, min_words: int, max_words: int) -> str:
        return "<ul>{}</ul>".format(
            "".join(
                f"<li>{self._link(min_words, max_words)}</li>"
                for _ in self._times(2, 7)
            )
        )

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _maybe(self, probability: float, html: str) -> str:
        return html if self._random.random() < probability else ""
