"""Parse a web page into a flat list of text blocks and compute the features used to classify them."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    # 1 for the title (h1), 2 for a lower-level heading.
    "heading",
    # Whether the block is inside boilerplate markup, such as a menu, advert or comment.
    "in_furniture",
    # 1 inside and -1 outside the section with the strongest article hint; 0 if there is none.
    "in_article",
    # The fraction of the page's unlinked words in the element that contains the block and its siblings.
    "container_share",
    # Whether the block lies between the title and the end of the title's nearest ancestor with substantial text.
    "under_title",
)

# Tag categories: elements with no readable text, void elements, and inline elements.
_SKIPPED_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Elements that structure prose rather than the page layout.
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in class, id and role attributes, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal
    nav navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar
    social sponsor sponsored subscribe widget""".split()
)
# Tags and keywords that indicate the article itself, weighted by confidence.
_ARTICLE_HINT_WEIGHTS = {
    "article": 3,
    "post": 2,
    "entry": 2,
    "story": 2,
    "main": 1,
    "content": 1,
}


class Block(NamedTuple):
    """A block's whitespace-normalized text and its values for ``FEATURES``."""

    text: str
    features: tuple[float, ...]


def extract_blocks(html: str) -> list[Block]:
    """Return all non-empty text blocks in document order. Malformed markup is parsed on a best-effort basis."""
    page = _PageParser()
    # The parser rejects some marked sections; HTML treats them all as comments.
    page.feed(html.replace("<![", "<!-["))
    page.close()
    return _build_blocks(page) if page.texts else []


class _Element:
    """An HTML element that spans the blocks from index ``first`` to ``end`` (exclusive)."""

    def __init__(self, tag: str, parent: _Element | None, first: int):
        self.tag = tag
        self.parent = parent
        self.first = first
        self.end = first
        self.container = (
            parent.container
            if parent and (tag in _PROSE_TAGS or tag in _INLINE_TAGS)
            else self
        )
        self.furniture = parent.furniture if parent else None
        self.sign = parent.sign if parent else 0
        self.is_link = bool(parent and parent.is_link)
        self.is_unread = tag in _SKIPPED_TAGS or bool(parent and parent.is_unread)


class _PageParser(HTMLParser):
    """Collects each block's text, word count, link density and starting element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts = []
        self.words = []
        self.link_densities = []
        self.elements = []
        self._current = _Element("", None, 0)
        self._open = Counter()
        self._parts = []
        self._linked = 0
        self._start = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block_level = tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS
        if not self._current.is_unread and (
            is_block_level or tag == "br" and self._after_break
        ):
            self._end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        if is_block_level and not self._current.is_unread:
            self._close("p")
        if tag == "a":
            self._close(tag)
        while self._current.tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._current.tag)
        self._current = _Element(tag, self._current, len(self.texts))
        self._open[tag] += 1
        self._read_markup(self._current, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _SKIPPED_TAGS
            and not self._current.is_unread
        ):
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._current.is_unread:
            return
        self._parts.append(data)
        if data.strip():
            self._start, self._after_break = self._start or self._current, False
            if self._current.is_link:
                self._linked += len("".join(data.split()))

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._current:
            self._current.end, self._current = len(self.texts), self._current.parent

    def _read_markup(
        self, element: _Element, attributes: dict[str, str | None]
    ) -> None:
        element.is_link |= element.tag == "a" and "href" in attributes
        style = (attributes.get("style") or "").replace(" ", "")
        element.is_unread |= "hidden" in attributes or "display:none" in style
        if element.tag in _INLINE_TAGS or element.tag in ("html", "body"):
            return
        attr_text = (
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
            if attributes
            else ""
        )
        words = {
            word.lower()
            for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", attr_text)
        }
        boilerplate_hints = (words & _BOILERPLATE_WORDS) | (
            {element.tag} & _BOILERPLATE_TAGS
        )
        # A header inside an article contains its title, so it is not boilerplate.
        if boilerplate_hints and not (
            boilerplate_hints == {"header"} and element.sign > 1
        ):
            element.furniture = element
        element.sign = max(
            element.sign,
            *(_ARTICLE_HINT_WEIGHTS.get(word, 0) for word in (element.tag, *words)),
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, and its descendants. Inline tags except ``a`` stop at block elements."""
        while self._open[tag] and (
            tag not in _INLINE_TAGS or self._current.tag in _INLINE_TAGS or tag == "a"
        ):
            element = self._current
            element.end, self._current = len(self.texts), element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if self._start:
            words = "".join(self._parts).split()
            self.texts.append(" ".join(words))
            self.words.append(len(words))
            self.link_densities.append(
                self._linked / (len(self.texts[-1]) - len(words) + 1)
            )
            self.elements.append(self._start)
        self._parts, self._linked, self._start = [], 0, None


def _build_blocks(page: _PageParser) -> list[Block]:
    unlinked_counts = [
        n_words * (1 - density)
        for n_words, density in zip(page.words, page.link_densities, strict=True)
    ]
    headings = [_heading_level(element) for element in page.elements]
    is_boilerplate = _flag_boilerplate(page.elements, unlinked_counts, headings)
    prefix_sums = [
        0,
        *accumulate(
            0 if flagged else n_words
            for n_words, flagged in zip(unlinked_counts, is_boilerplate, strict=True)
        ),
    ]

    def get_word_share(element: _Element) -> float:
        return (prefix_sums[element.end] - prefix_sums[element.first]) / (
            prefix_sums[-1] or 1
        )

    content_indices = [
        i
        for i, flagged in enumerate(is_boilerplate)
        if not flagged and unlinked_counts[i]
    ]
    max_hint_weight = max((page.elements[i].sign for i in content_indices), default=0)
    under_title = range(0)
    for title_idx in [i for i in content_indices if headings[i] == 1][:1]:
        container = page.elements[title_idx].container
        while container.parent and get_word_share(container) < 0.3:
            container = container.parent
        under_title = range(title_idx, container.end)
    word_counts = [0, *page.words, 0]
    densities = [0.0, *page.link_densities, 0.0]
    return [
        Block(
            page.texts[i],
            (
                *(
                    values[i + offset]
                    for offset in (1, 0, 2)
                    for values in (word_counts, densities)
                ),
                headings[i],
                is_boilerplate[i],
                max_hint_weight and (1 if element.sign >= max_hint_weight else -1),
                get_word_share(element.container),
                i in under_title,
            ),
        )
        for i, element in enumerate(page.elements)
    ]


def _heading_level(element: _Element) -> int:
    for node in filter(None, (element, element.parent)):
        if re.fullmatch("h[1-6]", node.tag):
            return 1 if node.tag == "h1" else 2
    return 0


def _flag_boilerplate(
    elements: list[_Element], unlinked_counts: list[float], headings: list[int]
) -> list[bool]:
    """Flag boilerplate blocks. Page wrappers (a title plus most of the text) are exempt, even with form or sidebar markup."""
    cum_words = [0, *accumulate(unlinked_counts)]
    cum_titles = [0, *accumulate(heading == 1 for heading in headings)]

    def is_page_wrapper(node: _Element) -> bool:
        has_title = cum_titles[node.end] > cum_titles[node.first]
        return (
            node.tag != "header"
            and has_title
            and 2 * (cum_words[node.end] - cum_words[node.first]) > cum_words[-1]
        )

    return [
        bool(element.furniture) and not is_page_wrapper(element.furniture)
        for element in elements
    ]
