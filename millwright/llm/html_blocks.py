"""Parse an HTML page into text blocks and extract text and markup features for each block."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps each start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar "
    "topbar widget".split()
)
# Boilerplate keywords that also appear on page-level wrappers, and keywords that indicate an article.
LAYOUT_NAMES = frozenset("form header menu nav sidebar".split())
ARTICLE_NAMES = frozenset("article entry post story".split())

_LANDMARKS = frozenset(["article", "h1", "main"])
_WEIGHT_PER_HINT = 3
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_BOILERPLATE_PHRASE = re.compile(
    r"©|rights reserved|cookies|privacy policy|subscribe|sign up|log in|advertisement|sponsored"
)
_BOILERPLATE_PHRASE_CHARS = 300


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. ``box`` is the block element that owns its text; ``landmarks`` holds its subtree's landmark tags."""

    tag: str
    parent: Element | None = None
    depth: int = 0
    box: Element | None = None
    hidden: bool = False
    in_link: bool = False
    article: bool = False
    names: str = ""
    article_name: bool = False
    cues: frozenset[str] = frozenset()
    prose: float = 0
    landmarks: frozenset[str] = frozenset()
    surrounding: bool = False
    densest: bool = False


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class BlockFeatures(NamedTuple):
    """The features of a block, or a classifier's weights for them. The last three come from semantic markup."""

    bias: float
    log_length: float
    link_share: float
    ends_sentence: float
    paragraph: float
    heading: float
    in_densest: float
    stock_phrase: float
    in_article: float
    beside_article: float
    surrounding: float


class _BlockParser(HTMLParser):
    """HTML parser that tolerates missing and unmatched end tags. Open elements form a stack linked from ``_top``."""

    def __init__(self) -> None:
        super().__init__()
        self._top = Element("html")
        self._top.box = self._top
        self.elements = [self._top]
        self.blocks: list[Block] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            while (
                self._top.box.tag == "p"
                or self._top.box.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.handle_endtag(self._top.box.tag)
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            return
        parent = self._top
        attributes = {name: value or "" for name, value in attrs}
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        words = {word.lower() for word in _NAME_WORD.findall(names)}
        element = Element(
            tag,
            parent,
            parent.depth + 1,
            parent.box,
            names=names,
            article_name=bool(ARTICLE_NAMES & words),
        )
        element.cues = BOILERPLATE_NAMES & words | BOILERPLATE_TAGS & {tag}
        element.article = tag in ("article", "main") or attributes.get("role") in (
            "article",
            "main",
        )
        element.article |= attributes.get("itemprop") == "articleBody"
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.hidden = parent.hidden or tag in HIDDEN_TAGS or "hidden" in attributes
        element.hidden |= (
            "style" in attributes
            and tag != "body"
            and bool(_HIDDEN_STYLE.search(attributes["style"]))
        )
        if tag in BLOCK_TAGS or tag in HIDDEN_TAGS:
            element.box = element
        self.elements.append(element)
        self._open[tag] += 1
        self._top = element

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        remaining = self._open[tag] - 1
        while self._open[tag] > max(remaining, 0):
            if self._top.tag in BLOCK_TAGS:
                self.end_block()
            self._open[self._top.tag] -= 1
            self._top = self._top.parent

    def handle_data(self, data: str) -> None:
        if not self._top.hidden:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._top.in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base implementation can raise on it."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if self._pieces and not self._top.hidden:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(1.0, self._linked / len(text)), self._top.box)
                )
            self._pieces, self._linked = [], 0

    def close(self) -> None:
        super().close()
        while self._top.hidden:
            self._top = self._top.parent
        self.end_block()


def parse_page(html: str | None) -> tuple[list[Block], list[BlockFeatures]]:
    """Return the visible blocks and their features in page order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed((html or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))
    parser.close()
    _mark_regions(parser.elements, parser.blocks)
    _mark_main_content(parser.elements, parser.blocks)
    has_article = any(
        block.element.article and not block.element.surrounding
        for block in parser.blocks
    )
    return parser.blocks, [
        _extract_features(block, has_article) for block in parser.blocks
    ]


def _mark_regions(elements: list[Element], blocks: list[Block]) -> None:
    """Aggregate non-link text length and landmarks up the tree, then propagate boilerplate and article flags down."""
    for block in blocks:
        block.element.prose += block.prose
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.landmarks |= element.landmarks | _LANDMARKS & {element.tag}
    for element in elements[1:]:
        element.surrounding = element.parent.surrounding or _is_boilerplate(
            element, elements[0].prose
        )
        element.article |= element.parent.article


def _is_boilerplate(element: Element, page_prose_length: float) -> bool:
    """Return whether an element is boilerplate, excluding article wrappers such as ``<div class="has-sidebar">``."""
    if not element.cues or element.tag in ("html", "body", "main"):
        return False
    if element.cues == {"header"} and (
        element.parent.article or element.article_name or element.parent.article_name
    ):
        return False
    if element.tag in BOILERPLATE_TAGS - {"form"}:
        return True
    if "main" in element.landmarks or (
        "h1" in element.landmarks and (element.article or element.article_name)
    ):
        return False
    is_wrapper_candidate = "h1" in element.landmarks or (
        bool(element.landmarks) and element.cues <= LAYOUT_NAMES
    )
    return not (is_wrapper_candidate and element.prose > page_prose_length / 2)


def _mark_main_content(elements: list[Element], blocks: list[Block]) -> None:
    """Mark the top-scoring element, its matching siblings and its title as main content.

    Elements are scored by the non-link text in their children and grandchildren, weighted by article hints.
    """
    base_scores: Counter[Element] = Counter()
    for block in blocks:
        if not block.element.surrounding:
            parent = block.element.parent or block.element
            base_scores[parent] += block.prose
            base_scores[parent.parent or parent] += block.prose / 2

    def score_candidate(element: Element) -> float:
        num_hints = ("h1" in element.landmarks) + (
            element.article or element.article_name
        )
        return base_scores[element] * (
            1 if element.prose == elements[0].prose else _WEIGHT_PER_HINT**num_hints
        )

    top_candidate = max(base_scores, key=score_candidate, default=elements[0])
    for element in elements:
        is_matching_sibling = element.parent is top_candidate.parent and (
            element.tag,
            element.names,
        ) == (top_candidate.tag, top_candidate.names)
        element.densest = element is top_candidate or (
            is_matching_sibling and (bool(element.names) or element.tag == "section")
        )
        element.densest |= element.parent is not None and element.parent.densest
    if "h1" not in top_candidate.landmarks:
        for title in [
            element
            for element in elements[: elements.index(top_candidate)]
            if element.tag == "h1"
        ][-1:]:
            title.densest = True


def _extract_features(block: Block, has_article: bool) -> BlockFeatures:
    text, link_density, element = block
    return BlockFeatures(
        bias=1.0,
        log_length=math.log(len(text)),
        link_share=link_density**2,
        ends_sentence=text[-1] in '.!?"”。',
        paragraph=element.tag in ("p", "blockquote", "pre"),
        heading=element.tag in HEADINGS,
        in_densest=element.densest,
        stock_phrase=len(text) < _BOILERPLATE_PHRASE_CHARS
        and bool(_BOILERPLATE_PHRASE.search(text.lower())),
        in_article=element.article,
        beside_article=has_article and not element.article,
        surrounding=element.surrounding,
    )
