"""Extract the main text of web pages by scoring the DOM tree.

Elements whose markup identifies them as boilerplate (menus, ads, comments) are excluded. Each remaining text block is
scored by length and comma count, and its score propagates to its ancestors with decreasing weight. The container with
the highest score after a link density penalty is selected as the article, along with any siblings that resemble it or
contain prose.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from flagfall.llm.tables import text_or_empty
from flagfall.llm.tasks import with_batch_udf_column

# Comments, tags and declarations. Unclosed markup matches to the end, so malformed pages parse in linear time.
MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
EMBEDDED_BLOCK_TAGS = frozenset("blockquote dl figure hgroup ol table ul".split())
BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | EMBEDDED_BLOCK_TAGS
    | frozenset(
        "article aside center details dialog div fieldset footer form header hr main menu nav section "
        "tbody td tfoot th thead tr".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist dialog iframe noscript object script select style svg template textarea title "
    "video".split()
)
BOILERPLATE_TAGS = frozenset("aside footer form header menu nav".split())
# Start tag -> (open tags it implicitly closes, tags that act as scope boundaries).
IMPLIED_END_TAGS = {
    "a": ("a", ""),
    "li": ("li", "menu ol ul"),
    "dd": ("dd dt", "dl"),
    "dt": ("dd dt", "dl"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "tr": ("tr", "table"),
}

# Keywords in class, id or role attributes that indicate an element's purpose.
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
CONTENT_KEYWORDS = ARTICLE_KEYWORDS | frozenset("body content main".split())
COMMENT_KEYWORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies dialog disclaimer foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice notices pager pagination popup promo recommended related share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag)[-_]\S*|(?<![a-z])with(?:out)?[-_]\S*"
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 2
SHORT_BLOCK_LENGTH = 25
PROSE_BLOCK_LENGTH = 80
SIBLING_SCORE_RATIO = 0.2
SIBLING_SCORE_THRESHOLD = 8
MENU_LINK_DENSITY = 0.5
PROSE_LINK_DENSITY = 0.25


def extract_articles(
    pages: DataFrame, html_column: str = "html", output: str = "text"
) -> DataFrame:
    """Add a column with each page's main text: one block per line, in document order, with whitespace collapsed.

    Pages are parsed in full regardless of length or depth, and malformed markup is repaired much as in a browser.
    Null or empty pages, and pages with no article, yield an empty string. Score ties resolve to the first container.
    Duplicate rows and other columns are preserved, an existing ``output`` column is replaced, and empty input
    produces empty output. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.decode(errors="replace")) for html in batch.to_pylist()],
            pa.string(),
        )

    return with_batch_udf_column(
        pages,
        output,
        "string",
        lambda: extract_batch,
        text_or_empty(html_column).cast("binary"),
    )


def main_text(html: str) -> str:
    page = _ParsedPage(
        OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
    )
    _mark_boilerplate(page.elements)
    blocks = _score_blocks(page)
    _select_main_content(page.elements)
    return "\n".join(text for block, text in blocks if block.kept)


@dataclass(eq=False)
class _Element:
    """A DOM element with its subtree's character and point totals, and the weighted ``score`` propagated to it.

    ``peak`` is the highest point total that any single container in the subtree gets from its own blocks. It
    distinguishes continuous article text from a list of comments or teasers, each in a separate container.
    """

    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    names: frozenset = frozenset()
    in_link: bool = False
    in_content: bool = False
    holds_title: bool = False
    holds_prose: bool = False
    holds_main: bool = False
    aside: bool = False
    kept: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    peak: float = 0.0
    score: float = 0.0
    own_tags: frozenset = frozenset()

    @property
    def link_density(self) -> float:
        return min(self.link_chars / (self.chars or 1), 1.0)

    @property
    def is_content(self) -> bool:
        has_title_and_paragraph = self.own_tags >= {"h1", "p"}
        return (
            self.tag in ("article", "main")
            or has_title_and_paragraph
            or not CONTENT_KEYWORDS.isdisjoint(self.names)
        )


class _ParsedPage:
    """A parsed page: its elements, parents before children, and its text runs split at block boundaries."""

    def __init__(self, html: str):
        root = _Element("body")
        root.block = root
        self.elements = [root]
        self.open = [root]
        self.depths = defaultdict(list)
        self.runs = [[]]
        position = 0
        while markup := MARKUP_PATTERN.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["slash"]:
                self._end_tag(tag)
            elif tag not in ("", "html", "head", "body"):
                self._start_tag(tag, markup["attributes"])
                if markup["attributes"].endswith("/") and tag != "a":
                    self._end_tag(tag)
                elif tag in RAW_TEXT_END_PATTERNS:
                    position = (
                        end.start()
                        if (end := RAW_TEXT_END_PATTERNS[tag].search(html, position))
                        else len(html)
                    )
        self._add_text(html[position:])

    def _add_text(self, text: str) -> None:
        if text:
            self.runs[-1].append((self.open[-1], unescape(text)))

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._add_text(" ")
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags.split()), default=0)
                for tags in IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_to(close_depth)
        if tag in BLOCK_TAGS:
            enclosing_tag = self.open[-1].block.tag
            if (
                enclosing_tag == "p"
                or enclosing_tag in HEADING_TAGS
                and tag in PARAGRAPH_TAGS
            ) and self.open[-1].tag not in NON_TEXT_TAGS:
                self._close_to(self._depth(enclosing_tag))
            self._end_run()
        if tag not in VOID_TAGS:
            self._open(
                tag,
                {
                    name.lower(): "".join(value)
                    for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
                },
            )

    def _end_tag(self, tag: str) -> None:
        """Handle an end tag, ignoring unmatched tags and inline tags (such as ``</b>``) that enclose an open block."""
        depth = (
            max(map(self._depth, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth(tag)
        )
        closes_blocks = tag in BLOCK_TAGS or tag in NON_TEXT_TAGS or tag == "a"
        if depth and (closes_blocks or self.open[depth].block is self.open[-1].block):
            self._close_to(depth)
        elif tag == "p":
            self._end_run()

    def _open(self, tag: str, attributes: dict) -> None:
        parent = self.open[-1]
        element = _Element(
            tag, parent, in_link=parent.in_link or tag == "a" and "href" in attributes
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.aside = parent.aside or tag in NON_TEXT_TAGS
        if attributes:
            label = " ".join(
                attributes.get(name) or ""
                for name in ("class", "id", "role", "itemprop")
            )
            element.names = frozenset(
                map(
                    str.lower,
                    NAME_TOKEN_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", label)),
                )
            )
            is_hidden = (
                "hidden" in attributes or attributes.get("aria-hidden") == "true"
            )
            element.aside |= is_hidden or bool(
                HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
        element.in_content = (
            parent.in_content
            or tag in ("article", "main")
            or bool(ARTICLE_KEYWORDS & element.names)
        )
        self.depths[tag].append(len(self.open))
        self.open.append(element)
        self.elements.append(element)

    def _depth(self, tag: str) -> int:
        return self.depths[tag][-1] if self.depths.get(tag) else 0

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            if element.block is element:
                self._end_run()

    def _end_run(self) -> None:
        if self.runs[-1] and not self.open[-1].aside:
            self.runs.append([])


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag boilerplate by tag or attribute keyword, exempting the article's wrappers and title."""
    for element in reversed(elements[1:]):
        if not element.aside and COMMENT_KEYWORDS.isdisjoint(element.names):
            parent = element.parent
            parent.holds_title |= element.holds_title or element.tag == "h1"
            parent.holds_prose |= element.holds_prose or element.tag == "p"
            is_main = (
                element.tag == "main"
                or element.is_content
                and element.holds_title
                and element.holds_prose
            )
            parent.holds_main |= element.holds_main or is_main
    for element in elements[1:]:
        parent = element.parent
        names = (
            element.names - {"header"}
            if element.tag in HEADING_TAGS or _is_table_cell_or_row(element)
            else element.names
        )
        is_boilerplate = (
            element.tag in BOILERPLATE_TAGS
            or not BOILERPLATE_KEYWORDS.isdisjoint(names)
        )
        is_wrapper = element.holds_main or element.tag == "main"
        is_title = element.in_content and (element.holds_title or element.tag == "h1")
        is_comment = (
            not COMMENT_KEYWORDS.isdisjoint(element.names)
            and element.block.tag != "pre"
        )
        element.aside |= (
            parent.aside
            or is_comment
            or is_boilerplate
            and not (is_wrapper or is_title)
        )


def _score_blocks(page: _ParsedPage) -> list[tuple[_Element, str]]:
    """Score each text block, propagate the score to its ancestors, and return ``(element, text)`` pairs."""
    blocks = []
    for run in page.runs:
        parts = [(element, data) for element, data in run if not element.aside]
        if not (text := " ".join("".join(data for _, data in parts).split())):
            continue
        block = parts[0][0].block
        link_chars = min(
            sum(
                len(" ".join(data.split()))
                for element, data in parts
                if element.in_link
            ),
            len(text),
        )
        commas = text.count(",") + text.count("，") + text.count("、")
        points = (
            min(len(text) / SHORT_BLOCK_LENGTH, 1) + min(len(text) / 100, 3) + commas
        ) * (1 - link_chars / len(text))
        block.chars += len(text)
        block.link_chars += link_chars
        block.points += points
        container = block.parent if block.tag in PARAGRAPH_TAGS else block
        container.peak += points
        container.own_tags |= {block.tag}
        for weight in ANCESTOR_SCORE_WEIGHTS:
            if container:
                container.score += weight * points
                container = container.parent
        blocks.append((block, text))
    for element in reversed(page.elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.points += element.points
        element.parent.peak = max(element.parent.peak, element.peak)
    return blocks


def _select_main_content(elements: list[_Element]) -> None:
    """Set ``kept`` on the top-scoring container and its qualifying siblings, excluding nested link lists."""
    candidates = [element for element in elements if element.score > 0]
    if not candidates:
        return
    best = max(
        candidates,
        key=lambda el: el.score
        * (1 - el.link_density)
        * (CONTENT_BONUS if el.is_content else 1),
    )
    ancestor = best
    while best.tag != "article" and (ancestor := ancestor.parent):
        if ancestor.tag == "article" or ancestor.chars == best.chars:
            best = ancestor
    best.kept = True
    for element in elements[1:]:
        if element.parent.kept:
            element.kept = (
                element.tag in PARAGRAPH_TAGS
                or element.link_density <= MENU_LINK_DENSITY
                or _is_table_cell_or_row(element)
            )
        elif element.parent is best.parent and element is not best:
            element.kept = _is_article_continuation(element, best)


def _is_table_cell_or_row(element: _Element) -> bool:
    return element.tag in ("td", "th", "tr")


def _is_article_continuation(sibling: _Element, best: _Element) -> bool:
    """Check whether a sibling of the top-scoring container belongs to the same article."""
    if sibling.link_density > PROSE_LINK_DENSITY:
        return False
    has_high_score = sibling.peak >= max(
        SIBLING_SCORE_THRESHOLD,
        SIBLING_SCORE_RATIO * best.points,
        sibling.points * 2 / 3,
    )
    is_similar = (sibling.tag, sibling.names) == (best.tag, best.names)
    if best.tag in ("article", "main"):
        return has_high_score and (
            is_similar or sibling.is_content or sibling.tag == "p"
        )
    is_prose = sibling.tag in PARAGRAPH_TAGS | EMBEDDED_BLOCK_TAGS and (
        sibling.chars >= PROSE_BLOCK_LENGTH or best.tag in EMBEDDED_BLOCK_TAGS
    )
    is_heading = (
        sibling.tag in HEADING_TAGS
        or sibling.holds_title
        and best.parent.parent is not None
    )
    return (
        has_high_score
        or is_prose
        or is_heading
        or is_similar
        and (bool(best.names) or best.tag == "section")
    )
