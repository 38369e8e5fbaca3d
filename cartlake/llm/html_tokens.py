"""Tokenize a web page into tags and text runs, each with a feature used for scoring.

A feature combines the tag name or token type with a zone: `link`, `core` (the main content), `twin`
(a matching sibling of the core) or `rim` (everything else). The core is the element whose own
paragraphs contain the most words. It can be found without semantic markup, so weights learned from
pages that have such markup generalize to pages that do not.
"""

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML element categories: void (no content), never rendered as text, inline, and text or list
# containers (as opposed to page regions).
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    rp rt ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
TEXT_TAGS = INLINE_TAGS | set(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre section
    table tbody tfoot thead tr ul""".split()
)
# Elements that wrap an entire page. The empty tag name is the root.
PAGE_CONTAINER_TAGS = {"", "html", "body", "form", "main"}
# The open elements that each start tag implicitly closes, where HTML allows omitted end tags.
IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in class names, IDs and roles, that indicate boilerplate around an article.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle adslot advert advertisement advertising adverts alert aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
# Class names that only describe a state or topic, such as `has-sidebar` or `tag-social`.
_MODIFIER = re.compile(r"(?<!\S)(?:category|tag)-\S+|\b(?:has|no|with|without)-\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Multiplier applied to a region's word count for each signal: containing the page title, or being
# marked up as main content. A region with both signals is the core regardless of its length.
SIGN_FACTOR = 4

WORD = "word"


class Token(NamedTuple):
    """A tag or a run of text."""

    feature: str
    # Weight multiplier: the word count of a text run, or 1 for a tag.
    count: int
    # The token's contribution to the extracted text, and the index of its text block.
    text: str
    block: int
    # Whether the page's semantic markup places the token inside the article.
    is_marked: bool


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    is_unshown: bool = False
    is_furniture: bool = False
    in_link: bool = False
    in_main: bool = False
    article: "_Element | None" = None
    classes: str | None = None
    zone: str = "rim"
    has_title: bool = False
    has_blocks: bool = False
    own_words: int = 0
    words: int = 0

    @property
    def kind(self) -> tuple:
        """Grouping key shared by siblings that serve the same purpose."""
        return self.parent, self.tag, self.classes


def _looks_like_boilerplate(tag: str, attributes: dict, in_main: bool) -> bool:
    if tag in ("html", "body", "main", "h1"):
        return False
    names = " ".join(attributes.get(key) or "" for key in ("class", "id", "role"))
    words = {word.lower() for word in _NAME_WORD.findall(_MODIFIER.sub("", names))}
    signals = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    # An article's own header contains its title, so it does not count as boilerplate.
    return bool(signals - {"header"} if in_main or words & _ARTICLE_WORDS else signals)


class _Page(HTMLParser):
    """Parse a page into `elements` (parents first) and `events` (a tag or text in an element)."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [_Element("", None)]
        self.events: list[tuple[_Element, str | None]] = []
        self._open = self.elements[:]
        self._open_count: dict[str, int] = {}
        # HTMLParser rejects unknown marked sections, which browsers treat as comments.
        self.feed(html.replace("<![", "<!-["))
        self.close()

    def _close_last(self) -> str:
        element = self._open.pop()
        self._open_count[element.tag] -= 1
        self.events.append((element, None))
        return element.tag

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE_TAGS and tag not in VOID_TAGS and tag not in HIDDEN_TAGS:
            if not self._open[-1].is_unshown or self._open[-1].tag == "p":
                self.handle_endtag("p")
            while self._open[-1].tag in IMPLICIT_CLOSE_RULES.get(tag, ()):
                self._close_last()
        parent, attributes = self._open[-1], dict(attrs)
        element = _Element(tag, parent, parent.is_unshown or tag in HIDDEN_TAGS)
        element.in_link = parent.in_link or (tag == "a" and "href" in attributes)
        element.in_main = parent.in_main or tag in ("article", "main")
        element.article = element if tag == "article" else parent.article
        element.has_title = tag in ("h1", "main")
        if attributes or tag in BOILERPLATE_TAGS:
            element.classes = attributes.get("class")
            element.is_furniture = _looks_like_boilerplate(
                tag, attributes, parent.in_main
            )
            if "hidden" in attributes or _HIDDEN_STYLE.search(
                attributes.get("style") or ""
            ):
                element.is_unshown = True
        self.elements.append(element)
        self.events.append((element, None))
        if tag not in VOID_TAGS:
            self._open.append(element)
            self._open_count[tag] = self._open_count.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_count.get(tag):
            while self._close_last() != tag:
                continue

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unshown:
            element.own_words += 0 if element.in_link else len(data.split())
            self.events.append((element, data))


def _propagate_boilerplate(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag to descendants.

    The flag is cleared on a wrapper that contains the title and most of the page's words.
    """
    for element in reversed(elements):
        element.words += element.own_words
        if parent := element.parent:
            parent.words += element.words
            parent.has_title |= element.has_title
            parent.has_blocks |= element.has_blocks or element.tag not in INLINE_TAGS
    for element in elements[1:]:
        has_all_content = element.has_blocks and element.words == elements[0].words
        wraps_page = has_all_content and element.tag == "form"
        wraps_article = element.has_title and 2 * element.words > elements[0].words
        is_boilerplate = element.is_furniture and not (wraps_article or wraps_page)
        element.is_furniture = element.parent.is_furniture or is_boilerplate


def _find_core(elements: list[_Element]) -> tuple[_Element, _Element]:
    """Return the top region by weighted word count, and its expansion to the article or title."""
    root = elements[0]
    regions = {root: root}
    word_counts = {root: root.own_words}
    for element in elements[1:]:
        is_region = element.has_blocks and element.tag not in TEXT_TAGS
        is_region |= element.tag in ("article", "main", "body")
        regions[element] = region = element if is_region else regions[element.parent]
        if element.own_words and not element.is_furniture:
            word_counts[region] = word_counts.get(region, 0) + element.own_words

    titled = {
        regions[el]: None for el in elements if el.tag == "h1" and not el.is_furniture
    }
    # The title may be in its own small region next to the article body.
    titled |= {
        el.parent: None for el in titled if el.parent and 2 * el.words < el.parent.words
    }

    def expand_region(region: _Element) -> _Element:
        if region.article:
            return region.article
        for node in (region, region.parent, region.parent and region.parent.parent):
            if node in titled and (
                node is region or node.tag not in ("", "html", "body")
            ):
                return node
        return region

    def score_region(region: _Element) -> tuple[bool, int]:
        num_signals = region.in_main + (expand_region(region) in titled)
        return num_signals == 2, word_counts[region] * SIGN_FACTOR**num_signals

    region = max(word_counts, key=score_region)
    return region, expand_region(region)


def _assign_zones(
    elements: list[_Element], best_region: _Element, core: _Element
) -> None:
    """Assign a zone to each element.

    Siblings with the core's tag and classes are `twin`, since the article may continue in them.
    Within the core, a container whose `kind` matches neither `best_region` nor its ancestors is
    `rim` if it is a separate article, or if the core wraps the page rather than the article.
    """
    ancestor_kinds, ancestor = set(), best_region
    while ancestor:
        ancestor_kinds.add(ancestor.kind)
        ancestor = ancestor.parent
    for element in elements:
        element.zone = element.parent.zone if element.parent else "rim"
        if element is core:
            element.zone = "core"
        elif core.classes and element.kind == core.kind:
            element.zone = "twin"
        elif element.tag == "article" or (
            element.tag == "div" and core.tag in PAGE_CONTAINER_TAGS
        ):
            is_container = element.has_blocks and not (
                element.has_title or element.is_furniture
            )
            if is_container and element.kind not in ancestor_kinds:
                element.zone = "rim"


def tokenize(html: str) -> list[Token]:
    """Return a page's tokens in document order. Accepts any string, including malformed HTML.

    Scripts, styles and hidden elements produce no tokens. Boilerplate, such as menus, ads and
    comments, produces tokens without text. Inside the core it collapses to one token, so that a
    long boilerplate section cannot split an article in two.
    """
    page = _Page(html)
    _propagate_boilerplate(page.elements)
    best_region, core = _find_core(page.elements)
    _assign_zones(page.elements, best_region, core)
    articles = {
        el.article for el in page.elements if el.article and not el.article.is_furniture
    }

    tokens, block = [], 0
    for element, text in page.events:
        if element.is_unshown:
            continue
        is_marked = element.article is core if articles else element.in_main
        is_block_boundary = text is None and element.tag not in INLINE_TAGS
        block += is_block_boundary
        zone = "link" if element.in_link else element.zone
        if element.is_furniture and element.zone != "rim":
            if (
                is_block_boundary
                and tokens
                and tokens[-1].feature != f"{element.zone} furniture"
            ):
                tokens.append(
                    Token(f"{element.zone} furniture", 1, "", block, is_marked)
                )
        elif text is None:
            tokens.append(Token(f"{zone} <{element.tag}>", 1, "", block, is_marked))
        else:
            output_text = "" if element.is_furniture else text
            tokens.append(
                Token(
                    f"{zone} {WORD}", len(text.split()), output_text, block, is_marked
                )
            )
    return tokens
