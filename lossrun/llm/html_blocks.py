"""Parse HTML into a sequence of leaf blocks: the runs of text between block-level tags."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Element roles inferred from markup: main content or boilerplate (FURNITURE).
CONTENT, FURNITURE = "content", "furniture"

# Tags grouped by role, and the class, id and role attribute tokens that indicate those roles.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl "
    "dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html label "
    "legend li main menu nav ol option p pre section select summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog discussion disqus foot footer gdpr header hidden login "
    "masthead menu modal nav navbar navigation nested newsletter notice pager pagination "
    "popup promo recommended related replies reply search share sharing side sidebar signup skip "
    "social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Maps each start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({NON_TEXT_TAGS})(?=[\s>/])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|aria-hidden=.?true|display:\s*none""", re.I
)
# Modifier classes such as "has-sidebar" and "tag-social" do not indicate an element's role.
_MODIFIER_CLASS = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)-\S+")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Element:
    """A block-level element. ``landmark`` is its effective role, either its own or inherited."""

    __slots__ = ("chars", "holds", "landmark", "names", "parent", "role", "tag")

    def __init__(self, tag: str, names: tuple[str, ...], parent: "Element | None"):
        self.tag = tag
        self.names = names
        self.parent = parent
        # Non-link character count, and the tags and roles in its subtree that indicate content.
        self.chars, self.holds = 0, frozenset()
        self.role = self.landmark = None
        if tag in ("html", "body"):
            return
        if tag in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(names):
            self.role = FURNITURE
        elif tag in CONTENT_TAGS or not CONTENT_NAMES.isdisjoint(names):
            self.role = CONTENT


class Block(NamedTuple):
    """A run of text, with character references decoded and whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


class Page(NamedTuple):
    """A parsed page: blocks in document order, and elements with parents before their children."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str | None) -> Page:
    """Parse a full page into blocks in linear time, tolerating unclosed and unmatched tags."""
    builder = _PageBuilder()
    tokens = _MARKUP.split(html or "")
    builder.add_text(tokens[0])
    for closing_slash, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if tag and closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    _resolve_landmarks(builder.page.elements)
    return builder.page


class _PageBuilder:
    def __init__(self):
        self._current = Element("html", (), None)
        self.page = Page([], [self._current])
        self._open_tags = Counter()
        self._texts = []
        self._link_chars = 0
        self._in_link = False

    def add_text(self, raw: str) -> None:
        self._texts.append(text := _decode_entities(raw))
        if self._in_link:
            self._link_chars += len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS:
            self._texts.append(" " * (tag in ("br", "hr")))
            return
        self._in_link |= tag == "a"
        names = _extract_name_tokens(attributes) if attributes else ()
        if tag == "article" and self._open_tags[tag]:
            # In HTML, a nested article represents a comment on the enclosing article.
            names += ("nested",)
        if tag in BLOCK_TAGS:
            self.end_block()
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
        elif BOILERPLATE_NAMES.isdisjoint(names) or self._open_tags["pre"]:
            return
        self.end_block()
        self._current = Element(tag, names, self._current)
        self.page.elements.append(self._current)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self._in_link &= tag not in ("a", "li", "p", "td")
        if self._open_tags.get(tag):
            self.end_block()
            while self._leave() != tag:
                pass

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(Block(text, link_chars, self._current))
                self._current.chars += len(text) - link_chars
            self._texts, self._link_chars = [], 0

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open_tags[tag] -= 1
        return tag


def _decode_entities(raw: str) -> str:
    """Decode HTML entities, replacing overlong numeric references with U+FFFD.

    Python rejects integers with thousands of digits, which are not valid code points anyway.
    """
    return unescape(re.sub(r"&#\d{100,};?", "\ufffd", raw) if "&#" in raw else raw)


def _extract_name_tokens(attributes: str) -> tuple[str, ...]:
    attribute_values = _MODIFIER_CLASS.sub(
        "", " ".join(_NAME_ATTRIBUTE.findall(attributes))
    )
    tokens = [token.lower() for token in _NAME_WORD.findall(attribute_values)]
    return (
        (*tokens, "hidden") if _HIDDEN_ATTRIBUTE.search(attributes) else tuple(tokens)
    )


def _resolve_landmarks(elements: list[Element]) -> None:
    """Furniture holds only furniture, unless it wraps the article, as a page-wide form does."""
    root, *descendants = elements
    for element in reversed(descendants):
        if element.tag in ("main", "h1") or element.role == CONTENT:
            element.holds |= {element.tag, element.role}
        element.parent.chars += element.chars
        if element.holds:
            element.parent.holds |= element.holds
    for element in descendants:
        parent, role = element.parent, element.role
        if role == FURNITURE and (element.holds or element.tag in CONTENT_TAGS):
            min_fraction = (
                0 if "main" in element.holds else 0.5 if "h1" in element.holds else 0.95
            )
            if element.chars > min_fraction * root.chars:
                role = CONTENT if element.tag in CONTENT_TAGS else None
        element.landmark = (
            FURNITURE if parent.landmark == FURNITURE else role or parent.landmark
        )
        if element.tag == "h1" and parent.parent and parent.parent.landmark == CONTENT:
            element.landmark = CONTENT
