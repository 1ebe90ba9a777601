"""Generate labelled synthetic training pages from a crawl's words and common page layouts.

A crawl only provides labels for layouts with semantic markup. Synthetic pages cover the other
layouts, as well as page sections that are missing from the sample.
"""

import random
from collections.abc import Callable, Sequence
from html import escape

import numpy as np

from lossrun.llm.html_blocks import Page, parse_page

# Typical phrases for each page section.
PHRASES = {
    "menu": (
        "Home",
        "About us",
        "Contact",
        "News",
        "Log in",
        "Privacy policy",
        "Terms",
        "Next",
    ),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept cookies",
        "Skip to content",
    ),
    "advert": (
        "Advertisement",
        "Sponsored",
        "Buy now and save",
        "Special offer, click here",
    ),
    "signup": (
        "Subscribe to our newsletter",
        "Your email address",
        "Search",
        "Leave a comment",
    ),
    "sidebar": (
        "Related articles",
        "Most popular",
        "Read more",
        "Share this",
        "Follow us",
    ),
    "comments": ("Comments", "Reply", "wrote:", "says:", "Posted 2 days ago by"),
    "footer": ("©", "© 2024", "All rights reserved.", "Copyright", "Powered by"),
}
# The semantic HTML tag for each section that has one.
PART_TAGS = {
    "header": "header",
    "menu": "nav",
    "signup": "form",
    "sidebar": "aside",
    "footer": "footer",
    "article": "article",
}
# Sections are identified by semantic tags, class names, obfuscated class names or not at all.
SEMANTIC_STYLES = ("tags", "tags", "names")
STYLES = (*SEMANTIC_STYLES, "codes", "bare", "table")
# Sentinel for main-text blocks, stripped after parsing. Unicode reserves it for internal use.
_MARK = "\ufdd0"


def generate_synthetic_page(words: Sequence[str], seed: int) -> tuple[Page, np.ndarray]:
    """Return a page with a random layout and a label per block: 1 for main text, otherwise 0."""
    page = parse_page(_PageGenerator(words, seed).page())
    labels = np.array([block.text.startswith(_MARK) for block in page.blocks], float)
    blocks = [
        block._replace(text=block.text.removeprefix(_MARK)) for block in page.blocks
    ]
    return page._replace(blocks=blocks), labels


class _PageGenerator:
    def __init__(self, words: Sequence[str], seed: int):
        self._words = words
        self._random = random.Random(seed)
        self._style, self._clutter = self._any(*STYLES), self._any(0.2, 0.4, 0.6)

    def page(self) -> str:
        top = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert
        )
        after_article = self._some(
            self._comments, self._sidebar, self._signup, self._advert
        )
        columns = [
            self._article() + after_article,
            self._some(self._menu, self._sidebar),
        ]
        if self._chance(0.4) and self._style != "table":
            columns[0] = _wrap("main" if self._style == "tags" else "div", columns[0])
        self._random.shuffle(columns)
        bottom = self._some(self._menu, self._notice) + self._footer() * self._chance(
            0.8
        )
        if self._style == "table":
            return _wrap("body", _render_table([top], columns, [bottom]))
        body = top + "".join(columns) + bottom
        return _wrap("body", _wrap("div", body) if self._chance(0.4) else body)

    def _article(self) -> str:
        title = _wrap("h1", self._main(1, 12)) if self._chance(0.8) else ""
        if self._chance(0.2):
            title = _wrap("header" if self._style == "tags" else "div", title)
        if self._chance(0.15):
            lines = self._repeat(lambda: f"<br>{self._text(10, 80)}", 0, 6)
            return self._part("article", title + self._main(15, 90) + lines)
        weights = {
            lambda: _wrap("p", self._main(1, 12)): 3,
            lambda: _wrap("p", self._main(15, 120)): 12,
            lambda: _wrap("div", self._main(15, 90)): 1,
            lambda: _wrap(self._any("h2", "h3"), self._main(1, 8)): 2,
            lambda: _wrap(self._any("blockquote", "pre"), self._main(5, 50)): 1,
            lambda: _wrap(
                "ul", self._repeat(lambda: _wrap("li", self._main(2, 20)), 2, 5)
            ): 1,
            lambda: _render_table(
                [self._main(1, 5) for _ in range(self._any(2, 3, 6))]
            ): 0.5,
            lambda: self._any(self._advert, self._sidebar, self._signup)(): 1,
            self._section: 1,
            self._stock_phrase: 0.5,
        }
        count = self._random.randint(1, 12)
        renderers = self._random.choices(list(weights), list(weights.values()), k=count)
        ending = self._any("", "", _wrap("p", self._main(1, 2)), self._stock_phrase())
        if self._chance(0.4):
            ending += _wrap("div", self._some(self._footer, self._comments))
        return self._part(
            "article", title + "".join(render() for render in renderers) + ending
        )

    def _section(self) -> str:
        paragraphs = self._repeat(lambda: _wrap("p", self._main(15, 120)), 1, 3)
        return _wrap(
            self._any("section", "div"), _wrap("h2", self._main(1, 8)) + paragraphs
        )

    def _stock_phrase(self) -> str:
        """Render an article paragraph that looks like boilerplate but is labelled as main text."""
        return _wrap(
            "p", _MARK + self._any(*PHRASES[self._any("footer", "footer", *PHRASES)])
        )

    def _main(self, min_words: int, max_words: int) -> str:
        link = (
            f" {self._link()} {self._text(2, 10)}"
            if min_words > 10 and self._chance(0.3)
            else ""
        )
        return _MARK + self._text(min_words, max_words) + link

    def _header(self) -> str:
        return self._part("header", self._line("menu", 6) + self._some(self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        return self._one_liner("notice", 40)

    def _advert(self) -> str:
        return self._one_liner("advert", 25)

    def _one_liner(self, section: str, max_words: int) -> str:
        if self._style in SEMANTIC_STYLES and self._chance(0.3):
            return f'<p class="{section}">{self._text(3, max_words)}</p>'
        return self._part(
            section, self._line(section, max_words) + self._some(self._link)
        )

    def _signup(self) -> str:
        return self._part(
            "signup", self._line("signup", 20) + _wrap("button", self._text(1, 2))
        )

    def _sidebar(self) -> str:
        teasers = self._repeat(lambda: self._link() + self._line("sidebar", 50), 0, 3)
        return self._part("sidebar", self._heading("sidebar") + self._links() + teasers)

    def _footer(self) -> str:
        return self._part("footer", self._some(self._links) + self._line("footer", 30))

    def _comments(self) -> str:
        use_article_tags = self._style == "tags" and self._chance(0.5)

        def render_comment() -> str:
            author = self._line("comments", 3) if self._chance(0.8) else ""
            tag = "article" if use_article_tags else "div"
            return _wrap(tag, author + _wrap("p", self._text(4, 70)))

        thread = self._heading("comments") + self._repeat(render_comment, 1, 5)
        return (
            _wrap("section", thread)
            if use_article_tags
            else self._part("comments", thread)
        )

    def _links(self) -> str:
        if self._chance(0.3):
            return self._repeat(lambda: f"{self._link()} | ", 2, 7)
        return _wrap("ul", self._repeat(lambda: _wrap("li", self._link()), 2, 6))

    def _link(self) -> str:
        return _wrap(
            "a", self._any(*PHRASES["menu"]) if self._chance(0.4) else self._text(1, 4)
        )

    def _heading(self, section: str) -> str:
        label = (
            self._any(*PHRASES[section])
            if self._chance(0.6)
            else self._text(1, 3).strip(".")
        )
        return _wrap(self._any("h2", "h3", "h4", "div"), label)

    def _line(self, section: str, max_words: int) -> str:
        phrase = self._any(*PHRASES[section]) if self._chance(0.6) else ""
        return _wrap(
            self._any("p", "div", "span", "span", "h3"),
            f"{phrase} {self._text(1, max_words)}",
        )

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        count = self._random.randint(min_words, max_words)
        return escape(
            " ".join(self._words[(start + i) % len(self._words)] for i in range(count))
        )

    def _part(self, section: str, inner: str) -> str:
        if (
            section == "article"
            and self._style in SEMANTIC_STYLES
            and self._chance(0.25)
        ):
            return f"<div></div>{inner}<div></div>"
        if self._style == "tags" and section in PART_TAGS:
            return _wrap(PART_TAGS[section], inner)
        if self._style == "table":
            return (
                inner
                if section in ("header", "article", "footer")
                else _render_table([inner])
            )
        class_by_style = {
            "codes": "".join(self._random.choices("bcdfgxz", k=3)),
            "bare": "",
        }
        return f'<div class="{class_by_style.get(self._style, section)}">{inner}</div>'

    def _some(self, *renderers: Callable[[], str]) -> str:
        return "".join(render() for render in renderers if self._chance(self._clutter))

    def _repeat(self, render: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _any[T](self, *options: T) -> T:
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability


def _wrap(tag: str, inner: str) -> str:
    return f"<{tag}>{inner}</{tag}>"


def _render_table(*rows: Sequence[str]) -> str:
    cells = ("".join(_wrap("td", cell) for cell in row) for row in rows)
    return _wrap("table", "".join(_wrap("tr", row) for row in cells))
