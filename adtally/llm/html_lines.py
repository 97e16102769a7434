"""Parse HTML into lines, one per block of text, using the standard library's event-based parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from adtally.llm.html_names import (
    BOILERPLATE_WORDS,
    is_boilerplate_label,
    words_of_names,
)

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote address ul ol li dl dt dd figure figcaption details summary".split()
)
TABLE_TAGS = frozenset("table caption thead tbody tfoot tr th td".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside menu dialog".split())
CONTAINER_TAGS = frozenset(
    "html body main article section div center form fieldset hgroup".split()
)
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS | {"br", "hr"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas select textarea button".split()
)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Maps a start tag to the open blocks it implicitly closes, since their end tags are optional.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with references to its parent and closest ancestors.

    ``block``, ``article`` and ``furniture`` are the closest block, article and boilerplate elements, each of which
    may be the element itself.
    """

    tag: str
    classes: str = ""
    is_named: bool = False
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    furniture: "Element | None" = None
    is_unseen: bool = False
    is_link: bool = False
    first_line: int = 0
    end_line: int = 0

    @property
    def kind(self) -> tuple["Element | None", str, str]:
        """The grouping key for similar siblings: parent, tag and classes."""
        return self.parent, self.tag, self.classes


@dataclass(slots=True)
class Line:
    """One block of text. ``tags`` counts the start tags since the previous line, including those in this one."""

    text: str
    link_chars: int
    links: int
    has_time: bool
    tags: int
    block: Element


class HtmlLineParser(HTMLParser):
    """Collects parsed ``lines`` and multi-line blocks (``groups``). Tolerates unclosed and unmatched tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.groups: list[Element] = []
        self._current = Element("html")
        self._current.block = self._current
        self._open = Counter()
        self._tags = 0
        self._start_line()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._current.is_unseen:
            self._end_line()
        if tag in BLOCK_TAGS and tag != "br":
            self._close_implied(tag)
        self._tags += 1
        self._links += tag == "a"
        self._has_time |= tag == "time"
        if tag not in VOID_TAGS:
            self._current = self._describe(tag, dict(attrs))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            return
        if tag in BLOCK_TAGS or tag in NON_CONTENT_TAGS:
            while self._close_current().tag != tag:
                pass
        else:
            while (
                self._current.block is not self._current
                and self._close_current().tag != tag
            ):
                pass

    def handle_data(self, data: str) -> None:
        current = self._current
        # Drop inline boilerplate, such as a share button, here. Block-level boilerplate is classified later.
        if not current.is_unseen and current.furniture is current.block.furniture:
            self._parts.append(data)
            self._link_chars += len(data.strip()) if current.is_link else 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The inherited method raises on unknown section types."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        while self._current.parent:
            self._close_current()
        self._end_line()
        self._current.end_line = len(self.lines)

    def _describe(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self._current
        classes = attributes.get("class") or ""
        names = _get_element_names(tag, attributes) if attributes else ""
        element = Element(
            tag,
            classes,
            bool(names),
            parent,
            parent.block,
            parent.article,
            parent.furniture,
        )
        element.first_line = len(self.lines)
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        element.is_unseen = (
            parent.is_unseen
            or tag in NON_CONTENT_TAGS
            or bool(is_hidden and tag not in ("html", "body"))
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        if tag in BLOCK_TAGS:
            element.block = element
        if tag == "article" or (
            attributes.get("itemprop") == "articleBody" and not parent.article
        ):
            element.article = element
        # Inside code blocks, class names are only used for syntax highlighting.
        in_code_block = tag not in BLOCK_TAGS and (
            self._open["pre"] or self._open["code"]
        )
        if not in_code_block and _is_boilerplate(
            element, words_of_names(names), attributes
        ):
            element.furniture = element
        return element

    def _close_implied(self, tag: str) -> None:
        while (
            block := self._current.block
        ).tag == "p" or block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
            if self._current.is_unseen and not block.is_unseen:
                return
            self.handle_endtag(block.tag)

    def _close_current(self) -> Element:
        element = self._current
        if element.block is element and not element.is_unseen:
            self._end_line()
        element.end_line = len(self.lines)
        if element.block is element and element.end_line - element.first_line > 1:
            self.groups.append(element)
        self._open[element.tag] -= 1
        self._current = element.parent
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            link_chars = min(self._link_chars, len(text))
            self.lines.append(
                Line(
                    text,
                    link_chars,
                    self._links,
                    self._has_time,
                    self._tags,
                    self._current.block,
                )
            )
            self._tags = 0
        self._start_line()

    def _start_line(self) -> None:
        self._parts, self._link_chars, self._links, self._has_time = [], 0, 0, False


def _get_element_names(tag: str, attributes: dict[str, str | None]) -> str:
    """Join an element's class, role, id and ARIA label. Free-text values are included only if they mark boilerplate.

    The id of a heading or section counts as free text because it is usually generated from the title.
    """
    free_text_keys = (
        ("aria-label", "id")
        if tag in HEADING_TAGS or tag == "section"
        else ("aria-label",)
    )
    items = (
        (key, attributes.get(key)) for key in ("class", "role", "id", "aria-label")
    )
    return " ".join(
        value
        for key, value in items
        if value and (key not in free_text_keys or is_boilerplate_label(value))
    )


def _is_boilerplate(
    element: Element, words: frozenset[str], attributes: dict[str, str | None]
) -> bool:
    """Return whether an element's tag or attributes mark it as boilerplate.

    An article's own header is exempt because it contains the title. Class names and ids on page-level elements and
    articles describe their contents, so they are ignored, except for ``comment`` on an article.
    """
    if element.tag in ("html", "body", "main"):
        return False
    if element.tag == "article":
        return "comment" in words
    if (
        not words.isdisjoint(BOILERPLATE_WORDS)
        or attributes.get("aria-hidden") == "true"
    ):
        return True
    if element.tag == "header" or "header" in words:
        return element.article is None and words.isdisjoint(
            ("article", "entry", "post")
        )
    return element.tag in BOILERPLATE_TAGS or element.tag == "form"
