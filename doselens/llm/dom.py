"""Parse an HTML page into a tree of block elements whose leaves are the visible text blocks."""

import re
from collections import defaultdict
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"

# Elements that start a new text block.
BLOCK_TAGS = (
    "html body main article section div p h1 h2 h3 h4 h5 h6 hgroup header footer nav aside form fieldset dialog menu "
    "ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre figure figcaption address center "
    "details summary"
).split()

_BLOCK_TAG_SET = frozenset(BLOCK_TAGS)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea button".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role attributes that hint at an element's content type.
CONTENT_WORDS = "article body content entry main post story text".split()
COMMENT_WORDS = "comment comments discussion disqus feedback replies reply respond responses".split()
BOILERPLATE_WORDS = (
    "ad ads advert advertisement adverts alert banner bottom breadcrumb breadcrumbs complementary consent contentinfo "
    "cookie cookies copyright crumbs disclaimer foot footer gdpr header legal login masthead menu modal more nav "
    "navbar navigation newsletter notice pager pagination popular popup promo rail recommended related search share "
    "sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar trending widget"
).split()


class Hint(IntEnum):
    NONE = 0
    CONTENT = 1
    CLUTTER = 2
    MIXED = 3
    COMMENTS = 4


_HINT_BY_WORD = {
    word: int(hint)
    for hint, words in (
        (Hint.CONTENT, CONTENT_WORDS),
        (Hint.CLUTTER, BOILERPLATE_WORDS),
        (Hint.COMMENTS, COMMENT_WORDS),
    )
    for word in words
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+\d*|[A-Z]+\d*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


class Node(NamedTuple):
    """An element with its class ``names``, or a ``text`` block with ``linked`` characters of link text."""

    parent: int
    depth: int
    tag: str
    names: str = ""
    hint: int = 0
    text: str = ""
    linked: int = 0


class Page(NamedTuple):
    """A parsed page. Nodes are in document order, so parents precede their children."""

    title: str
    nodes: list[Node]


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup. Character references are decoded and whitespace is collapsed."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERSIZED_CHAR_REF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", _strip_unterminated_markup(html)
        )
    )
    builder.close()
    return Page(" ".join(builder.title.split()), builder.nodes)


def _strip_unterminated_markup(html: str) -> str:
    """Discard everything from an unterminated tag or comment onwards, as browsers do, to avoid quadratic parse time."""
    unterminated_tag = _MARKUP_START_PATTERN.search(html, html.rfind(">") + 1)
    return html[: unterminated_tag.start() if unterminated_tag else None] + "<!-- -->"


class _OpenElement(NamedTuple):
    """An open element, the block node that receives its text, and that node's index in the open-element stack."""

    tag: str
    node: int
    block_at: int
    in_link: bool
    unseen: bool


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.title, self.nodes = "", [Node(-1, 0, "html")]
        self._open = [_OpenElement("", 0, 0, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._pending: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self._end_text()
            return
        class_names, hint, is_hidden = (
            _parse_attributes(dict(attrs)) if attrs else ("", 0, False)
        )
        is_block = tag in _BLOCK_TAG_SET or (
            hint >= Hint.CLUTTER and not any(map(str.strip, self._pending))
        )
        if tag in _BLOCK_TAG_SET:
            while (
                block := self._open[self._open[-1].block_at]
            ).tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(block.block_at)
        _, node, block_idx, in_link, parent_hidden = self._open[-1]
        if is_block:
            self._end_text()
            self.nodes.append(
                Node(
                    node,
                    self.nodes[node].depth + 1,
                    tag if tag in _BLOCK_TAG_SET else "div",
                    class_names,
                    hint,
                )
            )
            node = len(self.nodes) - 1
            block_idx = len(self._open)
        self._places[tag].append(len(self._open))
        self._open.append(
            _OpenElement(
                tag,
                node,
                block_idx,
                in_link or tag == "a",
                parent_hidden or is_hidden or tag in _SKIPPED_TAGS,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        """Close the matching element, ignoring unmatched end tags and inline ones that would close a visible block."""
        if stack_indices := self._places.get(tag):
            if (
                tag in _BLOCK_TAG_SET
                or stack_indices[-1] >= self._open[-1].block_at
                or self._open[stack_indices[-1]].unseen
            ):
                self._close_from(stack_indices[-1])

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pending.append(data)
            self._linked += element.in_link and len(data.strip())
        elif element.tag == "title" and not self.title:
            self.title = data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class may reject it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_text()

    def _close_from(self, stack_idx: int) -> None:
        if stack_idx <= self._open[-1].block_at:
            self._end_text()
        while len(self._open) > stack_idx:
            self._places[self._open.pop().tag].pop()

    def _end_text(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                parent = self._open[-1].node
                self.nodes.append(
                    Node(
                        parent,
                        self.nodes[parent].depth + 1,
                        TEXT_TAG,
                        "",
                        0,
                        text,
                        self._linked,
                    )
                )
            self._pending, self._linked = [], 0


def _parse_attributes(attrs: dict[str, str | None]) -> tuple[str, int, bool]:
    """Return an element's class names, its content hint and whether it is hidden."""
    hint = 0
    for word in _NAME_WORD_PATTERN.findall(
        " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
    ):
        hint |= _HINT_BY_WORD.get(word.lower(), 0)
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    return attrs.get("class") or "", min(hint, int(Hint.COMMENTS)), is_hidden
