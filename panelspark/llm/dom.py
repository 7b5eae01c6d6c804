"""Parse HTML into a tree of block elements whose leaves hold the visible text blocks.

Sibling flow elements with equivalent markup, such as an article's paragraphs, are merged into one
node, so that articles of any length share a small set of layouts.
"""

import re
from collections import Counter
from collections.abc import Sequence
from html.parser import HTMLParser
from typing import NamedTuple

from panelspark.llm.furniture import (
    COMMENT_HEADING,
    COMMENTS,
    DECLARED,
    NAMED,
    UNMARKED,
    is_comment_heading,
    classify_markup,
)

# Leaf node tags: plain text, and text with a high link density.
TEXT, LINK = "#text", "#link"
LINK_DENSITY_THRESHOLD = 0.7

# HTML tags by category. Flow elements hold body text; containers define the layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
FLOW_TAGS = HEADING_TAGS | {
    TEXT,
    LINK,
    *"address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split(),
}
LANDMARK_TAGS = ("article", "main")
CONTAINER_TAGS = frozenset(
    """article aside center details dialog div fieldset footer form header main menu nav section
    table tbody td tfoot th thead tr""".split()
)
INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() raises on numbers with thousands of digits, which are not valid code points anyway.
_OVERLONG_CHAR_REF_RE = re.compile("&#[0-9]{100,};?")


class Part(NamedTuple):
    """A tree node. Nodes are indexed in order of first appearance, with the root at 0."""

    parent: int
    tag: str
    mark: str = UNMARKED
    names: str = ""

    @property
    def label(self) -> tuple[str, str, str]:
        """The node's tag, mark and names, without its parent."""
        return self[1:]


class Page(NamedTuple):
    """A parsed page: its tree, plus each block's leaf index and text in document order."""

    title: str
    parts: list[Part]
    leaves: list[int]
    texts: list[str]


def parse_html(html: str) -> Page:
    """Parse HTML, even if malformed or deeply nested. Inline text marked as boilerplate is dropped."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REF_RE.sub("\N{REPLACEMENT CHARACTER}", html))
    builder.close()
    builder.end_block()
    return Page(builder.title, builder.parts, builder.leaves, builder.texts)


def serialize_layout(parts: Sequence[Part]) -> str:
    """Serialize a tree to text, one line per node."""
    return "\n".join(
        [f"{parent} {tag} {mark} {names}" for parent, tag, mark, names in parts]
    )


def deserialize_layout(layout: str) -> list[Part]:
    """Rebuild a tree from the output of `serialize_layout`."""
    lines = (line.split(" ", 3) for line in layout.split("\n"))
    return [Part(int(parent), *label) for parent, *label in lines]


class _OpenElement(NamedTuple):
    """An open element's tag, node index (None if hidden) and running counts of child containers."""

    tag: str
    part: int | None
    n_containers: dict[Part, int]


class _SuppressedInline(NamedTuple):
    """An open inline element marked as boilerplate, at block nesting depth `level`."""

    tag: str
    mark: str
    level: int
    n_open: int = 1


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title = ""
        self.parts = [Part(0, "body")]
        self.leaves = []
        self.texts = []
        self._numbers: dict[tuple[Part, int], int] = {}
        self._open = [_OpenElement("", 0, {})]
        self._n_open = Counter()
        self._muted = None
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._text_parent = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in FLOW_TAGS or tag in CONTAINER_TAGS
        while is_block and self._is_ended_by(tag):
            self.handle_endtag(self._open[-1].tag)
        is_visible = self._open[-1].part is not None
        attributes = dict(attrs)
        if tag in VOID_TAGS:
            if is_visible and tag in ("br", "hr"):
                self.end_block()
        elif (
            not is_visible
            or tag in INVISIBLE_TAGS
            or (attributes and _is_hidden(tag, attributes))
        ):
            self._push(tag, None)
        elif is_block:
            self.end_block()
            self._push(tag, self._element(tag, attributes))
        else:
            self._start_inline(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or tag in FLOW_TAGS:
            self._in_link = False
        if self._n_open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p" and self._open[-1].part is not None:
            self.end_block()
        elif (suppressed := self._muted) and suppressed.tag == tag:
            self._muted = (
                suppressed._replace(n_open=suppressed.n_open - 1)
                if suppressed.n_open > 1
                else None
            )

    def handle_data(self, data: str) -> None:
        tag, part_index, _ = self._open[-1]
        if part_index is not None and not self._is_muted():
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._in_link else 0
            self._text_parent = part_index
        elif tag == "title":
            self.title = self.title or data

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Treat `<![...` as a comment regardless of the keyword that follows, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text as a block under its parent element."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            tag = (
                LINK if self._link_chars > LINK_DENSITY_THRESHOLD * len(text) else TEXT
            )
            is_heading = self.parts[self._text_parent].tag in HEADING_TAGS
            mark = (
                COMMENT_HEADING if is_heading and is_comment_heading(text) else UNMARKED
            )
            self.leaves.append(self._number(Part(self._text_parent, tag, mark)))
            self.texts.append(text)
        self._pieces, self._link_chars = [], 0

    def _element(self, tag: str, attributes: dict[str, str | None]) -> int:
        # Ignore heading ids: they are anchors derived from arbitrary heading text.
        mark, names = _classify_element(
            tag, attributes, with_id=tag not in HEADING_TAGS
        )
        _, parent, n_containers = self._open[-1]
        part = Part(parent, tag, self._muted.mark if self._is_muted() else mark, names)
        if tag in FLOW_TAGS:
            return self._number(part)
        n_containers[part] = n_containers.get(part, 0) + 1
        return self._number(part, n_containers[part])

    def _start_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        if tag == "a":
            self._in_link = "href" in attributes
        if suppressed := self._muted:
            self._muted = suppressed._replace(
                n_open=suppressed.n_open + (suppressed.tag == tag)
            )
        elif tag not in ("html", "body") and not self._n_open["pre"]:
            mark, _ = _classify_element(tag, attributes, with_id=False)
            if mark in (NAMED, COMMENTS, DECLARED):
                self._muted = _SuppressedInline(tag, mark, len(self._open))

    def _number(self, part: Part, ordinal: int = 0) -> int:
        part_index = self._numbers.setdefault((part, ordinal), len(self.parts))
        if part_index == len(self.parts):
            self.parts.append(part)
        return part_index

    def _is_muted(self) -> bool:
        return self._muted is not None and self._muted.level == len(self._open)

    def _is_ended_by(self, tag: str) -> bool:
        open_tag = self._open[-1].tag
        return (
            open_tag == "p"
            or open_tag in HEADING_TAGS
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        )

    def _push(self, tag: str, part_index: int | None) -> None:
        self._open.append(_OpenElement(tag, part_index, {}))
        self._n_open[tag] += 1

    def _pop(self) -> str:
        if self._is_muted():
            self._muted = None
        tag, part_index, _ = self._open.pop()
        self._n_open[tag] -= 1
        if part_index is not None:
            self.end_block()
        return tag


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    hidden = "hidden" in attributes or _HIDDEN_STYLE_RE.search(
        attributes.get("style") or ""
    )
    return bool(hidden) and tag not in ("html", "body")


def _classify_element(
    tag: str, attributes: dict[str, str | None], with_id: bool
) -> tuple[str, str]:
    classes = attributes.get("class") or ""
    role = attributes.get("role") or ""
    if not with_id:
        return classify_markup(tag, classes, "", role)
    label = attributes.get("aria-label") or attributes.get("itemprop") or ""
    return classify_markup(tag, classes, attributes.get("id") or "", role, label)
