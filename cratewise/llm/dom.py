"""Lenient HTML parser that extracts elements and text in linear time and memory, even from malformed pages."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

# Element categories, following the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset(
    "address caption dd dt figcaption legend li option p pre summary".split()
)
CONTAINERS = frozenset(
    """article aside blockquote body center details dialog div dl fieldset figure footer form header hgroup main menu
    nav ol section table tbody td tfoot th thead tr ul""".split()
)
BLOCKS = PARAGRAPHS | CONTAINERS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_DOCUMENT_TAGS = frozenset("html head body".split())

# Open blocks that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "option": ("option",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.I) for tag in _RAW_TEXT_TAGS
}
_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+) >?
           | [!?/] [^>]*+ >? )""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``parent`` and ``children`` are indices into ``Page.elements``, which is in document order."""

    tag: str
    attribute_text: str
    parent: int
    children: list[int] = field(default_factory=list)

    def attributes(self) -> dict[str, str]:
        return {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(self.attribute_text)
        }


class Page:
    """A parsed page. ``elements`` starts with the body, and ``runs`` holds (text, element index, line number) tuples."""

    def __init__(self, markup: str):
        self.elements = [Element("body", "", 0)]
        self.runs: list[tuple[str, int, int]] = []
        self._line = 0
        self._open, self._open_blocks = [0], [0]
        self._open_by_tag: defaultdict[str, list[int]] = defaultdict(list)
        offset = int(markup.startswith("\ufeff"))
        while match := _MARKUP.search(markup, offset):
            self._add_text(markup[offset : match.start()])
            offset, (is_end_tag, tag, attribute_text) = match.end(), match.groups()
            if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
                continue
            self._line += tag in BLOCKS or tag in ("br", "hr")
            if is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_END:
                offset = (
                    offset
                    if attribute_text.endswith("/")
                    else _RAW_TEXT_END[tag].search(markup, offset).end()
                )
            elif tag not in _VOID_TAGS and not (
                tag in ("math", "svg") and attribute_text.endswith("/")
            ):
                self._start(tag, attribute_text)
        self._add_text(markup[offset:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
        if text:
            self.runs.append((text, self._open[-1], self._line))

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag == "a":
            self._end(tag)
        idx = len(self.elements)
        if tag in BLOCKS:
            while self.elements[self._open_blocks[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._open_blocks[-1])
            self._open_blocks.append(idx)
        self.elements.append(Element(tag, attribute_text, self._open[-1]))
        self.elements[self._open[-1]].children.append(idx)
        self._open.append(idx)
        self._open_by_tag[tag].append(idx)

    def _end(self, tag: str) -> None:
        """Handle an end tag, ignoring unmatched tags and inline formatting tags that still contain an open block."""
        if open_indices := self._open_by_tag[tag]:
            if open_indices[-1] > self._open_blocks[-1] or tag not in (
                "b",
                "em",
                "font",
                "i",
                "span",
                "strong",
                "u",
            ):
                self._close(open_indices[-1])

    def _close(self, idx: int) -> None:
        while self._open[-1] >= idx:
            self._open_by_tag[self.elements[self._open.pop()].tag].pop()
        while self._open_blocks[-1] >= idx:
            self._open_blocks.pop()
