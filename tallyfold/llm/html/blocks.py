"""Parse an HTML page into leaf blocks: text segments delimited by block-level tags and line breaks."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Block-level elements, void elements, and elements whose content is not readable page text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)

# Used to truncate numeric character references: eight digits already exceed the Unicode range, and Python
# refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")

# Open block elements that a start tag implicitly closes, since their end tags are optional.
_PARAGRAPH = frozenset({"p"})
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}


@dataclass(slots=True)
class Element:
    """An HTML element. ``parent`` and ``box`` (nearest block-level ancestor or self) index into the element list."""

    tag: str
    attributes: list[tuple[str, str | None]]
    parent: int
    box: int


@dataclass(slots=True)
class Block:
    """A block of plain text, with the index of an enclosing ``element`` and its link density (``link_share``)."""

    text: str
    element: int
    link_share: float


class _BlockParser(HTMLParser):
    """HTML parser that tracks tag nesting in linear time, even if no tag is ever closed."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("root", [], 0, 0)]
        self.blocks: list[Block] = []
        self._current = 0
        self._open = defaultdict(list)
        self._unseen = 0
        self._pieces: list[str] = []
        self._holders: set[int] = set()
        self._link_chars = 0

    def end_block(self) -> None:
        if self._holders:
            text = " ".join("".join(self._pieces).split())
            first_index = min(self._holders)
            element_index = (
                first_index
                if len(self._holders) == 1
                else self.elements[first_index].box
            )
            self.blocks.append(
                Block(text, element_index, min(1.0, self._link_chars / len(text)))
            )
        self._pieces, self._holders, self._link_chars = [], set(), 0

    def _close(self, index: int) -> None:
        """Close an open element and all of its open descendants."""
        while self._current >= index:
            element = self.elements[self._current]
            if element.box == self._current:
                self.end_block()
            self._open[element.tag].pop()
            self._unseen -= element.tag in _NON_CONTENT_TAGS
            self._current = element.parent

    def handle_starttag(self, tag, attrs):
        is_block = tag in _BLOCK_TAGS and not self._unseen
        if is_block:
            self.end_block()
            tags_to_close = (
                () if tag == "br" else _IMPLIED_END_TAGS.get(tag, _PARAGRAPH)
            )
            while (
                self.elements[container_index := self.elements[self._current].box].tag
                in tags_to_close
            ):
                self._close(container_index)
        if tag not in _VOID_TAGS:
            parent, self._current = self._current, len(self.elements)
            self.elements.append(
                Element(
                    tag,
                    attrs,
                    parent,
                    self._current if is_block else self.elements[parent].box,
                )
            )
            self._open[tag].append(self._current)
            self._unseen += tag in _NON_CONTENT_TAGS

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS and not self._unseen:
            self.end_block()
        if open_indexes := self._open[tag]:
            is_inside_block = open_indexes[-1] > self.elements[self._current].box
            if (
                is_inside_block
                or tag in _BLOCK_TAGS
                or tag in _NON_CONTENT_TAGS
                or tag in ("a", "head")
            ):
                self._close(open_indexes[-1])

    def handle_data(self, data):
        if not self._unseen:
            self._pieces.append(data)
            if visible_text := data.strip():
                self._holders.add(self._current)
                self._link_chars += len(visible_text) if self._open["a"] else 0

    def parse_marked_section(self, i, report=1):
        """Treat ``<![...>`` as a comment, as browsers do; the base class would raise an error."""
        return self.parse_bogus_comment(i, report)


def parse_blocks(html: str | None) -> tuple[list[Element], list[Block]]:
    """Return a page's elements and blocks in order, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html or ""))
    # close() flushes the remaining input as text, so skip it if the page is truncated inside a tag or comment.
    if not _MARKUP_START.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser.elements, parser.blocks
