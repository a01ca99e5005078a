"""Parse HTML into leaf blocks: the runs of visible text between block-level tags."""

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

# Standard HTML tag names, grouped by their effect on visible text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Open elements that each start tag implicitly closes. Every block-level tag also closes a `<p>`.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Used to truncate numeric character references, since `int()` rejects thousands of digits.
# Eight significant digits are already outside the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """A DOM node. `parent` and `block` (the nearest block-level node) index `Page.elements`."""

    tag: str
    names: str
    parent: int
    block: int
    hidden: bool


@dataclass(slots=True)
class Block:
    """Text with character references decoded and whitespace collapsed, plus its element's index."""

    text: str
    link_share: float
    element: int


class Page:
    """An HTML page, parsed in a single pass that tolerates malformed markup. Element 0 is the root."""

    def __init__(self, html: str):
        self.elements = [Element("html", "", 0, 0, False)]
        self.blocks: list[Block] = []
        self._current = 0
        self._open = defaultdict(list)
        self._link = None
        self._pieces = []
        self._linked = 0
        self._holder = None

        position = 0
        while match := MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            (closing, tag, attributes), position = match.groups(""), match.end()
            tag = tag.lower()
            if closing:
                self._end_tag(tag)
            elif tag in RAW_TEXT_END_PATTERNS:
                if not attributes.endswith("/"):
                    position = RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag:
                self._start_tag(tag, attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        element = self.elements[self._current]
        if element.hidden:
            return
        if "&" in text:
            text = unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pieces.append(text)
        if text := text.strip():
            self._holder = self._current if self._holder is None else element.block
            self._linked += len(text) if self._link is not None else 0

    def _end_block(self) -> None:
        if self._holder is not None:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, min(1, self._linked / len(text)), self._holder)
            )
        self._pieces, self._linked, self._holder = [], 0, None

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            tags_to_close = ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (
                self.elements[block_index := self.elements[self._current].block].tag
                in tags_to_close
            ):
                self._close(block_index)
            if not self.elements[self._current].hidden:
                self._end_block()
        elif tag == "br":
            self._add_text(" ")
        if tag in VOID_TAGS or tag in SKIPPED_TAGS and attributes.endswith("/"):
            return

        parent = self.elements[self._current]
        index = len(self.elements)
        block_index = index if tag in BLOCK_TAGS else parent.block
        names = ""
        hidden = parent.hidden or tag in SKIPPED_TAGS
        if attributes:
            attrs = {
                name.lower(): value
                for name, value in ATTRIBUTE_PATTERN.findall(attributes)
            }
            names = " ".join(
                filter(None, map(attrs.get, ("class", "id", "role", "itemprop")))
            )
            hidden |= "hidden" in attrs or bool(
                HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
            )
            if tag == "a" and "href" in attrs:
                self._link = index
        self.elements.append(Element(tag, names, self._current, block_index, hidden))
        self._open[tag].append(index)
        self._current = index

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link = None
        if not self._open[tag]:
            if tag == "p":
                self._end_block()
            return
        index = self._open[tag][-1]
        # A misnested inline end tag must not close block-level elements still open inside it.
        if (
            tag in BLOCK_TAGS
            or tag in SKIPPED_TAGS
            or index > self.elements[self._current].block
        ):
            self._close(index)

    def _close(self, index: int) -> None:
        if self.elements[index].block == index and not self.elements[index].hidden:
            self._end_block()
        while self._current >= index:
            element = self.elements[self._current]
            if self._open[element.tag].pop() == self._link:
                self._link = None
            self._current = element.parent
