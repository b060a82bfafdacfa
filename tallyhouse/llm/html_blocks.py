"""HTML segmentation into leaf blocks: runs of visible text between block boundaries, each with its DOM position.

Malformed markup is handled much as browsers handle it: unmatched end tags are ignored, and unclosed elements are
closed with their parent or at the end of the page.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# HTML tags, grouped by layout or parsing rules.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
UNRENDERED_TAGS = frozenset(
    "audio canvas datalist object select svg template video".split()
)
IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP = re.compile(
    r"<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>?"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?)",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NOT_DISPLAYED = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element.

    ``names`` concatenates its class, id, role and itemprop attributes. ``box`` is the element itself if it is
    block-level, and otherwise its nearest block-level ancestor.
    """

    tag: str
    names: str
    parent: "Element | None"
    number: int
    depth: int = 0
    hidden: bool = False
    linked: bool = False
    box: "Element | None" = None


@dataclass(slots=True)
class Block:
    """A run of visible text.

    ``element`` is the innermost element enclosing all of the text. ``link_share`` is the link density, where a
    separator after a link counts as link text.
    """

    text: str
    element: Element
    link_share: float


class Page:
    """A parsed page with its ``title``, ``elements`` (root first, parents before children) and ``blocks`` in order."""

    def __init__(self, html: str):
        root = Element("#root", "", None, 0)
        root.box = root
        self.title = ""
        self.elements = [root]
        self.blocks = []
        self._current, self._open_tags = root, Counter()
        self._pieces = []
        self._around = None
        self._outermost = root
        self._linked = 0
        html = html.removeprefix("\N{BYTE ORDER MARK}")
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position, (is_end_tag, tag, attributes) = markup.end(), markup.groups()
            if not tag:
                continue
            tag = tag.lower()
            if is_end_tag:
                self._end(tag)
            elif tag not in _RAW_TEXT_END:
                self._start(tag, attributes)
            elif not attributes.endswith("/"):
                raw_end = _RAW_TEXT_END[tag].search(html, position)
                position = raw_end.start() if raw_end else len(html)
                if tag == "title" and not self.title:
                    self.title = " ".join(
                        _decode_char_refs(html[markup.end() : position]).split()
                    )
        self._text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while tag != "br" and self._current.box.tag in IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._end(self._current.box.tag)
        elif tag == "a":
            self._end(tag)
        if (
            tag in VOID_TAGS
            or tag == "head"
            or (attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a")
        ):
            return
        parent = self._current
        element = Element(
            tag,
            "",
            parent,
            len(self.elements),
            parent.depth + 1,
            parent.hidden,
            parent.linked,
        )
        element.box = element if tag in BLOCK_TAGS else parent.box
        element.hidden |= tag in UNRENDERED_TAGS
        if attributes:
            parsed_attrs = {
                name.lower(): a or b or c
                for name, a, b, c in _ATTRIBUTE.findall(attributes)
            }
            element.names = " ".join(
                filter(None, map(parsed_attrs.get, ("class", "id", "role", "itemprop")))
            )
            element.linked |= tag == "a" and "href" in parsed_attrs
            if tag not in ("html", "body"):
                element.hidden |= "hidden" in parsed_attrs or bool(
                    _NOT_DISPLAYED.search(parsed_attrs.get("style", ""))
                )
        self.elements.append(element)
        self._open_tags[tag] += 1
        self._current = element

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            closed_element, self._current = self._current, self._current.parent
            self._open_tags[closed_element.tag] -= 1
            if self._current.depth < self._outermost.depth:
                self._outermost = self._current
            if closed_element.tag == tag:
                break

    def _text(self, raw_text: str) -> None:
        if self._current.hidden:
            return
        text = _decode_char_refs(raw_text) if "&" in raw_text else raw_text
        self._pieces.append(text)
        if visible_length := len(text.strip()):
            self._around = self._outermost = (
                self._outermost if self._around else self._current
            )
            if self._current.linked or (
                self._linked and visible_length == 1 and not text.strip().isalnum()
            ):
                self._linked += len(text)

    def _end_block(self) -> None:
        if self._around:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(
                Block(text, self._around, min(self._linked / len(text), 1))
            )
        self._pieces, self._around, self._linked = [], None, 0


def _decode_char_refs(text: str) -> str:
    """Decode HTML character references, truncating decimal references to eight significant digits.

    Eight digits already exceed the Unicode range, and ``int`` rejects strings with thousands of digits.
    """
    return unescape(
        _LONG_CHAR_REF.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
