"""Parse an HTML page into leaf blocks: runs of visible text uninterrupted by block elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Inline elements, void elements, and elements whose content is not rendered.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr
    picture q ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio canvas datalist iframe noembed noframes noscript object select svg template
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "body": ("head",),
}

# Matches a comment, tag or declaration, even if truncated. Nothing is rescanned, so matching takes
# linear time on any input. The standard library's parser raises on some malformed declarations.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!(?=--).*?(?:-->|\Z)
    |(?P<closes>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Python's int() rejects strings with thousands of digits, and no code point needs more than seven.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block element. ``names`` holds its class, id and role."""

    tag: str
    names: str
    parent: "Element | None"


@dataclass
class Block:
    """A run of text with character references decoded and whitespace collapsed."""

    text: str
    link_chars: int
    element: Element


@dataclass
class Page:
    """A page's title, and its elements and blocks in document order (parents before children)."""

    title: str = ""
    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones."""
    parser, pos = _BlockParser(), 0
    html = _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    while match := _MARKUP_PATTERN.search(html, pos):
        if match.start() > pos:
            parser.add_text(html[pos : match.start()])
        pos = match.end()
        closing_slash, tag, raw_attrs = match.groups("")
        if closing_slash:
            parser.end_tag(tag.lower())
        elif (tag := tag.lower()) in _RAW_TEXT_END_PATTERNS and not raw_attrs.endswith(
            "/"
        ):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            if tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    unescape(html[pos : end_match.start()]).split()
                )
            pos = end_match.end()
        elif tag:
            parser.start_tag(tag, raw_attrs)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.page


class _BlockParser:
    def __init__(self):
        self.page = Page(elements=[Element("", "", None)])
        self._open = list(self.page.elements)
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0
        # Stack depths at which the current link and hidden subtree began, or 0 outside of one.
        self._link_depth = self._unshown_depth = 0

    def start_tag(self, tag: str, raw_attrs: str) -> None:
        if raw_attrs.endswith("/") and (
            tag in _HIDDEN_TAGS or tag in _RAW_TEXT_END_PATTERNS
        ):
            return
        is_block = tag not in _INLINE_TAGS and tag not in _HIDDEN_TAGS
        if is_block and not self._unshown_depth:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and (
            self._open[-1].tag == "p"
            or self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_element()
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        if not self._unshown_depth and (
            tag in _HIDDEN_TAGS or attrs and _is_hidden(tag, attrs)
        ):
            self._unshown_depth = len(self._open)
        if tag not in _INLINE_TAGS or self._unshown_depth:
            names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
            self._open.append(Element(tag, names, self._open[-1]))
            self._open_tags[tag] += 1
            self.page.elements.append(self._open[-1])
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attrs else 0

    def end_tag(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._close_element() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0

    def add_text(self, raw_text: str) -> None:
        if not self._unshown_depth:
            self._pieces.append(unescape(raw_text))
            self._link_chars += len(self._pieces[-1].strip()) if self._link_depth else 0

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                self.page.blocks.append(Block(text, link_chars, self._open[-1]))
            self._pieces, self._link_chars = [], 0

    def _close_element(self) -> str:
        if not self._unshown_depth:
            self.end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) <= self._unshown_depth:
            self._unshown_depth = 0
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    """Return whether an element is hidden by its attributes.

    ``html`` and ``body`` are exempt, since pages hide them only until their scripts have run.
    """
    style = attrs.get("style", "").replace(" ", "").lower()
    return tag not in ("html", "body") and (
        "hidden" in attrs or "display:none" in style
    )
