"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Tag names grouped by their behavior in the HTML standard.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
_UNRENDERED_TAGS = (
    "script style title textarea iframe noscript noembed noframes".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements implicitly closed by each start tag. Every block-level tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Matches a comment, declaration or tag, any of which may be truncated at the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.I)
    for name in _UNRENDERED_TAGS
}


class Block(NamedTuple):
    """A line of rendered text and the number of its characters inside links."""

    text: str
    linked: int


@dataclass(slots=True)
class Element:
    """A block-level element spanning the text blocks from `start` to `end` (exclusive).

    `digest` is a hash of the subtree's tag names and text. Attributes are excluded because they
    often vary between pages.
    """

    tag: str
    attributes: str
    start: int
    end: int = 0
    digest: int = 0
    content: list[str] = field(default_factory=list)


class Outline:
    """A parsed page with `blocks` in document order and non-empty `elements` in post-order.

    Missing end tags are inferred and unmatched ones ignored. Comments, scripts, styles and controls
    produce no text. Nesting depth is unlimited.
    """

    def __init__(self, page: str):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

        in_link, widget_tag = False, None
        for text, is_end_tag, tag, attributes in _tokenize_html(page):
            if text and not widget_tag:
                self._pieces.append(html.unescape(text))
                self._linked += in_link and len(self._pieces[-1].strip())
            if widget_tag:
                matches_ancestor = (
                    tag in _BLOCK_TAGS
                    and self._depths[tag]
                    and widget_tag != "template"
                )
                if not (is_end_tag and (tag == widget_tag or matches_ancestor)):
                    continue
                widget_tag = None
            if tag in _BLOCK_TAGS:
                self._end_block()
                if is_end_tag:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
            elif tag in ("br", "hr"):
                self._end_block()
            elif tag == "a":
                in_link = not is_end_tag and "href" in attributes.lower()
            elif (
                tag in _WIDGET_TAGS and not is_end_tag and not attributes.endswith("/")
            ):
                widget_tag = tag
        self._end_block()
        while len(self._open) > 1:
            self._pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, min(self._linked, len(text))))
                self._open[-1].content.append(text)
            self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        self._open.append(Element(tag, attributes, len(self.blocks)))
        self._depths[tag] += 1

    def _close(self, tag: str) -> None:
        target_depth = self._depths[tag] - 1
        while 0 <= target_depth < self._depths[tag]:
            self._pop()

    def _pop(self) -> None:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if element.content:
            element.end = len(self.blocks)
            subtree = "\n".join([element.tag, *element.content]).encode(
                errors="replace"
            )
            element.digest = xxhash.xxh3_64_intdigest(subtree) >> 1
            self.elements.append(element)
            self._open[-1].content.append(f" {element.digest}")


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(preceding_text, is_end_tag, tag, attributes)` for each markup token."""
    position = 0
    while match := _MARKUP.search(page, position):
        closing_slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield page[position : match.start()], bool(closing_slash), tag, attributes
        position = match.end()
        if (
            tag in _RAW_TEXT_END_PATTERNS
            and not closing_slash
            and not attributes.endswith("/")
        ):
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
    yield page[position:], False, "", ""
