"""Segmentation of an HTML page into leaf blocks: the runs of visible text between block-level tags."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

from duebook.llm.pages.markup import START, TEXT, parse_attributes, tokenize_html

# Keywords in class names, ids and ARIA roles that hint at an element's purpose.
HINT_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination tabs toc toolbar",
    "header": "brand head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "notice": "alert alertdialog banner consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsense advert advertisement advertising promo promoted sponsor sponsored",
    "form": "form login newsletter search signin signup subscribe",
    "comments": "comment comments discussion disqus feedback replies reply respond responses reviews thread",
    "meta": "author byline date meta share sharing social tags",
}

# Tags that the labeller uses as features.
TAGS = """
    a article aside b blockquote dd details dialog div dl dt em figcaption figure footer form h1 h2 h3 h4 h5 h6
    header label li main nav ol p pre section small span strong table td th time ul
""".split()

FEATURE_BITS = {
    name: 1 << index
    for index, name in enumerate([*TAGS, *(f".{hint}" for hint in HINT_KEYWORDS)])
}
"""The bit flag for each tag and hint. Hint keys have a leading dot."""

# Block-level elements end a text run, void elements have no content, and skipped elements contribute no text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = (
    "audio",
    "button",
    "canvas",
    "datalist",
    "object",
    "select",
    "svg",
    "template",
    "video",
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Start tag -> (open elements it implicitly closes, scope boundaries that prevent this if they lie in between).
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_HINT_BIT_BY_WORD = {
    word: FEATURE_BITS[f".{hint}"]
    for hint, words in HINT_KEYWORDS.items()
    for word in words.split()
}
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """A DOM node with its own feature bits (``marks``), those plus its ancestors' (``path``) and its non-link ``chars``."""

    __slots__ = ("chars", "depth", "hidden", "marks", "parent", "path", "tag")

    def __init__(
        self,
        tag: str = "",
        marks: int = 0,
        hidden: bool = False,
        parent: Element | None = None,
    ) -> None:
        self.tag, self.marks, self.chars = tag, marks, 0
        self.parent = parent or self
        self.path = marks | parent.path if parent else 0
        self.hidden = hidden or bool(parent and parent.hidden)
        self.depth = parent.depth + (tag in _BLOCK_TAGS) if parent else 0


class Block(NamedTuple):
    """A run of text in the block-level ``element``.

    ``path`` holds the ancestor feature bits common to all of the text, and ``linked`` is its link density.
    ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    element: Element
    path: int
    linked: float
    shared_depth: int


def split_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed. Accepts malformed HTML."""
    splitter = _BlockSplitter()
    for kind, value, attributes in tokenize_html(html):
        if kind == TEXT:
            splitter.add_text(value)
        elif kind == START:
            splitter.start(value, attributes)
        else:
            splitter.end(value)
    splitter.close()
    return splitter.blocks


class _BlockSplitter:
    """Tracks the stack of open elements and emits blocks. Tags in a hidden element do not split the surrounding text."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._containers = self._open.copy()
        self._places: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._path = -1
        self._linked_chars = 0
        self._shared_depth = 0

    def start(self, tag: str, attributes: str) -> None:
        self._cut_at(tag)
        if tag in _BLOCK_TAGS and tag != "br":
            self._end_nearest(("p",), _SKIPPED_TAGS)
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = _IMPLIED_END_TAGS[tag]
            self._end_nearest(tags_to_close, boundary_tags + _SKIPPED_TAGS)
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        hints, hidden = _parse_hints_and_hidden(attributes)
        parent = self._open[-1]
        self._places.setdefault(tag, []).append(len(self._open))
        self._open.append(
            Element(
                tag,
                FEATURE_BITS.get(tag, 0) | hints,
                hidden or tag in _SKIPPED_TAGS,
                parent,
            )
        )
        if tag in _BLOCK_TAGS and not parent.hidden:
            self._containers.append(self._open[-1])

    def end(self, tag: str) -> None:
        self._cut_at(tag)
        self._end_nearest((tag,), ())

    def add_text(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._pieces.append(data)
            if not data.isspace():
                self._path &= element.path
                self._linked_chars += (
                    len(data) if element.path & FEATURE_BITS["a"] else 0
                )

    def close(self) -> None:
        self._end_block()
        self._end_from(1)

    def _cut_at(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].hidden:
            self._end_block()

    def _end_nearest(
        self, tags: tuple[str, ...], boundary_tags: tuple[str, ...]
    ) -> None:
        if (stack_index := self._innermost(tags)) and stack_index > self._innermost(
            boundary_tags
        ):
            self._end_from(stack_index)

    def _innermost(self, tags: tuple[str, ...]) -> int:
        stack_index = 0
        for tag in tags:
            if tag_indices := self._places.get(tag):
                stack_index = max(stack_index, tag_indices[-1])
        return stack_index

    def _end_from(self, stack_index: int) -> None:
        while len(self._open) > stack_index:
            if self._open[-1] is self._containers[-1]:
                self._end_block()
                self._containers.pop()
            element = self._open.pop()
            self._places[element.tag].pop()
            element.parent.chars += element.chars
        self._shared_depth = min(self._shared_depth, self._open[-1].depth)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element = self._containers[-1]
            link_chars = min(self._linked_chars, len(text))
            element.chars += len(text) - link_chars
            self.blocks.append(
                Block(
                    text,
                    element,
                    self._path,
                    link_chars / len(text),
                    self._shared_depth,
                )
            )
            self._shared_depth = element.depth
        self._pieces, self._path, self._linked_chars = [], -1, 0


def _parse_hints_and_hidden(attributes: str) -> tuple[int, bool]:
    hints, hidden = 0, False
    for name, value in parse_attributes(attributes).items():
        if name in ("class", "id", "role", "itemprop"):
            hints |= _hint_mask(value)
        hidden = (
            hidden
            or name == "hidden"
            or (name == "style" and bool(_HIDDEN_STYLE_PATTERN.search(value)))
        )
    return hints, hidden


@lru_cache(maxsize=4096)
def _hint_mask(names: str) -> int:
    return sum(
        {
            _HINT_BIT_BY_WORD.get(part.lower(), 0)
            for part in _NAME_PART_PATTERN.findall(names)
        }
    )
