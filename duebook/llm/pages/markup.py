"""A linear-time HTML tokenizer.

Crawled pages are often truncated. Some versions of ``html.parser`` then emit the unterminated markup as text and
rescan the rest of the page for each ``<`` in it. Here, unterminated markup extends to the end of the page, as in a browser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

TEXT, START, END = range(3)

# Matches a tag, comment or declaration. Each alternative always succeeds once its opener matches, so nothing is rescanned.
_MARKUP_PATTERN = re.compile(
    r"""
      < (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? | [^\s>]*+ ) )*+) >?
    | <!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < [!?/] [^>]*+ >?
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)

# End tag patterns for raw text elements, whose content is neither parsed as markup nor emitted as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}

# Numeric character references far outside the Unicode range, which can exceed Python's int conversion limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


def tokenize_html(html: str) -> Iterator[tuple[int, str, str]]:
    """Yield ``TEXT`` tokens with character references decoded, and ``START``/``END`` tag names with raw attributes."""
    position = 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            yield TEXT, _decode_char_refs(html[position : match.start()]), ""
        slash, name, raw_attrs = match.groups()
        position = match.end()
        if not name:
            continue
        tag = name.lower()
        if not slash:
            yield START, tag, raw_attrs
        if slash or _is_self_closing(raw_attrs):
            yield END, tag, ""
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
    if position < len(html):
        yield TEXT, _decode_char_refs(html[position:]), ""


def parse_attributes(raw_attrs: str) -> dict[str, str]:
    """Map lowercased attribute names to their values. Attributes without a value map to an empty string."""
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }


def _is_self_closing(raw_attrs: str) -> bool:
    """Return whether a tag ends in a slash, ignoring one that belongs to an attribute value as in ``<a href=/>``."""
    return raw_attrs.endswith("/") and all(
        match.end() < len(raw_attrs) for match in _ATTRIBUTE_PATTERN.finditer(raw_attrs)
    )


def _decode_char_refs(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text)) if "&" in text else text
