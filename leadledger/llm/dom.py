"""Parse HTML, including malformed markup, into a tree of block elements with text leaf nodes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT_NODE = "#text"

# Standard HTML elements, grouped by their effect on text layout. All others are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_SKIPPED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg|select"
_HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
} | dict.fromkeys(_HEADINGS, _HEADINGS)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:({_SKIPPED_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|!--.*?(?:-->|\Z)"
    r"|[!?][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_OVERLONG_NUMBER = re.compile(r"&#0*+[0-9]{8,};?")
_LEADING_ZEROS = re.compile("&#0+(?=[0-9])")


@dataclass
class Nodes:
    """DOM nodes for a batch of pages, stored as parallel lists in document order.

    Each page starts with a root node.

    Attributes:
        texts: The decoded, whitespace-normalized text of each text node. Empty for elements.
        link_sizes: The number of characters in each text node that are inside links.
    """

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_sizes: list[int] = field(default_factory=list)

    def add_page(self, html: str) -> None:
        """Parse and append a page's nodes, ignoring unmatched end tags and inferring missing ones."""
        stack: list[int] = []
        stack.append(self._add(stack, "body"))
        open_tags = Counter()
        fragments = []
        link_size = 0
        in_link = False
        parts = _MARKUP.split(html)
        # Append a sentinel <hr> to flush the final text block.
        tokens = zip(parts[::4], [*parts[2::4], "hr"], [*parts[3::4], ""], strict=True)
        for text, name, attributes in tokens:
            if text:
                fragments.append(_decode(text) if "&" in text else text)
                link_size += in_link * len(fragments[-1])
            name = (name or "").lower()
            tag = name.lstrip("/")
            if tag == "a":
                in_link = name == tag and "href" in attributes.lower()
            elif tag == "br":
                fragments.append(" ")
            elif tag in _BLOCK_TAGS or tag == "hr":
                if block_text := " ".join("".join(fragments).split()):
                    self._add(
                        stack,
                        TEXT_NODE,
                        "",
                        block_text,
                        min(link_size, len(block_text)),
                    )
                fragments, link_size = [], 0
                if name != tag:
                    remaining_open = open_tags[tag] - 1
                    while open_tags[tag] > remaining_open >= 0:
                        open_tags[self.tags[stack.pop()]] -= 1
                elif tag != "hr":
                    tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
                    while (
                        current_tag := self.tags[stack[-1]]
                    ) in tags_to_close or current_tag == "p":
                        open_tags[self.tags[stack.pop()]] -= 1
                    stack.append(self._add(stack, tag, attributes))
                    open_tags[tag] += 1

    def _add(
        self,
        stack: list[int],
        tag: str,
        attributes: str = "",
        text: str = "",
        link_size: int = 0,
    ) -> int:
        self.parents.append(stack[-1] if stack else -1)
        self.depths.append(len(stack))
        self.tags.append(tag)
        self.attributes.append(attributes)
        self.texts.append(text)
        self.link_sizes.append(link_size)
        return len(self.tags) - 1


def _decode(text: str) -> str:
    """Decode HTML character references, including those over Python's integer digit limit."""
    sanitized = _OVERLONG_NUMBER.sub("\N{REPLACEMENT CHARACTER}", text)
    return unescape(_LEADING_ZEROS.sub("&#", sanitized))
