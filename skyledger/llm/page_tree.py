"""Parse a web page into a tree of layout elements and a list of text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Block-level HTML elements, grouped by role. All other elements are treated as inline.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote address".split()
)
EMBEDDED_TAGS = frozenset(
    "table caption thead tbody tfoot tr td th figure figcaption".split()
)
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav"
    " search section summary".split()
)
_BLOCK_TAGS = PROSE_TAGS | EMBEDDED_TAGS | CONTAINER_TAGS
_NON_CONTENT_TAGS = (
    "script|style|title|noscript|template|svg|iframe|textarea|select|button|video|audio"
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Name tokens that exclude an inline element from its enclosing text block.
_EXCLUDED_NAMES = frozenset(
    "ad ads advert advertisement hidden promo sponsored".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)"
    rf"|({_NON_CONTENT_TAGS})(?=[\s>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    rf"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_ATTRIBUTE_PREFILTER_PATTERN = re.compile(
    "|".join((*_NAMING_ATTRIBUTES, "hidden", "style")), re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifiers such as ``has-sidebar`` or ``tag-social`` do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|category|tag)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

ROOT_KEY = 0


@dataclass(eq=False)
class Node:
    """An HTML element. ``key`` is a hash of its path, used to merge nodes across a site's pages."""

    tag: str
    names: tuple[str, ...]
    key: int
    parent: "Node | None"
    layout: list[str] = field(default_factory=list)
    children: dict[str, list["Node"]] = field(default_factory=dict)
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class PageTree:
    """A parsed page: ``nodes`` (parents first) and ``blocks`` of (node, clean text) in page order.

    Prose elements without name tokens are merged into their parent. Malformed HTML is accepted:
    missing end tags are inferred and unmatched ones are ignored.
    """

    def __init__(self, html: str | None) -> None:
        self.nodes = [Node("body", (), ROOT_KEY, None)]
        self.blocks: list[tuple[Node, str]] = []
        self._open = [("body", self.nodes[0])]
        self._open_tags = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muted_tag, self._muted_depth = "", 0

        first_text, *parts = _MARKUP_PATTERN.split(
            (html or "").removeprefix("\N{BYTE ORDER MARK}")
        )
        self._add_text(first_text)
        for slash, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(1, 5))
        ):
            if tag:
                self._add_tag(tag.lower(), bool(slash), attributes)
            if text and not self._muted_depth:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def _add_tag(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if not is_end:
                self._start(tag, _extract_name_tokens(attributes) if attributes else ())
            elif self._open_tags[tag]:
                while self._close() != tag:
                    pass
        elif self._muted_depth:
            self._muted_depth += (tag == self._muted_tag) * (-1 if is_end else 1)
        elif (
            attributes
            and tag not in _VOID_TAGS
            and _EXCLUDED_NAMES.intersection(_extract_name_tokens(attributes))
        ):
            self._muted_tag, self._muted_depth = tag, 1
        elif tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()

    def _start(self, tag: str, names: tuple[str, ...]) -> None:
        while self._open[-1][0] == "p" or self._open[-1][0] in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        node = self._open[-1][1]
        label = ".".join((tag, *names))
        if node.layout[-1:] != [label]:
            node.layout.append(label)
        if names or tag not in PROSE_TAGS:
            siblings = node.children.setdefault(label, [])
            if not siblings or tag not in PROSE_TAGS:
                siblings.append(
                    Node(
                        tag,
                        names,
                        stable_hash(f"{label}#{len(siblings)}", node.key),
                        node,
                    )
                )
                self.nodes.append(siblings[-1])
            node = siblings[-1]
        node.has_headline |= tag == "h1"
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link &= tag not in CONTAINER_TAGS
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            node = self._open[-1][1]
            node.chars += len(text)
            node.link_chars += min(self._link_chars, len(text))
            self.blocks.append((node, text))
        self._pieces, self._link_chars, self._muted_depth = [], 0, 0


def _extract_name_tokens(attributes: str) -> tuple[str, ...]:
    """Tokenize an element's naming attributes, dropping digits because they vary between pages."""
    if not _ATTRIBUTE_PREFILTER_PATTERN.search(attributes):
        return ()
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    name_text = _MODIFIER_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in _NAMING_ATTRIBUTES)
    )
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    return tuple(
        token.lower()
        for token in _NAME_TOKEN_PATTERN.findall(
            name_text + " hidden" * bool(is_hidden)
        )
    )
