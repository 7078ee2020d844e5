"""Lenient HTML parser that converts a page into a tree of block-level elements and their text blocks."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML tags grouped by their role in layout.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre table tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body caption center details dialog div fieldset footer form header hgroup html
    main menu nav section summary tbody td tfoot th thead""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas head iframe noscript object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, ARIA roles and class/id words that mark boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

# Class/id words that only describe position or shape. A boilerplate word paired with any other is only a weak signal.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box btn button buttons container content form global icon icons
    inner item items left link links list main media mobile page panel post posts primary reader right secondary
    section signup site slot stories text thread top unit user wrap wrapper""".split()
)


class TagInfo(NamedTuple):
    """Classification of a start tag: its label in the site tree, and whether it marks boilerplate or main content."""

    label: str
    hidden: bool = False
    furniture: bool = False
    named_furniture: bool = False
    hints_at_furniture: bool = False
    heads_something: bool = False
    article: bool = False


class Element:
    """A DOM element.

    `node` is its id in the site tree shared by all pages of a host. `linked` is the length of its own link text.
    """

    __slots__ = (
        "tag",
        "kind",
        "parent",
        "node",
        "depth",
        "linked",
        "children",
        "siblings",
    )

    def __init__(
        self, tag: str, kind: TagInfo, parent: Element | None, node: int
    ) -> None:
        self.tag = tag
        self.kind = kind
        self.parent = parent
        self.node = node
        self.depth = parent.depth + 1 if parent else 0
        self.linked = 0
        self.children: list[int] = []
        self.siblings: dict[str, int] = {}


class Page(NamedTuple):
    """A parsed page: its elements (parents before children) and its text blocks in document order."""

    elements: list[Element]
    blocks: list[tuple[Element, str]]


def fingerprint(text: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(),
        "big",
        signed=True,
    )


def _classify_tag(tag: str, raw_attrs: str) -> TagInfo:
    attrs = {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    class_and_id = (
        ""
        if tag in ("html", "body")
        else f"{attrs.get('class', '')} {attrs.get('id', '')}"
    )
    word_sets = [
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        for name in class_and_id.split()
    ]
    words = set().union(*word_sets)
    role = attrs.get("role", "").lower()
    has_boilerplate_name = any(
        word_set & _BOILERPLATE_WORDS
        and not word_set - _BOILERPLATE_WORDS - _LAYOUT_WORDS
        for word_set in word_sets
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get(
        "style", ""
    ).lower().replace(" ", "")
    return TagInfo(
        label=".".join([tag, *sorted(words)]),
        hidden=tag in _IGNORED_TAGS or is_hidden,
        furniture=tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES,
        named_furniture=tag == "form"
        or (has_boilerplate_name and tag not in HEADING_TAGS),
        hints_at_furniture=bool(words & _BOILERPLATE_WORDS) and tag not in HEADING_TAGS,
        heads_something=tag == "header" or "header" in words,
        article=tag in ("article", "main") or role == "main",
    )


class PageParser:
    """HTML parser that caches tag classifications and node ids across pages."""

    def __init__(self) -> None:
        self._kinds: dict[tuple[str, str], TagInfo] = {}
        self._nodes: dict[tuple[int, str, int], int] = {}

    def read(self, host: str, markup: str) -> Page:
        """Parse a page, inferring missing end tags and ignoring unmatched ones. `<br>` and `<hr>` end a text block."""
        if len(self._kinds) + len(self._nodes) > 100_000:
            self._kinds, self._nodes = {}, {}
        root = Element("", TagInfo(""), None, fingerprint(host))
        page, text_buffer = Page([root], []), []
        stack, open_counts = [("", root)], Counter()

        def flush_block() -> None:
            if text := " ".join("".join(text_buffer).split()):
                page.blocks.append((stack[-1][1], text))
            text_buffer.clear()

        def close_tag(tag: str) -> None:
            while True:
                closed_tag, _ = stack.pop()
                open_counts[closed_tag] -= 1
                if closed_tag == tag:
                    return

        parts = _MARKUP_PATTERN.split(markup.removeprefix("\ufeff"))
        for i in range(0, len(parts), 5):
            text, tag = parts[i], i + 3 < len(parts) and parts[i + 3]
            if text and not stack[-1][1].kind.hidden:
                text_buffer.append(html.unescape(text) if "&" in text else text)
                if open_counts["a"]:
                    stack[-1][1].linked += len(text_buffer[-1].strip())
            if not tag:
                continue
            tag = tag.lower()
            if text_buffer and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
                flush_block()
            if parts[i + 2]:
                if open_counts[tag]:
                    close_tag(tag)
            elif tag not in _VOID_TAGS:
                if tag in _BLOCK_TAGS:
                    for implied_tag in ("head", "p"):
                        if open_counts[implied_tag]:
                            close_tag(implied_tag)
                    while stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                        close_tag(stack[-1][0])
                if tag in _BLOCK_TAGS or not parts[i + 4].endswith("/"):
                    # In code blocks, class names such as `comment` are syntax highlighting, not boilerplate markers.
                    is_code = tag == "span" and (
                        open_counts["pre"] or open_counts["code"]
                    )
                    stack.append(
                        (
                            tag,
                            self._enter(
                                page, stack[-1][1], tag, "" if is_code else parts[i + 4]
                            ),
                        )
                    )
                    open_counts[tag] += 1
        flush_block()
        return page

    def _enter(self, page: Page, parent: Element, tag: str, raw_attrs: str) -> Element:
        """Handle a start tag and return the element that owns the text after it (the parent, for inline tags)."""
        if parent.kind.hidden or (tag == "a" and "class" not in raw_attrs):
            return parent
        tag_info = self._kinds.get((tag, raw_attrs)) or self._kinds.setdefault(
            (tag, raw_attrs), _classify_tag(tag, raw_attrs)
        )
        if tag_info.hidden or (tag not in _BLOCK_TAGS and tag_info.named_furniture):
            return Element(tag, tag_info._replace(hidden=True), None, 0)
        if tag not in _BLOCK_TAGS:
            return parent
        # Repeated paragraphs and list items share one node id; containers are keyed by sibling position.
        position = parent.siblings[tag_info.label] = (
            0 if tag in PROSE_TAGS else parent.siblings.get(tag_info.label, 0) + 1
        )
        key = parent.node, tag_info.label, position
        node_id = self._nodes.get(key) or self._nodes.setdefault(
            key, fingerprint(repr(key))
        )
        if node_id not in parent.children[-1:]:
            parent.children.append(node_id)
        page.elements.append(Element(tag, tag_info, parent, node_id))
        return page.elements[-1]
