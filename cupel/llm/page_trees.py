"""Parse web pages into block trees with text runs as leaves. Malformed HTML is handled much as in browsers."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Block-level tags by role. All other tags are treated as inline.
ROLES = {
    "text": "",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2",
    "subheading": "h3 h4 h5 h6",
    "item": "li dt dd",
    "quote": "blockquote pre",
    "page": "",
    "article": "article",
    "main": "main",
    "division": "div section center hgroup details summary address",
    "list": "ul ol dl",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "figure": "figure figcaption",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form fieldset legend",
}
ROLE_IDS = {name: role_id for role_id, name in enumerate(ROLES)}

# ARIA role values that override the role implied by an element's tag.
_ARIA_ROLES = {
    "alert": "aside",
    "article": "article",
    "banner": "header",
    "complementary": "aside",
    "contentinfo": "footer",
    "dialog": "aside",
    "main": "main",
    "navigation": "menu",
    "search": "form",
}

# Keywords in class names and IDs that hint at an element's content.
CUE_KEYWORDS = {
    "content": "article body content entry main post prose story text",
    "comments": "comment comments cmt discussion disqus feedback replies reply respond responses reviews",
    "advert": "ad ads advert advertisement adverts banner promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies copyright gdpr legal modal newsletter notice popup signup subscribe",
    "links": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination recommended related share social tags",
    "margin": "aside bottom foot footer masthead rail side sidebar topbar widget",
    "head": "head header top",
}

_ROLE_BY_TAG = {
    tag: ROLE_IDS[name] for name, tags in ROLES.items() for tag in tags.split()
}
_CUE_BIT_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(CUE_KEYWORDS.values())
    for word in words.split()
}
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FORM_CONTROL_TAGS = frozenset("button input select".split())

# Start tags that implicitly close each open element. Any block-level tag closes a paragraph.
_IMPLICITLY_CLOSED_BY = {"li": {"li"}, "tr": {"tr", "tbody", "tfoot"}}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(["dt", "dd"], {"dt", "dd"}) | dict.fromkeys(
    ["td", "th"], {"td", "th", "tr", "tbody"}
)
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(_HEADING_TAGS, {"p", *_HEADING_TAGS}) | {
    "p": set(_ROLE_BY_TAG)
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?][^>]*+>?
           | (script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+([0-9]{1,8}+)[0-9]*+|&#0++")


class Forest(NamedTuple):
    """The nodes of multiple pages in document order. A root is its own parent, and only leaves have ``texts``."""

    pages: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    roles: np.ndarray
    cues: np.ndarray
    characters: np.ndarray
    linked_characters: np.ndarray
    controls: np.ndarray
    texts: list[str]

    def levels(self) -> list[np.ndarray]:
        """Return node indices grouped by depth, starting at depth 1."""
        return np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]


def parse_pages(pages: Iterable[str]) -> Forest:
    """Parse HTML pages into a forest. Requires at least one page."""
    builder = _ForestBuilder()
    for page_index, page in enumerate(pages):
        builder.read(page_index, page)
    return Forest(*np.array(builder.nodes, np.int64).T, builder.texts)


class _OpenElement(NamedTuple):
    """An unclosed element: its tag, the nearest block's node and tag, and whether its text is linked or ignored."""

    tag: str
    node: int
    block_tag: str
    is_link: bool
    is_unread: bool


class _ForestBuilder:
    """Accumulates nodes as lists of values in ``Forest`` field order."""

    def __init__(self):
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []

    def read(self, page_index: int, page: str) -> None:
        self._open, self._open_tags = [
            _OpenElement("", len(self.nodes), "", False, False)
        ], Counter()
        self._pieces, self._linked = [], 0
        self.nodes.append(
            [page_index, len(self.nodes), 0, ROLE_IDS["page"], 0, 0, 0, 0]
        )
        self.texts.append("")

        parts = _MARKUP_PATTERN.split(
            page.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5], strict=True
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_run()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self._open[-1].node][-1] += 1
        if tag in ("br", "hr") and not self._open[-1].is_unread:
            self._end_run()
        is_block = tag in _ROLE_BY_TAG
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
            self._end(self._open[-1].block_tag)

        _, node, block_tag, is_link, skip_text = self._open[-1]
        role, cues, is_hidden = (
            _parse_attributes(attributes) if attributes else (None, 0, False)
        )
        skip_text = (
            skip_text
            or is_hidden
            or tag in _IGNORED_TAGS
            or (not is_block and cues == _CUE_BIT_BY_WORD["advert"])
        )
        if is_block:
            if not skip_text:
                self._end_run()
                node = self._add_node(role or _ROLE_BY_TAG[tag], cues)
            block_tag = tag
        is_link = is_link or (tag == "a" and "href" in attributes.lower())
        self._open.append(_OpenElement(tag, node, block_tag, is_link, skip_text))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost ``tag`` and any elements open inside it. An inline tag cannot close a block."""
        can_close_blocks = tag in _ROLE_BY_TAG or tag in _IGNORED_TAGS
        while self._open_tags[tag]:
            innermost = self._open[-1]
            if innermost.tag in _ROLE_BY_TAG and not innermost.is_unread:
                if not can_close_blocks:
                    return
                self._end_run()
            self._open_tags[self._open.pop().tag] -= 1
            if innermost.tag == tag:
                return

    def _add_text(self, text: str) -> None:
        if not self._open[-1].is_unread:
            if "&" in text:
                text = html.unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
            self._pieces.append(text)
            self._linked += len(text) * self._open[-1].is_link

    def _end_run(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._add_node(ROLE_IDS["text"], 0, text)
            self._pieces, self._linked = [], 0

    def _add_node(self, role: int, cues: int, text: str = "") -> int:
        parent = self._open[-1].node
        page_index, _, depth = self.nodes[parent][:3]
        self.nodes.append(
            [
                page_index,
                parent,
                depth + 1,
                role,
                cues,
                len(text),
                min(self._linked, len(text)),
                0,
            ]
        )
        self.texts.append(text)
        return len(self.nodes) - 1


def _parse_attributes(attributes: str) -> tuple[int | None, int, bool]:
    """Parse an element's attributes into a role override, a cue bitmask and a hidden flag."""
    role, cues, is_hidden = None, 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        match name.lower():
            case "class" | "id" | "itemprop":
                for word in _NAME_PART_PATTERN.findall(value):
                    cues |= _CUE_BIT_BY_WORD.get(word.lower(), 0)
            case "role":
                role = ROLE_IDS.get(_ARIA_ROLES.get(value.strip("\"'").lower()))
            case "hidden":
                is_hidden = True
            case "style" if _HIDDEN_STYLE_PATTERN.search(value):
                is_hidden = True
    return role, cues, is_hidden
