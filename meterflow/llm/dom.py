"""Parse the block structure of an HTML page, tolerating malformed markup.

An element's key is a hash of the labels on its path from the root. Elements with the same key,
within a page or across the pages of a site, map to the same node of the site's style tree.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

BOX, PROSE, TITLE, ARTICLE, MAIN, HEADER, FURNITURE = range(7)

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the page text.
SKIPPED_TAGS = set("iframe noscript script style svg template textarea title".split())
PROSE_TAGS = set(
    """address blockquote caption dd dl dt figcaption figure h2 h3 h4 h5 h6 hgroup li ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form menu nav".split())
CONTROL_TAGS = {"button", "select"}
ROLE_BY_TAG = {
    **dict.fromkeys(PROSE_TAGS, PROSE),
    **dict.fromkeys(BOILERPLATE_TAGS, FURNITURE),
    **dict.fromkeys("center details div fieldset section td".split(), BOX),
    **{"h1": TITLE, "article": ARTICLE, "main": MAIN, "header": HEADER},
}
# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies share sharing
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")


@dataclass
class Node:
    """The elements of a page that share a key. Parent nodes precede their children."""

    key: int
    parent: int
    label: int
    role: int
    elements: int = 0
    style: int = 0
    linked_chars: int = 0


@dataclass
class Page:
    """A page's nodes and its text blocks, as ``(node index, text)`` pairs in document order."""

    nodes: list[Node]
    blocks: list[tuple[int, str]] = field(default_factory=list)

    @property
    def layout(self) -> int:
        """A layout hash, equal for pages that have the same nodes in the same order."""
        return hash_text(" ".join(str(node.key) for node in self.nodes))


class _OpenElement(NamedTuple):
    tag: str
    node: int
    block_depth: int
    in_link: bool
    unnamed: Counter | None


def hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def parse_page(html: str, site: str) -> Page:
    builder = _PageBuilder(site)
    for text, closing, tag, attributes in _tokens(html):
        if text:
            builder.add_text(text)
        if tag in ("br", "hr"):
            builder.add_text(" ")
        elif closing:
            builder.close(tag)
        elif tag and tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            builder.open(tag, attributes)
    builder.end_block()
    return builder.page


def _tokens(html: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each tag with its preceding text, then the trailing text with an empty tag.

    The content of ``SKIPPED_TAGS`` elements is omitted.
    """
    position = 0
    while match := MARKUP_PATTERN.search(html, position):
        closing, tag, attributes = match.groups("")
        text = html[position : match.start()]
        tag = tag.lower()
        position = match.end()
        if tag in SKIPPED_TAGS:
            if not closing and not attributes.endswith("/"):
                end_tag = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(
                    html, position
                )
                position = end_tag.end() if end_tag else len(html)
            closing = tag = ""
        yield text, closing, tag, attributes
    yield html[position:], "", "", ""


def _classify_element(tag: str, attributes: str) -> tuple[str, int | None]:
    """Return an element's name, stripped of digits, and its role (None for plain inline markup)."""
    role = (
        FURNITURE
        if tag in CONTROL_TAGS
        else ROLE_BY_TAG.get(tag, BOX if "-" in tag else None)
    )
    if not attributes:
        return "", role
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [attrs.get("class", ""), attrs.get("role", "")]
    # Ignore heading ids: they are generated from the heading text and say nothing about layout.
    names.append("" if tag in HEADINGS else attrs.get("id", ""))
    words = [word.lower() for word in NAME_TOKEN_PATTERN.findall(" ".join(names))]
    is_hidden = "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    if is_hidden or (role != MAIN and not BOILERPLATE_WORDS.isdisjoint(words)):
        role = FURNITURE
    elif attrs.get("role") == "main":
        role = MAIN
    return " ".join(words), role


class _PageBuilder:
    """Builds a page from its tokens, implicitly closing unclosed elements."""

    def __init__(self, site: str):
        self.page = Page([Node(hash_text(site), -1, 0, BOX, elements=1)])
        self._stack = [_OpenElement("", 0, 0, False, Counter())]
        self._depths: dict[str, list[int]] = {}
        self._indices: dict[int, int] = {}
        self._parts: list[str] = []

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts.append(text)
        if self._stack[-1].in_link:
            self.page.nodes[self._stack[-1].node].linked_chars += len(text.strip())

    def end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.page.blocks.append((self._stack[-1].node, text))
        self._parts.clear()

    def open(self, tag: str, attributes: str) -> None:
        name, role = _classify_element(tag, attributes)
        if role is None:
            parent = self._stack[-1]
            in_link = parent.in_link or (tag == "a" and "href" in attributes.lower())
            self._push(
                _OpenElement(tag, parent.node, parent.block_depth, in_link, None)
            )
            return
        self.end_block()
        while tag in ROLE_BY_TAG:
            block = self._stack[self._stack[-1].block_depth]
            if block.tag != "p" and block.tag not in HEADINGS | IMPLIED_END_TAGS.get(
                tag, set()
            ):
                break
            self._pop_to(block.block_depth)
        parent, ordinal = self._stack[-1], 0
        if role == BOX and not name:
            # Unnamed containers can only be distinguished by their position among siblings.
            sibling_counts = self._stack[parent.block_depth].unnamed
            sibling_counts[tag] += 1
            ordinal = sibling_counts[tag]
        node_index = self._node(
            parent.node, hash_text(f"{tag} {name} {role}"), ordinal, role
        )
        self._push(
            _OpenElement(tag, node_index, len(self._stack), parent.in_link, Counter())
        )

    def close(self, tag: str) -> None:
        if not self._depths.get(tag):
            return
        depth = self._depths[tag][-1]
        block_depth = self._stack[-1].block_depth
        if depth > block_depth:
            self._pop_to(depth)
        elif self._stack[depth].block_depth == depth or tag == "a":
            self.end_block()
            self._pop_to(depth)

    def _node(self, parent_index: int, label: int, ordinal: int, role: int) -> int:
        nodes = self.page.nodes
        key = hash_text(f"{label} {ordinal}", nodes[parent_index].key)
        index = self._indices.setdefault(key, len(nodes))
        if index == len(nodes):
            nodes.append(Node(key, parent_index, label, role))
            nodes[parent_index].style = hash_text(str(key), nodes[parent_index].style)
        nodes[index].elements += 1
        return index

    def _push(self, element: _OpenElement) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._stack))
        self._stack.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
