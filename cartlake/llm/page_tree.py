"""Parse HTML into block elements and text blocks, tolerating malformed markup like a browser."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh64_intdigest

MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>])[^>]*+
        (?:(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
HIDDEN_KEYWORD_PATTERN = re.compile("hidden|none", re.IGNORECASE)
# Truncate long numeric character references: Python refuses to parse integers with thousands of
# digits, and eight digits already exceed the Unicode range.
LONG_CHAR_REF_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Matching siblings with these tags share one node, since an article can have any number of them.
TEXT_BLOCK_TAGS = HEADING_TAGS | {"p", "li", "dd", "dt", "blockquote", "pre"}
PROSE_TAGS = TEXT_BLOCK_TAGS | {"ul", "ol", "dl", "table", "figure"}
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset(
        "div section article main center address details summary fieldset figcaption caption "
        "tr td th".split()
    )
)
# Inline elements are tracked only to detect hidden text.
INLINE_TAGS = frozenset(
    "a b cite code em font i label small span strong sub sup time u".split()
)
IGNORED_TAGS = frozenset("template svg canvas object audio video button select".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe widget".split()
)
# Classes such as "tag-social" that describe an element's topic or context, not its purpose.
IGNORED_CLASS_PATTERN = re.compile(r"(?<!\S)(?:tag|category|has|with|no)-\S*")
# Tags, roles and itemprop values that mark an article, and class keywords for its own header.
ARTICLE_MARKERS = frozenset(["article", "articlebody", "main"])
ARTICLE_KEYWORDS = frozenset(["article", "entry", "post", "story"])

PLAIN, PROSE, HEADLINE, ARTICLE, FRAME = range(5)
MAX_POSITION = 16


def hash_text(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1


@dataclass(slots=True)
class Node:
    """A group of page elements that share the same `path` of tags, classes and positions."""

    path: int
    parent: int
    tag: str
    look: str
    role: int
    in_article: bool
    children: list[str] = field(default_factory=list)


@dataclass(slots=True)
class _OpenElement:
    tag: str
    node: int
    unseen: bool
    positions: dict[str, int] = field(default_factory=dict)


def _decode_entities(raw_text: str) -> str:
    return (
        unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name: "".join(values)
        for name, *values in ATTRIBUTE_PATTERN.findall(raw_attrs.lower())
    }


def _class_and_id_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the words in an element's classes and id, skipping heading ids, which repeat text."""
    classes = IGNORED_CLASS_PATTERN.sub("", attributes.get("class", ""))
    element_id = "" if tag in HEADING_TAGS else attributes.get("id", "")
    return set(re.findall("[a-z]+", f"{classes} {element_id}"))


def _is_custom_boilerplate_tag(tag: str) -> bool:
    return "-" in tag and not BOILERPLATE_KEYWORDS.isdisjoint(tag.split("-"))


def _is_block(tag: str) -> bool:
    return tag in BLOCK_TAGS or _is_custom_boilerplate_tag(tag)


def _classify_role(
    tag: str, words: set[str], attributes: dict[str, str], in_article: bool
) -> int:
    words = words | {
        attributes.get("role", ""),
        *(tag.split("-") if "-" in tag else ()),
    }
    boilerplate_markers = words & BOILERPLATE_KEYWORDS | BOILERPLATE_TAGS & {tag}
    if boilerplate_markers - (
        {"header"} if in_article or words & ARTICLE_KEYWORDS else set()
    ):
        return FRAME
    if {tag, attributes.get("role"), attributes.get("itemprop")} & ARTICLE_MARKERS:
        return ARTICLE
    if tag == "h1":
        return HEADLINE
    return PROSE if tag in PROSE_TAGS and words == {""} else PLAIN


class Page:
    """A parsed page: `nodes`, parents first, and `blocks` as (node index, text, link length)."""

    def __init__(self, html: str):
        self.nodes = [Node(0, -1, "", "", PLAIN, False)]
        self.blocks: list[tuple[int, str, int]] = []
        self._numbers: dict[tuple, int] = {}
        self._open = [_OpenElement("", 0, False)]
        self._open_tags = Counter()
        self._text = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        offset = 1 if html.startswith("\ufeff") else 0
        for match in MARKUP_PATTERN.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            if match[2]:
                self._end(match[3].lower())
            elif match[3]:
                self._start(match[3].lower(), match[4])
        self._add_text(html[offset:])
        self._end_block()
        self._unmark_wrappers()

    @property
    def layout(self) -> int:
        """A hash of the node paths and roles, shared by pages with the same layout."""
        return hash_text(repr([(node.path, node.role) for node in self.nodes]))

    def _add_text(self, raw_text: str) -> None:
        if not self._open[-1].unseen:
            self._text.append(text := _decode_entities(raw_text))
            self._linked += len(text) * self._in_link
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.blocks.append(
                (self._open[-1].node, text, min(self._linked, len(text)))
            )
        self._text, self._linked = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == "a":
            self._in_link = "href" in raw_attrs.lower()
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._text.append(" ")
            self._after_break = True
        elif _is_block(tag) or tag in IGNORED_TAGS or self._may_hide(tag, raw_attrs):
            if tag in BLOCK_TAGS or not raw_attrs.endswith("/"):
                self._start_element(
                    tag, _parse_attributes(raw_attrs) if raw_attrs else {}
                )

    def _may_hide(self, tag: str, raw_attrs: str) -> bool:
        """Return whether an inline element may be hidden, or its end tag may close a hidden one."""
        return tag in INLINE_TAGS and bool(
            self._open_tags[tag] or HIDDEN_KEYWORD_PATTERN.search(raw_attrs)
        )

    def _start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in BLOCK_TAGS:
            while self._open[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self._end(self._open[-1].tag)
        parent = self._open[-1]
        is_hidden = (
            parent.unseen
            or tag in IGNORED_TAGS
            or "hidden" in attributes
            or "display:none" in attributes.get("style", "").replace(" ", "")
        )
        node_index = parent.node
        if _is_block(tag) and not is_hidden:
            self._end_block()
            node_index = self._child(parent, tag, attributes)
        self._open.append(_OpenElement(tag, node_index, is_hidden))
        self._open_tags[tag] += 1

    def _child(self, parent: _OpenElement, tag: str, attributes: dict[str, str]) -> int:
        words = _class_and_id_words(tag, attributes) if attributes else set()
        signature = " ".join([tag, *sorted(words)])
        parent_node = self.nodes[parent.node]
        parent_node.children.append(signature)
        position = parent.positions.get(signature, 0)
        if tag not in TEXT_BLOCK_TAGS:
            parent.positions[signature] = min(position + 1, MAX_POSITION)
        node_index = self._numbers.setdefault(
            (parent.node, signature, position), len(self.nodes)
        )
        if node_index == len(self.nodes):
            role = _classify_role(tag, words, attributes, parent_node.in_article)
            path = hash_text(f"{signature} {position}", parent_node.path)
            in_article = parent_node.in_article or role == ARTICLE
            self.nodes.append(Node(path, parent.node, tag, signature, role, in_article))
        return node_index

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in BLOCK_TAGS
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            if self._open[-1].node != self._open[-2].node:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _unmark_wrappers(self) -> None:
        """Clear the boilerplate role from nodes that wrap a headline and most of the body text.

        This applies to forms and to elements flagged by a keyword such as "sidebar".
        """
        body_chars = [0] * len(self.nodes)
        has_headline = [node.tag == "h1" for node in self.nodes]
        for node_index, text, link_chars in self.blocks:
            body_chars[node_index] += (
                0 if has_headline[node_index] else len(text) - link_chars
            )
        total_chars = sum(body_chars)
        for node_index in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[node_index]
            is_wrapper = (
                has_headline[node_index] and 2 * body_chars[node_index] > total_chars
            )
            if (
                node.role == FRAME
                and is_wrapper
                and node.tag not in BOILERPLATE_TAGS - {"form"}
            ):
                node.role = PLAIN
            body_chars[node.parent] += body_chars[node_index]
            has_headline[node.parent] |= has_headline[node_index]
