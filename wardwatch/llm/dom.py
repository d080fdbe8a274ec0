"""Parse HTML pages into block-level trees and align them with simple tree matching."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements that start a new text block. All others are treated as inline.
BLOCK_TAGS = frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul
    """.split())

# Elements whose content is not rendered as page text.
NON_TEXT_TAGS = """
    script style title template noscript iframe svg textarea select button canvas video audio object
""".split()

# Tags, and words in a class, id or role, that identify boilerplate around the main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination search header masthead banner
    footer contentinfo sidebar complementary widget related share sharing social
    notice alert cookie cookies consent popup modal dialog newsletter subscribe
    ad ads advert adverts advertisement promo sponsor sponsored
    comment comments reply replies
    """.split())

# Semantic content regions, from least to most specific. The whole page is 0.
IN_MAIN, IN_ARTICLE = 1, 2

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# A start tag closes an open element in the first set, unless a scope boundary from the second set
# lies in between.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# As in browsers, elements nested deeper than this become siblings. None of their text is lost.
_MAX_DEPTH = 150

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | ({"|".join(NON_TEXT_TAGS)})(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile("[A-Za-z][a-z]+|[A-Z]{2,}")

# Class names that describe an element's contents or topic rather than its role.
_DESCRIPTIVE_NAME = re.compile(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*")

# A page's structure as `[label, *children]`. Structurally identical siblings are deduplicated.
Skeleton = list


@dataclass(slots=True)
class Block:
    """A text block. `node` is the preorder index of its element in the page's skeleton."""

    text: str
    link_chars: int
    region: int = 0
    title: bool = False
    plain: bool = False
    node: int = 0


@dataclass(slots=True)
class _Element:
    tag: str
    names: tuple[str, ...]
    content: list[_Element | Block] = field(default_factory=list)
    holds_article: bool = False
    shape: int = 0


def _extract_attribute_words(attributes: str) -> tuple[str, ...]:
    """Return the words in an element's class, id and role, plus `hidden` for a hidden element."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = {
        word.lower()
        for word in _NAME_PART.findall(_DESCRIPTIVE_NAME.sub("", identifiers))
    }
    if (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    ):
        words.add("hidden")
    return tuple(sorted(words))


class _TreeBuilder:
    """Builds a tree of block elements, tolerating misnested and unclosed tags."""

    def __init__(self):
        self.open = [_Element("body", ())]
        self._pieces = []
        self._link_chars = 0
        self._in_link = False

    def text(self, fragment: str) -> None:
        self._pieces.append(html.unescape(fragment))
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.open[-1].content.append(
                    Block(text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def _close(self, tags, scope_tags=()) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in scope_tags:
                return

    def tag(self, name: str, closing: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self.end_block()
            if closing:
                self._close(HEADINGS if name in HEADINGS else (name,))
            else:
                self._start(
                    name, _extract_attribute_words(attributes) if attributes else ()
                )
        elif name == "a":
            self._in_link = not closing and "href" in attributes.lower()
        elif name == "br":
            self._pieces.append(" ")
        elif name == "hr":
            self.end_block()

    def _start(self, name: str, attribute_words: tuple[str, ...]) -> None:
        if self.open[-1].tag == "p" or len(self.open) > _MAX_DEPTH:
            self.open.pop()
        if name in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[name])
        if name in ("main", "article", "h1"):
            for ancestor in self.open:
                ancestor.holds_article |= name == "main" or ancestor.tag == "form"
        self.open[-1].content.append(element := _Element(name, attribute_words))
        self.open.append(element)


def _is_boilerplate(element: _Element, region: int) -> bool:
    markers = BOILERPLATE_WORDS.intersection(element.names) | (
        BOILERPLATE_TAGS & {element.tag}
    )
    if region:
        markers -= {"header"}
    if "hidden" in element.names:
        markers |= {"hidden"}
    return bool(markers) and not element.holds_article and element.tag != "main"


def _prune(element: _Element, region: int, shape_ids: dict[tuple, int]) -> None:
    """Remove boilerplate and empty elements, and give identical structures the same `shape` id."""
    region = max(region, {"main": IN_MAIN, "article": IN_ARTICLE}.get(element.tag, 0))
    retained_content, child_shapes = [], {}
    for child in element.content:
        if isinstance(child, Block):
            child.region, child.title, child.plain = (
                region,
                element.tag == "h1",
                not element.names,
            )
            retained_content.append(child)
        elif not (
            (child.names or child.tag in BOILERPLATE_TAGS)
            and _is_boilerplate(child, region)
        ):
            _prune(child, region, shape_ids)
            if child.content:
                retained_content.append(child)
                child_shapes[child.shape] = None
    element.content = retained_content
    element.shape = shape_ids.setdefault(
        (element.tag, element.names, *child_shapes), len(shape_ids)
    )


def _build_skeleton(
    element: _Element, node_id: int, blocks: list[Block]
) -> tuple[Skeleton, int]:
    """Return the skeleton and size of `element` (at `node_id`), adding its blocks to `blocks`."""
    skeleton = [".".join((element.tag, *element.names))]
    size = 1
    node_id_by_shape = {}
    for child in element.content:
        if isinstance(child, Block):
            child.node = node_id
            blocks.append(child)
        elif child.shape in node_id_by_shape:
            _build_skeleton(child, node_id_by_shape[child.shape], blocks)
        else:
            node_id_by_shape[child.shape] = node_id + size
            child_skeleton, child_size = _build_skeleton(child, node_id + size, blocks)
            skeleton.append(child_skeleton)
            size += child_size
    return skeleton, size


def parse_page(source: str) -> tuple[Skeleton, list[Block]]:
    """Parse a page into its skeleton and text blocks, dropping elements marked as boilerplate.

    A block's `region` is the most specific one containing it. `title` is set for an `h1`, and
    `plain` is set if its element has no class, id or role.
    """
    builder = _TreeBuilder()
    root = builder.open[0]
    parts = _MARKUP.split(source)
    builder.text(parts[0])
    for closing, name, attributes, text in zip(
        *(parts[offset::5] for offset in range(2, 6))
    ):
        if name:
            builder.tag(name.lower(), closing, attributes)
        if text:
            builder.text(text)
    builder.end_block()
    _prune(root, 0, {})
    blocks = []
    return _build_skeleton(root, 0, blocks)[0], blocks


def _flatten_preorder(skeleton: Skeleton, nodes: list) -> list[tuple[str, list[int]]]:
    """Append each node's label and child indices to `nodes`, in document order."""
    nodes.append((skeleton[0], children := []))
    for child in skeleton[1:]:
        children.append(len(nodes))
        _flatten_preorder(child, nodes)
    return nodes


def match_trees(left: Skeleton, right: Skeleton) -> dict[int, int]:
    """Return a maximum matching of same-label nodes, preserving parents and order (Yang, 1991)."""
    left_nodes = _flatten_preorder(left, [])
    right_nodes = _flatten_preorder(right, [])
    if left_nodes == right_nodes:
        return {node: node for node in range(len(left_nodes))}

    def match_subtrees(left_id: int, right_id: int) -> list[tuple[int, int]]:
        (label, children), (right_label, candidates) = (
            left_nodes[left_id],
            right_nodes[right_id],
        )
        if label != right_label:
            return []
        # Each DP cell stores the size of the best matching so far and a linked list of its parts.
        row = [(0, None)] * (len(candidates) + 1)
        for child in children:
            prev_row, row = row, [(0, None)]
            for column, candidate in enumerate(candidates):
                pairs, (size, parts) = (
                    match_subtrees(child, candidate),
                    prev_row[column],
                )
                extended = size + len(pairs), (pairs, parts)
                row.append(
                    max(
                        row[-1],
                        prev_row[column + 1],
                        extended,
                        key=lambda cell: cell[0],
                    )
                )
        matched, parts = [(left_id, right_id)], row[-1][1]
        while parts:
            pairs, parts = parts
            matched += pairs
        return matched

    return dict(match_subtrees(0, 0))


def slots(skeleton: Skeleton, exemplar: Skeleton) -> list[str]:
    """Return a slot name for each node, shared by the corresponding nodes of other pages.

    A matched node is named after its `exemplar` node, and an unmatched node after its parent.
    """
    matched = match_trees(skeleton, exemplar)
    nodes = _flatten_preorder(skeleton, [])
    names = [str(matched.get(node, "")) for node in range(len(nodes))]
    for node, (_, children) in enumerate(nodes):
        for child in children:
            names[child] = names[child] or f"{names[node]}/{nodes[child][0]}"
    return names
