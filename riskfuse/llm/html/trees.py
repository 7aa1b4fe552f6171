"""Parse an HTML page into a compact tree of block elements and their text blocks.

Similar siblings, such as the paragraphs of an article, are collapsed into one node. Pages generated
from the same template therefore have nearly identical trees, regardless of their length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by purpose.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption summary".split()
)
_LAYOUT_TAGS = frozenset("div section table tr td center".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_OTHER_BLOCK_TAGS = frozenset(
    "article main hgroup address details fieldset thead tbody tfoot th".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
_IGNORED_TAGS = frozenset(
    "script style title noscript template svg iframe object canvas select textarea button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_TAGS = frozenset("html head body".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Keywords in class, id and role attributes that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb
    breadcrumbs pagination pager masthead header footer contentinfo sidebar complementary widget related share
    social cookie cookies consent gdpr notice alert popup modal newsletter subscribe search comment comments
    commentlist discussion reply replies
    """.split()
)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_SEPARATORS = " \t\r\n|/·•»>-"
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Nodes beyond these limits are collapsed, but their text is preserved.
_MAX_DEPTH = 48
_MAX_CHILDREN = 32

# A menu exceeds this link density and has no block with more non-link characters than a caption.
_LINK_SHARE_OF_MENUS, _CAPTION_CHARS = 0.6, 60


@dataclass(eq=False)
class Node:
    """A group of similar siblings, counted in ``elements``. Character counts cover the whole subtree."""

    tag: str
    classes: tuple[str, ...] = ()
    chrome: bool = False
    depth: int = 0
    elements: int = 0
    chars: int = 0
    link_chars: int = 0
    has_paragraph: bool = False
    children: dict[tuple, "Node"] = field(default_factory=dict)

    def descendants(self) -> Iterator["Node"]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children.values():
            yield from child.descendants()


class TextBlock(NamedTuple):
    """Whitespace-normalized text between two block boundaries."""

    node: Node
    text: str


class Page(NamedTuple):
    """A parsed page: its tree and its candidate content blocks in document order."""

    root: Node
    blocks: list[TextBlock]


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    # Ignore heading ids, which are derived from the heading text.
    names = " ".join(
        attributes.get(name, "")
        for name in ("class", "role", "" if tag in HEADINGS else "id")
    )
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_PARTS.findall(names))
    )


def _stable_class_names(tag: str, attributes: dict[str, str]) -> tuple[str, ...]:
    """Return names that are stable across pages: the classes, or else the id, with serial numbers stripped."""
    if "class" in attributes or tag in PROSE_TAGS:
        return tuple(
            sorted(
                set(re.sub(r"[-_]\d{3,}\b", "", attributes.get("class", "")).split())
            )
        )
    return tuple(re.sub(r"[-_]\d+\b", "", attributes.get("id", "")).split())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.page = Page(Node("body", elements=1), [])
        # Stack of open elements. The node is None for hidden or ignored elements.
        self._open: list[tuple[str, Node | None]] = [("body", self.page.root)]
        self._open_tags = Counter()
        self._parts = []
        self._link_depth = 0
        self._plain_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_block()
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        # Classes inside <pre> are for syntax highlighting (e.g. "comment") and do not indicate boilerplate.
        is_boilerplate = tag in _BOILERPLATE_TAGS or (
            not self._open_tags["pre"] and _has_boilerplate_name(tag, attributes)
        )
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_last()
            self._push(
                tag,
                (
                    None
                    if is_hidden
                    else self._child(
                        tag, _stable_class_names(tag, attributes), is_boilerplate
                    )
                ),
            )
        elif is_hidden or is_boilerplate:
            self._push(tag, None)
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._close_last() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0

    def handle_data(self, data: str) -> None:
        if node := self._open[-1][1]:
            self._parts.append(TextBlock(node, data))
            chars = len(data.strip(_SEPARATORS))
            node.chars += chars
            node.link_chars += chars if self._link_depth else 0
            self._plain_chars += 0 if self._link_depth else chars

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![`` up to the next ``>``, as browsers do. The inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _child(
        self, tag: str, classes: tuple[str, ...], is_boilerplate: bool
    ) -> Node | None:
        parent = self._open[-1][1]
        if not parent or parent.depth == _MAX_DEPTH:
            return None if is_boilerplate else parent
        at_child_limit = len(parent.children) >= _MAX_CHILDREN
        classes = () if at_child_limit else classes
        # Unnamed layout elements can only be distinguished by position.
        position = (
            len(parent.children)
            if tag in _LAYOUT_TAGS and not classes and not at_child_limit
            else None
        )
        key = (tag, classes, is_boilerplate, position)
        node = parent.children.get(key) or parent.children.setdefault(
            key, Node(tag, classes, is_boilerplate, parent.depth + 1)
        )
        node.elements += 1
        return node

    def _push(self, tag: str, node: Node | None) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _close_last(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        if self._parts and (
            text := " ".join("".join(part.text for part in self._parts).split())
        ):
            node = self._parts[0].node
            self.page.blocks.append(TextBlock(node, text))
            node.has_paragraph |= self._plain_chars > _CAPTION_CHARS
        self._parts, self._plain_chars = [], 0


def _iter_content_candidates(
    node: Node, article_containers: set[Node], in_article: bool = False
) -> Iterator[Node]:
    """Yield candidate content nodes, skipping boilerplate and link lists."""
    is_container = node.depth and (
        node.children or node.tag in ("div", "section", "center")
    )
    is_menu = (
        is_container
        and not node.has_paragraph
        and node.link_chars > _LINK_SHARE_OF_MENUS * node.chars
    )
    if node in article_containers or not (node.chrome or is_menu):
        yield node
        for child in node.children.values():
            yield from _iter_content_candidates(
                child, article_containers, in_article or node.tag in ("article", "main")
            )
    elif in_article:
        yield from (
            descendant for descendant in node.descendants() if descendant.tag == "h1"
        )


def _find_path_to_tag(node: Node, tag: str) -> list[Node]:
    """Return the path to the first ``tag`` element outside any header, footer, menu or sidebar."""
    if node.tag == tag:
        return [node]
    children = (
        child
        for child in node.children.values()
        if child.tag == "form" or child.tag not in _BOILERPLATE_TAGS
    )
    return next(
        (
            [node, *path]
            for child in children
            if (path := _find_path_to_tag(child, tag))
        ),
        [],
    )


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating malformed markup as a browser would."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    root, blocks = builder.page
    for node in reversed(list(root.descendants())):
        node.chars += sum(child.chars for child in node.children.values())
        node.link_chars += sum(child.link_chars for child in node.children.values())
        node.has_paragraph |= any(
            child.has_paragraph or child.tag == "h1" for child in node.children.values()
        )
    # Keep article containers that look like boilerplate, such as a "with-sidebar" class or a page-wide form.
    path = (
        _find_path_to_tag(root, "h1")
        or _find_path_to_tag(root, "article")
        or _find_path_to_tag(root, "main")
    )
    article_containers = {
        node
        for node in path
        if 2 * (node.chars - node.link_chars) > root.chars - root.link_chars
    }
    candidates = set(_iter_content_candidates(root, article_containers))
    return Page(root, [block for block in blocks if block.node in candidates])
