"""Induce a site's wrapper from its pages and apply it to extract article text.

Page trees are merged into one tree of slots using simple tree matching (Yang, 1991). Text that repeats in
a slot across pages is treated as template text. The article is the subtree that contains the varying text.
"""

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import xxhash

from riskfuse.llm.html.trees import HEADINGS, PROSE_TAGS, Node, Page

# Text on at least this fraction of a slot's pages is template text. Plain prose needs more pages, as two may match by chance.
CONSTANT_TEXT_RATIO = 0.8
_PAGES_FOR_PLAIN_PROSE = 3


@dataclass(eq=False)
class Slot:
    """A position in a site's template, with a ``content`` flag and template text hashes in ``constants``.

    ``pages`` and ``elements`` count the matching pages and elements, and ``varying_chars`` is the total length of
    the slot's text that is unique to one page. A ``stock`` slot contains mostly recurring text.
    """

    tag: str
    classes: list[str] = field(default_factory=list)
    children: list["Slot"] = field(default_factory=list)
    content: bool = False
    constants: list[int] = field(default_factory=list)
    pages: int = 0
    elements: int = 0
    varying_chars: int = 0
    stock: bool = False

    @classmethod
    def of(cls, node: Node) -> "Slot":
        """Build a slot tree from a page tree, keeping only its layout."""
        return cls(
            node.tag,
            list(node.classes),
            [cls.of(child) for child in node.children.values()],
        )

    def as_node(self) -> Node:
        """Convert the layout back to a node tree; the inverse of :meth:`of`."""
        children = {
            (index,): child.as_node() for index, child in enumerate(self.children)
        }
        return Node(self.tag, tuple(self.classes), children=children)

    def descendants(self) -> Iterator["Slot"]:
        """Yield this slot and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.descendants()

    def to_json(self) -> str:
        """Serialize the slot tree to compact JSON."""
        return json.dumps(
            self,
            default=lambda slot: {k: v for k, v in vars(slot).items() if v},
            separators=(",", ":"),
        )

    @classmethod
    def from_json(cls, text: str) -> "Slot":
        """Deserialize a slot tree produced by :meth:`to_json`."""
        return json.loads(text, object_hook=lambda fields: cls(**fields))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text)


def match_trees(slot: Slot, node: Node) -> list[tuple[Node, Slot]]:
    """Return the best (node, slot) alignment by simple tree matching, preserving ancestry and sibling order."""
    if slot.tag != node.tag or (
        (slot.classes or node.classes) and set(slot.classes).isdisjoint(node.classes)
    ):
        return []
    # Dynamic programming row: the best (pairs, exact class matches) for each prefix of the node's children.
    row = [([], 0)] * (len(node.children) + 1)
    child_classes = {name for child in node.children.values() for name in child.classes}
    for child_slot in slot.children:
        if child_slot.classes and child_classes.isdisjoint(child_slot.classes):
            continue
        prev_row, row = row, row[:1]
        for index, child in enumerate(node.children.values()):
            choices = [prev_row[index + 1], row[-1]]
            if matched := match_trees(child_slot, child):
                pairs, exact_matches = prev_row[index]
                choices.append(
                    (
                        pairs + matched,
                        exact_matches + (tuple(child_slot.classes) == child.classes),
                    )
                )
            row.append(max(choices, key=lambda choice: len(choice[0]) + 2 * choice[1]))
    return [(node, slot), *row[-1][0]]


def merge_trees(roots: Iterable[Node]) -> Slot:
    """Merge page trees into a single tree with a slot for every input node."""
    tree = Slot("body")
    for root in roots:
        slots = dict(match_trees(tree, root))
        for node in root.descendants():
            siblings, position = slots[node].children, 0
            for child in node.children.values():
                if child not in slots:
                    slots[child] = Slot(child.tag, list(child.classes))
                    siblings.insert(position, slots[child])
                position = siblings.index(slots[child]) + 1
    return tree


def hash_text_blocks(page: Page) -> set[tuple[Node, int, int]]:
    """Return the node, hash and length of each distinct text block in a page."""
    return {(node, _hash(text), len(text)) for node, text in page.blocks}


def mark_constant_texts(
    slot: Slot,
    frequent_texts: Iterable[tuple[int, int]],
    n_recurring: int,
    n_total: int,
) -> None:
    """Set ``constants`` and ``stock`` on a slot with populated counts, given (text hash, page count) pairs.

    ``n_total`` counts all text occurrences in the slot, and ``n_recurring`` those repeated there on another page.
    """
    is_plain_prose = slot.tag in PROSE_TAGS and not slot.classes
    min_pages = max(
        _PAGES_FOR_PLAIN_PROSE if is_plain_prose else 2,
        CONSTANT_TEXT_RATIO * slot.pages,
    )
    slot.constants = sorted(
        digest for digest, page_count in frequent_texts if page_count >= min_pages
    )
    has_children = any(child.pages for child in slot.children)
    slot.stock = (
        not (is_plain_prose or has_children)
        and n_recurring > CONSTANT_TEXT_RATIO * n_total
    )


def _elements_per_page(slot: Slot) -> float:
    return max(1, slot.elements) / max(1, slot.pages)


def _content_weight(slot: Slot) -> float:
    """Score a subtree by its varying text length. Repeated records, such as comments or teasers, are averaged."""
    chars = slot.varying_chars + sum(map(_content_weight, slot.children))
    return (
        chars / _elements_per_page(slot)
        if slot.children and slot.tag not in PROSE_TAGS
        else chars
    )


def _child_containers(slot: Slot) -> list[Slot]:
    return [
        child
        for child in slot.children
        if child.children and child.tag not in PROSE_TAGS
    ]


def _direct_content_weight(slot: Slot) -> float:
    """Score the varying text directly in a slot, excluding child headings and containers."""
    text_children = {
        child for child in slot.children if child.tag not in HEADINGS
    } - set(_child_containers(slot))
    return slot.varying_chars + math.fsum(map(_content_weight, text_children))


def _count_article_signals(slot: Slot) -> int:
    """Count how many of the tags ``h1``, ``article`` and ``main`` occur with varying text in a subtree."""
    signals = (
        descendant
        for descendant in slot.descendants()
        if descendant.tag in ("h1", "article", "main")
    )
    # Allow slightly more than one element per page, since some pages of a large site have a second headline.
    return len(
        {
            signal.tag
            for signal in signals
            if CONSTANT_TEXT_RATIO * _elements_per_page(signal) < 1
            and _content_weight(signal)
        }
    )


def _find_article_slot(slot: Slot) -> Slot:
    """Find the article root by descending while a single container dominates the varying text."""
    containers = [
        child
        for child in _child_containers(slot)
        if any(map(_direct_content_weight, child.descendants()))
    ]
    if slot.tag == "article" or not containers:
        return slot
    best = max(
        containers,
        key=lambda c: (
            _count_article_signals(c),
            not _is_auxiliary_slot(c),
            _content_weight(c),
        ),
    )
    is_repeated = (
        sum(child.tag == best.tag == "section" for child in containers) > 1
        or _elements_per_page(best) > 1.5
    )
    sibling_weight = sum(
        _content_weight(child)
        for child in containers
        if child is not best and not _is_auxiliary_slot(child)
    )
    # Use a much lower threshold for containers with article signals.
    threshold = (
        _direct_content_weight(slot) / 2
        if _count_article_signals(best)
        else 4 * _direct_content_weight(slot) + sibling_weight
    )
    is_dominant = _content_weight(best) > threshold and not is_repeated
    return (
        _find_article_slot(best)
        if is_dominant or best.tag in ("article", "main")
        else slot
    )


def _is_auxiliary_slot(slot: Slot) -> bool:
    """Check whether a slot only lists records, like comments, based on a constant heading, a form or optional records."""
    if (
        slot.tag not in ("div", "section")
        or _direct_content_weight(slot)
        or _count_article_signals(slot)
    ):
        return False
    records = [
        child for child in _child_containers(slot) if _elements_per_page(child) > 1
    ]
    has_form_or_heading = any(
        child.tag == "form" or (child.tag in HEADINGS and child.constants)
        for child in slot.children
    )
    return has_form_or_heading or any(record.pages < slot.pages for record in records)


def _iter_non_auxiliary_slots(slot: Slot) -> Iterator[Slot]:
    yield slot
    for child in slot.children:
        yield from () if _is_auxiliary_slot(child) else _iter_non_auxiliary_slots(child)


def _copy_and_mark_article(tree: Slot, slots: set[Slot]) -> Slot:
    """Copy a tree with populated counts, keeping only ``slots``, and mark the article slots as content."""

    def copy(slot: Slot) -> Slot:
        return replace(
            slot,
            content=False,
            children=[copy(child) for child in slot.children if child in slots],
        )

    root = copy(tree)
    headlines = (
        slot
        for slot in root.descendants()
        if slot.tag == "h1" and _content_weight(slot)
    )
    for slot in (*_iter_non_auxiliary_slots(_find_article_slot(root)), *headlines):
        slot.content = not slot.stock
    return root


def build_wrapper(tree: Slot) -> Slot:
    """Build a wrapper from a slot tree whose counts and constants are already populated."""

    def is_redundant(parent: Slot, slot: Slot) -> bool:
        """Check whether a slot has page-specific classes and its whole subtree shares the parent's content flag."""
        is_page_specific = slot.pages == 1 < parent.pages and bool(slot.classes)
        return is_page_specific and all(
            descendant.content == parent.content for descendant in slot.descendants()
        )

    wrapper = _copy_and_mark_article(
        tree, {slot for slot in tree.descendants() if slot.pages}
    )
    for slot in wrapper.descendants():
        slot.children = [
            child for child in slot.children if not is_redundant(slot, child)
        ]
    return wrapper


def induce_wrapper(pages: Iterable[Page]) -> Slot:
    """Induce a wrapper from pages of one site. A single page yields no constants.

    Pages that add no new text are skipped, because duplicates would make article text look constant.
    """
    distinct_pages, seen_texts = [], set()
    for page in pages:
        if new_texts := {block.text for block in page.blocks} - seen_texts:
            seen_texts |= new_texts
            distinct_pages.append(page)
    tree = merge_trees(page.root for page in distinct_pages)
    counts_by_slot = defaultdict(Counter)
    for page in distinct_pages:
        slots = dict(match_trees(tree, page.root))
        for node, slot in slots.items():
            slot.pages += 1
            slot.elements += node.elements
        for node, digest, chars in hash_text_blocks(page):
            if node in slots:
                counts_by_slot[slots[node]][digest, chars] += 1
    for slot, text_counts in counts_by_slot.items():
        slot.varying_chars = sum(
            chars for (_, chars), page_count in text_counts.items() if page_count == 1
        )
        recurring = [
            (digest, page_count)
            for (digest, _), page_count in text_counts.items()
            if page_count > 1
        ]
        mark_constant_texts(
            slot,
            recurring,
            sum(page_count for _, page_count in recurring),
            text_counts.total(),
        )
    return build_wrapper(tree)


def _find_content_nodes(page: Page, wrapper: Slot) -> dict[Node, Slot]:
    """Map the page's content nodes to their slots. Unmatched nodes inherit their parent's slot."""
    slots = dict(match_trees(wrapper, page.root))
    for node in page.root.descendants():
        for child in node.children.values():
            slots.setdefault(child, slots[node])
    return {node: slot for node, slot in slots.items() if slot.content}


def _iter_candidate_wrappers(page: Page, wrapper: Slot) -> Iterator[Slot]:
    """Yield the site wrapper, then a copy restricted to the page's layout if it covers most of the page's text."""
    yield wrapper
    slots = {
        node: slot for node, slot in match_trees(wrapper, page.root) if slot.pages > 1
    }
    if (
        sum(len(text) if node in slots else -len(text) for node, text in page.blocks)
        > 0
    ):
        yield _copy_and_mark_article(wrapper, set(slots.values()))


def extract_article_blocks(page: Page, wrapper: Slot | None) -> list[str]:
    """Return the text blocks in the page's content slots, excluding template text.

    If the page does not use the site's main layout, the article is selected from the slots of its own layout.
    If neither matches, or there is no wrapper, fall back to a wrapper induced from the page alone.
    """
    for candidate in _iter_candidate_wrappers(page, wrapper) if wrapper else ():
        slots = _find_content_nodes(page, candidate)
        if any(node in slots and node.tag != "h1" for node, _ in page.blocks):
            return [
                text
                for node, text in page.blocks
                if node in slots and _hash(text) not in slots[node].constants
            ]
    constants = (
        {constant for slot in wrapper.descendants() for constant in slot.constants}
        if wrapper
        else set()
    )
    filtered_page = Page(
        page.root,
        [block for block in page.blocks if _hash(block.text) not in constants],
    )
    content_nodes = _find_content_nodes(filtered_page, induce_wrapper([filtered_page]))
    return [text for node, text in filtered_page.blocks if node in content_nodes]
