"""Wrapper induction with union-free regular expressions (Crescenzi, Mecca, Merialdo, 2001).

A wrapper is a regular expression over tags and text nodes. A parsed page is a wrapper that matches
only itself. Aligning two wrappers produces one that matches the pages of both: differing texts
become a slot, consecutive matching subtrees become a repeated group, and a subtree present on only
one side becomes optional. Alternation is not supported.
"""

from collections.abc import Callable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from itertools import groupby
from typing import NamedTuple

TEXT_LABEL = "#text"

# Maximum distinct texts tracked per slot; enough to distinguish static text from content.
MAX_TRACKED_TEXTS = 32

# Static (boilerplate) text appears in at least this many distinct articles on average.
STATIC_TEXT_MIN_ARTICLES = 3
MAX_TRACKED_OCCURRENCES = STATIC_TEXT_MIN_ARTICLES * MAX_TRACKED_TEXTS

_MAX_GROUP_LENGTH = 4


class Slot(NamedTuple):
    """Statistics for one text position: text count, character counts and a sample of text hashes.

    ``blocks`` holds the indices of the blocks at this position in the page being extracted, and
    ``shown`` holds their hashes. ``pages`` is the number of the host's pages that filled the slot
    when the wrapper was inferred.

    An occurrence packs a text hash with the hash of an article containing that text, so duplicate
    articles add no occurrences. Articles are keyed by body hash in ``by_body`` and by headline hash
    in ``by_headline``. Neither is needed for a slot with too many distinct texts to be static.
    """

    count: int
    chars: int
    link_chars: int
    hashes: Sequence[int]
    blocks: Sequence[int] = ()
    shown: Sequence[int] = ()
    pages: int = 0
    by_body: Sequence[int] = ()
    by_headline: Sequence[int] = ()

    @classmethod
    def total(cls, slots: Sequence["Slot"]) -> "Slot":
        """Merge the slots into one. The page being extracted contributes only its blocks."""
        block_indices = [index for slot in slots for index in slot.blocks]
        block_hashes = [text_hash for slot in slots for text_hash in slot.shown]
        counted_slots = [slot for slot in slots if slot.pages] or slots
        if len(counted_slots) == 1:
            return counted_slots[0]._replace(blocks=block_indices, shown=block_hashes)
        counts, chars, link_chars, hashes, _, _, pages, *occurrences = zip(
            *counted_slots
        )
        text_hashes = sorted(set().union(*hashes))[:MAX_TRACKED_TEXTS]
        occurrences = (
            map(_cap_occurrences, occurrences)
            if pages[0] and len(text_hashes) < MAX_TRACKED_TEXTS
            else ()
        )
        totals = sum(counts), sum(chars), sum(link_chars)
        return cls(
            *totals, text_hashes, block_indices, block_hashes, sum(pages), *occurrences
        )

    def in_article(self, body_hash: int, headline_hash: int) -> "Slot":
        """Attribute a single page's slot to the article identified by these 32-bit hashes."""
        text_hashes = self.hashes if len(self.hashes) < MAX_TRACKED_TEXTS else ()
        by_body, by_headline = (
            [text_hash << 32 | key for text_hash in text_hashes]
            for key in (body_hash, headline_hash)
        )
        return self._replace(pages=1, by_body=by_body, by_headline=by_headline)


class Node(NamedTuple):
    """An element labelled ``tag.name.name``, a text node, or a group labelled ``(label label)``."""

    label: str
    children: Sequence["Node"] = ()
    slot: Slot | None = None
    optional: bool = False
    repeated: bool = False

    @classmethod
    def from_lists(cls, fields: list) -> "Node":
        """Deserialize a node from the nested lists produced by a JSON round trip."""
        label, children, slot, *flags = fields
        return cls(
            label, [cls.from_lists(c) for c in children], slot and Slot(*slot), *flags
        )

    @property
    def tag(self) -> str:
        """The element's tag name, or an empty string for a group."""
        return "" if self.label.startswith("(") else self.label.partition(".")[0]

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)

    def with_slots(self, transform: Callable[[Slot], Slot]) -> "Node":
        """Return a copy of the tree with ``transform`` applied to every slot."""
        children = [child.with_slots(transform) for child in self.children]
        slot = self.slot and transform(self.slot)
        return Node(self.label, children, slot, self.optional, self.repeated)

    def expression(self) -> str:
        """Render the tree as a regular expression, such as ``<ul><li>#text</>+</>?``."""
        inner = "".join(child.expression() for child in self.children)
        body = (
            TEXT_LABEL
            if self.slot
            else f"<{self.label}>{inner}</>" if self.tag else f"({inner})"
        )
        return body + ("", "?", "+", "*")[self.optional + 2 * self.repeated]


def generalize(first: Node, second: Node) -> Node:
    """Merge two wrappers with the same label into one that matches everything either matches."""
    return Node(
        first.label,
        _align_nodes(first.children, second.children),
        first.slot and Slot.total([first.slot, second.slot]),
        first.optional or second.optional,
        first.repeated or second.repeated,
    )


def collapse_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse consecutive repeats of siblings into one repeated node, shortest period first."""
    for period in range(1, min(_MAX_GROUP_LENGTH, len(nodes) // 2) + 1):
        labels, collapsed, start = _labels(nodes), [], 0
        while start < len(nodes):
            end = start + period
            while labels[end : end + period] == labels[start : start + period]:
                end += period
            if end - start > period:
                repeats = [
                    _group_nodes(nodes[i : i + period])
                    for i in range(start, end, period)
                ]
                collapsed.append(_generalize_all(repeats)._replace(repeated=True))
                start = end
            else:
                collapsed.append(nodes[start])
                start += 1
        nodes = collapsed
    return nodes


def text_of_use(use: int) -> int:
    """Extract the text hash from a packed occurrence."""
    return use >> 32


def _cap_occurrences(uses: Sequence[Sequence[int]]) -> list[int]:
    """Deduplicate and cap occurrences, round-robin by text so a frequent text cannot dominate."""
    by_text = groupby(sorted(set().union(*uses)), text_of_use)
    ranked = sorted(
        pair for _, occurrences in by_text for pair in enumerate(occurrences)
    )
    return [occurrence for _, occurrence in ranked[:MAX_TRACKED_OCCURRENCES]]


def _generalize_all(nodes: Sequence[Node]) -> Node:
    """Apply ``generalize`` to many nodes, in a single step when their child labels match."""
    first = nodes[0]
    labels = _labels(nodes[0].children)
    if all(_labels(node.children) == labels for node in nodes):
        return Node(
            first.label,
            [
                _generalize_all(aligned)
                for aligned in zip(*(node.children for node in nodes))
            ],
            first.slot and Slot.total([node.slot for node in nodes]),
            any(node.optional for node in nodes),
            any(node.repeated for node in nodes),
        )
    mid = len(nodes) // 2
    return generalize(_generalize_all(nodes[:mid]), _generalize_all(nodes[mid:]))


def _align_nodes(left: Sequence[Node], right: Sequence[Node]) -> list[Node]:
    if _labels(left) == _labels(right):
        return list(map(generalize, left, right))
    left = reduce(
        _collapse_single_occurrences, (node for node in right if not node.tag), left
    )
    right = reduce(
        _collapse_single_occurrences, (node for node in left if not node.tag), right
    )
    aligned = []
    matcher = SequenceMatcher(None, _labels(left), _labels(right))
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_span, right_span = left[left_start:left_end], right[right_start:right_end]
        if opcode == "equal":
            aligned += map(generalize, left_span, right_span)
        else:
            aligned += (
                node._replace(optional=True) for node in (*left_span, *right_span)
            )
    return aligned


def _collapse_single_occurrences(nodes: Sequence[Node], group: Node) -> list[Node]:
    """Wrap each single occurrence of the other wrapper's repeated ``group`` in a group node."""
    pattern = _labels(group.children)
    labels = _labels(nodes)
    collapsed = []
    i = 0
    while i < len(nodes):
        is_match = labels[i : i + len(pattern)] == pattern
        collapsed.append(
            Node(group.label, nodes[i : i + len(pattern)]) if is_match else nodes[i]
        )
        i += len(pattern) if is_match else 1
    return collapsed


def _group_nodes(nodes: Sequence[Node]) -> Node:
    return nodes[0] if len(nodes) == 1 else Node(f"({' '.join(_labels(nodes))})", nodes)


def _labels(nodes: Sequence[Node]) -> list[str]:
    return [node.label for node in nodes]
