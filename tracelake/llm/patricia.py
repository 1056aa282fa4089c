"""A compressed radix trie of byte strings that can spill whole subtrees to its caller."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Memory overhead per string: its node, the parent branching node and its terminal.
_OVERHEAD_BYTES = 600


@dataclass
class Terminal:
    """Aggregated state for one distinct string: minimum id, occurrence count and member ids."""

    owner: int
    copies: int
    members: list[int]


@dataclass
class _TrieNode:
    label: bytes
    terminal: Terminal | None = None
    # Keyed by the first byte of the child's label. None marks a spilled subtree.
    children: dict[int, _TrieNode | None] = field(default_factory=dict)


class PatriciaTrie:
    """A trie in which common prefixes share nodes and equal strings share a :class:`Terminal`."""

    def __init__(self) -> None:
        self._root = _TrieNode(b"")
        self.held_bytes = 0

    def insert(self, content: bytes, entry: Terminal) -> bool:
        """Merge ``entry`` into the terminal of ``content``; return False if its subtree spilled."""
        node, depth = self._root, 0
        while depth < len(content):
            if content[depth] not in node.children:
                node.children[content[depth]] = _TrieNode(content[depth:])
            child = node.children[content[depth]]
            if child is None:
                return False
            if not content.startswith(child.label, depth):
                child = node.children[content[depth]] = _split_node(
                    child, content, depth
                )
            node, depth = child, depth + len(child.label)
        if node.terminal is None:
            node.terminal = entry
            self.held_bytes += len(content) + _OVERHEAD_BYTES
        else:
            node.terminal.owner = min(node.terminal.owner, entry.owner)
            node.terminal.copies += entry.copies
            node.terminal.members += entry.members
        return True

    def terminals(self) -> Iterator[tuple[bytes, Terminal]]:
        """Yield every string in the trie with its terminal."""
        return _iter_terminals(self._root, b"")

    def spill(self, down_to: int) -> Iterator[tuple[bytes, Terminal]]:
        """Evict and yield subtrees until at most ``down_to`` bytes, or only one string, remain.

        A spilled subtree rejects later inserts, so equal strings are all kept or all spilled.
        """
        node, prefix = self._root, b""
        while child_keys := [
            first_byte for first_byte, child in node.children.items() if child
        ]:
            prefix += node.label
            retained_child = None if node.terminal else node.children[child_keys.pop()]
            for first_byte in child_keys:
                if self.held_bytes <= down_to:
                    return
                subtree, node.children[first_byte] = node.children[first_byte], None
                for content, terminal in _iter_terminals(subtree, prefix):
                    self.held_bytes -= len(content) + _OVERHEAD_BYTES
                    yield content, terminal
            node = retained_child or node


def _split_node(node: _TrieNode, content: bytes, depth: int) -> _TrieNode:
    """Split ``node`` where its label and ``content[depth:]`` diverge, and return the new parent."""
    length = min(len(node.label), len(content) - depth)
    label_bytes = np.frombuffer(node.label, np.uint8, length)
    is_mismatch = label_bytes != np.frombuffer(content, np.uint8, length, depth)
    prefix_len = int(is_mismatch.argmax()) if is_mismatch.any() else length
    parent = _TrieNode(node.label[:prefix_len], children={node.label[prefix_len]: node})
    node.label = node.label[prefix_len:]
    return parent


def _iter_terminals(root: _TrieNode, prefix: bytes) -> Iterator[tuple[bytes, Terminal]]:
    stack = [(root, prefix)]
    while stack:
        node, parent_prefix = stack.pop()
        content = parent_prefix + node.label
        if node.terminal:
            yield content, node.terminal
        stack += [(child, content) for child in node.children.values() if child]
