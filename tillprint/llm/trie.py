"""A Patricia trie of byte strings that can spill one subtree at a time."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from tillprint.runtime.parallel import register_pickle_by_value

_NODE_BYTES = 400


class _Node:
    __slots__ = ("children", "label", "terminal")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.terminal = None


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the common prefix, derived from the highest differing bit."""
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


class PatriciaTrie:
    """Maps non-empty byte strings to values. Each edge label holds all bytes up to the next branch point."""

    def __init__(self):
        self._root = _Node(b"")
        self._subtree_bytes: Counter[int] = Counter()
        self.n_bytes = 0

    def insert(self, key: bytes, value):
        """Store ``value`` if ``key`` is absent, and return the value stored for ``key``."""
        node = self._root
        depth = 0
        added_bytes = _NODE_BYTES
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                added_bytes += len(child.label)
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                split_node = _Node(child.label[:prefix_length])
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
                child = split_node
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        self._subtree_bytes[key[0]] += added_bytes
        self.n_bytes += added_bytes
        if node.terminal is None:
            node.terminal = value
        return node.terminal

    def spill(self, target_bytes: int = 0) -> Iterator[tuple[bytes, object]]:
        """Evict the root's largest subtrees until the trie fits in ``target_bytes``, yielding their keys and values."""
        while self.n_bytes > target_bytes:
            ((first_byte, _),) = self._subtree_bytes.most_common(1)
            self.n_bytes -= self._subtree_bytes.pop(first_byte)
            stack = [(b"", self._root.children.pop(first_byte))]
            while stack:
                prefix, node = stack.pop()
                key = prefix + node.label
                if node.terminal is not None:
                    yield key, node.terminal
                stack.extend((key, child) for child in node.children.values())


register_pickle_by_value(__name__)
