"""An adaptive radix tree (Leis et al., 2013): an ordered map with byte-string keys.

Each node branches on one byte and stores its children in the smallest of four layouts that fits,
growing to the next when full. Path compression avoids allocating nodes for non-branching bytes.
"""

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class _Node:
    """The node for prefix ``key[:length]``. Bytes past the parent's length are its compressed path."""

    __slots__ = ("key", "length", "value", "children")

    def __init__(self, key: bytes, length: int):
        self.key = key
        self.length = length
        self.value = None
        self.children: Layout | None = None

    def child(self, byte: int) -> "_Node | None":
        return self.children and self.children.get(byte)

    def adopt(self, child: "_Node") -> "_Node":
        """Insert or replace the child at its branching byte, growing the layout if needed."""
        self.children = (self.children or SortedChildren(4)).put(
            child.key[self.length], child
        )
        return child


class SortedChildren:
    """Node4/Node16 layout: parallel arrays of sorted key bytes and up to 4 or 16 children."""

    __slots__ = ("capacity", "_bytes", "_nodes")

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._bytes = bytearray()
        self._nodes = [None] * capacity

    def get(self, byte: int) -> _Node | None:
        return self._nodes[index] if (index := self._bytes.find(byte)) >= 0 else None

    def put(self, byte: int, node: _Node) -> "Layout":
        index = bisect_left(self._bytes, byte)
        if byte not in self._bytes:
            if len(self._bytes) == self.capacity:
                larger_layout = (
                    SortedChildren(16) if self.capacity == 4 else IndexedChildren()
                )
                return _copy_children(self, larger_layout).put(byte, node)
            self._bytes.insert(index, byte)
            self._nodes[index + 1 :] = self._nodes[index:-1]
        self._nodes[index] = node
        return self

    def items(self) -> list[tuple[int, _Node]]:
        return list(zip(self._bytes, self._nodes))


class IndexedChildren:
    """Node48 layout: up to 48 children, with a lookup table from byte to 1-based child slot."""

    __slots__ = ("_numbers", "_nodes")
    capacity = 48

    def __init__(self):
        self._numbers = bytearray(256)
        self._nodes = [None]

    def get(self, byte: int) -> _Node | None:
        return self._nodes[self._numbers[byte]]

    def put(self, byte: int, node: _Node) -> "Layout":
        if self._numbers[byte]:
            self._nodes[self._numbers[byte]] = node
        elif len(self._nodes) > self.capacity:
            return _copy_children(self, DirectChildren()).put(byte, node)
        else:
            self._numbers[byte] = len(self._nodes)
            self._nodes.append(node)
        return self

    def items(self) -> list[tuple[int, _Node]]:
        return [
            (byte, self._nodes[slot]) for byte, slot in enumerate(self._numbers) if slot
        ]


class DirectChildren:
    """Node256 layout: an array of children indexed directly by byte."""

    __slots__ = ("_nodes",)
    capacity = 256

    def __init__(self):
        self._nodes = [None] * self.capacity

    def get(self, byte: int) -> _Node | None:
        return self._nodes[byte]

    def put(self, byte: int, node: _Node) -> "Layout":
        self._nodes[byte] = node
        return self

    def items(self) -> list[tuple[int, _Node]]:
        return [(byte, node) for byte, node in enumerate(self._nodes) if node]


Layout = SortedChildren | IndexedChildren | DirectChildren


class RadixTree:
    """An ordered map whose keys may be empty or prefixes of other keys. Values cannot be None."""

    def __init__(self):
        self.root = _Node(b"", 0)

    def setdefault(self, key: bytes, value: Any) -> Any:
        """Return the value for ``key``, inserting ``value`` if the key is missing."""
        node = self.root
        while node.length < len(key):
            if (child := node.child(key[node.length])) is None:
                child = node.adopt(_Node(key, len(key)))
            elif (
                prefix_length := _common_prefix_length(child, key, node.length)
            ) < child.length:
                split_node = node.adopt(_Node(key, prefix_length))
                split_node.adopt(child)
                child = split_node
            node = child
        if node.value is None:
            node.value = value
        return node.value

    def prefixes(self, stride: int) -> Iterator[tuple[int, bytes, Any]]:
        """Yield every distinct prefix whose length is a multiple of ``stride``, in sorted order.

        Each item is (length, a key with that prefix, the prefix's value or None if it is not a key).
        """
        stack = [(-1, self.root)]
        while stack:
            parent_length, node = stack.pop()
            for length in range(
                (parent_length // stride + 1) * stride, node.length + 1, stride
            ):
                yield length, node.key, node.value if length == node.length else None
            if node.children:
                stack += (
                    (node.length, child) for _, child in reversed(node.children.items())
                )


def _copy_children(source: Layout, target: Layout) -> Layout:
    for byte, node in source.items():
        target.put(byte, node)
    return target


def _common_prefix_length(node: _Node, key: bytes, start: int) -> int:
    """Return the common prefix length of ``key`` and ``node``, assuming a match up to ``start``."""
    if key[start : node.length] == node.key[start : node.length]:
        return node.length
    ends = range(start + 1, node.length + 1)
    return start + bisect_left(
        ends, True, key=lambda end: key[start:end] != node.key[start:end]
    )
