"""An adaptive radix tree (Leis, Kemper and Neumann, 2013) for the keys of a single task.

Each node branches on one byte and grows its layout as it fills: sorted slots for 4 and then 16
children, a 256-entry index into 48 slots, and finally one slot per byte value. Paths are
compressed, so nodes exist only where keys end or diverge.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class _Layout4:
    __slots__ = ("_bytes", "_slots")
    capacity = 4

    def __init__(self):
        self._bytes, self._slots = bytearray(), [None] * self.capacity

    def __len__(self) -> int:
        return len(self._bytes)

    def get(self, byte: int) -> Node | None:
        index = self._bytes.find(byte)
        return self._slots[index] if index >= 0 else None

    def put(self, byte: int, child: Node) -> None:
        index = bisect_left(self._bytes, byte)
        if byte not in self._bytes:
            self._bytes.insert(index, byte)
            self._slots[index + 1 :] = self._slots[index:-1]
        self._slots[index] = child

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self._bytes, self._slots)


class _Layout16(_Layout4):
    __slots__ = ()
    capacity = 16


class _Layout48:
    __slots__ = ("_index", "_slots")
    capacity = 48

    def __init__(self):
        # Slot 0 is reserved so that an index of 0 means no child.
        self._index, self._slots = bytearray(256), [None]

    def __len__(self) -> int:
        return len(self._slots) - 1

    def get(self, byte: int) -> Node | None:
        return self._slots[self._index[byte]]

    def put(self, byte: int, child: Node) -> None:
        if not self._index[byte]:
            self._index[byte] = len(self._slots)
            self._slots.append(None)
        self._slots[self._index[byte]] = child

    def items(self) -> Iterator[tuple[int, Node]]:
        return (
            (byte, self._slots[slot]) for byte, slot in enumerate(self._index) if slot
        )


class _Layout256:
    __slots__ = ("_slots",)
    capacity = 256

    def __init__(self):
        self._slots = [None] * self.capacity

    def __len__(self) -> int:
        return self.capacity - self._slots.count(None)

    def get(self, byte: int) -> Node | None:
        return self._slots[byte]

    def put(self, byte: int, child: Node) -> None:
        self._slots[byte] = child

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, child) for byte, child in enumerate(self._slots) if child)


_NEXT_LAYOUT = {_Layout4: _Layout16, _Layout16: _Layout48, _Layout48: _Layout256}


class Node:
    """A node for the prefix `key[:depth]`, holding the `value` of any key that ends here."""

    __slots__ = ("depth", "key", "layout", "value")

    def __init__(self, key: bytes, depth: int):
        self.key = key
        self.depth = depth
        self.value = None
        self.layout = None

    def child(self, byte: int) -> Node | None:
        """Return the child for `byte`, or None if there is none."""
        return None if self.layout is None else self.layout.get(byte)

    def children(self) -> list[Node]:
        """Return all children in byte order."""
        return (
            [] if self.layout is None else [child for _, child in self.layout.items()]
        )

    def attach(self, child: Node) -> None:
        """Insert a child or replace the one with the same branch byte, growing the layout if needed."""
        byte = child.key[self.depth]
        if self.layout is None:
            self.layout = _Layout4()
        elif not self.layout.get(byte) and len(self.layout) == self.layout.capacity:
            old_layout, self.layout = self.layout, _NEXT_LAYOUT[type(self.layout)]()
            for entry in old_layout.items():
                self.layout.put(*entry)
        self.layout.put(byte, child)


def find_first_mismatch(
    left: bytes, right: bytes, start: int = 0, stop: int | None = None
) -> int:
    """Return the first differing index from `start`, capped at `stop` and the shorter key's length."""
    stop = min(len(left), len(right), len(left) if stop is None else stop)
    diff_bits = int.from_bytes(left[start:stop], "big") ^ int.from_bytes(
        right[start:stop], "big"
    )
    return stop - (diff_bits.bit_length() + 7) // 8


class RadixTree:
    """A map from byte strings to values. One key may be a prefix of another."""

    def __init__(self):
        self.root = Node(b"", 0)

    def insert(self, key: bytes, value: Any) -> None:
        """Store the value under the key."""
        node = self.root
        while node.depth < len(key):
            child = node.child(key[node.depth])
            if child is None:
                node.attach(child := Node(key, len(key)))
            elif (
                split_depth := find_first_mismatch(
                    key, child.key, node.depth, child.depth
                )
            ) < child.depth:
                old_child, child = child, Node(key, split_depth)
                child.attach(old_child)
                node.attach(child)
            node = child
        node.value = value

    def bottom_up(self) -> Iterator[tuple[Node, Node]]:
        """Iterate over (node, parent) pairs for all non-root nodes, descendants first."""
        edges, stack = [], [self.root]
        while stack:
            parent = stack.pop()
            children = parent.children()
            edges += [(child, parent) for child in children]
            stack += children
        return reversed(edges)
