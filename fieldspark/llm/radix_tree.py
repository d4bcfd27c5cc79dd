"""An adaptive radix tree over byte strings.

Nodes change their layout as they fill: up to 4 and up to 16 children lie beside
their sorted branch bytes, up to 48 behind an index of all byte values, and more
in a table of 256.  Bytes without a branch are kept in the node below them
(path compression).  A key may be the start of another.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

#: Children that each layout holds: sorted, sorted, indexed, direct.
SIZES = (4, 16, 48, 256)
NONE = 255


class Node:
    __slots__ = ("path", "value", "size", "labels", "below", "count")

    def __init__(self, path: bytes, value: object = None):
        self.path, self.value = path, value
        self.size, self.labels, self.below, self.count = SIZES[0], bytearray(), [], 0

    def get(self, byte: int) -> Node | None:
        if self.size == 256:
            return self.below[byte]
        if self.size == 48:
            at = self.labels[byte]
            return None if at == NONE else self.below[at]
        at = bisect_left(self.labels, byte)
        return self.below[at] if at < self.count and self.labels[at] == byte else None

    def put(self, byte: int, child: Node) -> None:
        """Set the child behind a byte, moving to the next layout when full."""
        known = self.get(byte) is not None
        if self.count == self.size and not known:
            self.grow()
        if self.size == 256:
            self.below[byte] = child
        elif self.size == 48:
            if known:
                self.below[self.labels[byte]] = child
            else:
                self.labels[byte] = self.count
                self.below.append(child)
        else:
            at = bisect_left(self.labels, byte)
            if known:
                self.below[at] = child
            else:
                self.labels.insert(at, byte)
                self.below.insert(at, child)
        self.count += not known

    def grow(self) -> None:
        children = list(self.children())
        self.size = SIZES[SIZES.index(self.size) + 1]
        if self.size == 48:
            self.labels = bytearray([NONE]) * 256
            for at, (byte, _) in enumerate(children):
                self.labels[byte] = at
            self.below = [child for _, child in children]
        elif self.size == 256:
            self.labels, self.below = bytearray(), [None] * 256
            for byte, child in children:
                self.below[byte] = child

    def children(self) -> Iterator[tuple[int, Node]]:
        """Branch bytes and children in ascending order."""
        if self.size == 256:
            yield from ((byte, child) for byte, child in enumerate(self.below) if child is not None)
        elif self.size == 48:
            yield from ((byte, self.below[at]) for byte, at in enumerate(self.labels) if at != NONE)
        else:
            yield from zip(self.labels, self.below)


def shared_length(a: bytes, b: bytes) -> int:
    """Bytes that two strings have in common from the start."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


class RadixTree:
    def __init__(self):
        self.root = Node(b"")

    def insert(self, key: bytes, value: object) -> None:
        node, above, branch, at = self.root, None, 0, 0
        while True:
            same = shared_length(node.path, key[at: at + len(node.path)])
            if same < len(node.path):  # the key leaves inside the path: branch there
                fork = Node(node.path[:same])
                fork.put(node.path[same], node)
                node.path = node.path[same + 1:]
                if above is None:
                    self.root = fork
                else:
                    above.put(branch, fork)
                node = fork
            at += same
            if at == len(key):
                node.value = value
                return
            below = node.get(key[at])
            if below is None:
                node.put(key[at], Node(key[at + 1:], value))
                return
            node, above, branch, at = below, node, key[at], at + 1

    def bottom_up(self) -> Iterator[tuple[Node, int, list[Node]]]:
        """Every node after its children, with the depth in bytes at which its path
        starts; without recursion, so keys may be of any length."""
        todo = [(self.root, 0, False)]
        while todo:
            node, start, done = todo.pop()
            below = [child for _, child in node.children()]
            if done or not below:
                yield node, start, below
            else:
                todo.append((node, start, True))
                todo += [(child, start + len(node.path) + 1, False) for child in reversed(below)]
