"""An adaptive radix tree over byte keys.

A node's children are found by the next byte.  Its layout grows with their number: short sorted lists for up
to 4 and up to 16 children, an index of 256 places into a list for up to 48, and one place for each byte beyond.
Bytes that all keys below a node share are kept in the node itself (path compression).
"""

from __future__ import annotations

from collections.abc import Iterator


class Sorted:
    """Children in the order of their bytes, found by a search of the few bytes."""

    __slots__ = ("below", "marks", "room")

    def __init__(self, room: int = 4) -> None:
        self.room, self.marks, self.below = room, bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.marks.find(byte)
        return self.below[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> Sorted | Indexed:
        at = self.marks.find(byte)
        if at >= 0:
            self.below[at] = node
            return self
        if len(self.marks) == self.room:
            return (Sorted(16) if self.room == 4 else Indexed()).filled(self).put(byte, node)
        at = sum(m < byte for m in self.marks)
        self.marks.insert(at, byte)
        self.below.insert(at, node)
        return self

    def filled(self, smaller: Sorted) -> Sorted:
        self.marks, self.below = smaller.marks, smaller.below
        return self

    def nodes(self) -> Iterator[Node]:
        return iter(self.below)


class Indexed:
    """Up to 48 children in a list, with their places by byte; 0 stands for none."""

    __slots__ = ("below", "places")

    def __init__(self) -> None:
        self.places, self.below = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        return self.below[self.places[byte] - 1] if self.places[byte] else None

    def put(self, byte: int, node: Node) -> Indexed | Full:
        if self.places[byte]:
            self.below[self.places[byte] - 1] = node
        elif len(self.below) == 48:
            return Full(self).put(byte, node)
        else:
            self.below.append(node)
            self.places[byte] = len(self.below)
        return self

    def filled(self, smaller: Sorted) -> Indexed:
        for byte, node in zip(smaller.marks, smaller.below):
            self.put(byte, node)
        return self

    def nodes(self) -> Iterator[Node]:
        return (self.below[p - 1] for p in self.places if p)


class Full:
    """A place for each byte."""

    __slots__ = ("below",)

    def __init__(self, smaller: Indexed) -> None:
        self.below = [smaller.get(byte) for byte in range(256)]

    def get(self, byte: int) -> Node | None:
        return self.below[byte]

    def put(self, byte: int, node: Node) -> Full:
        self.below[byte] = node
        return self

    def nodes(self) -> Iterator[Node]:
        return (n for n in self.below if n is not None)


class Node:
    """Bytes that all keys below share, the value of the key that ends here, and the children."""

    __slots__ = ("children", "skip", "value")

    def __init__(self, skip: bytes = b"", value: object = None) -> None:
        self.skip, self.value, self.children = skip, value, Sorted()


def _shared(a: bytes, b: bytes) -> int:
    """Number of leading bytes that both have in common."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differing.bit_length() + 7) // 8


def insert(root: Node, key: bytes, value: object) -> None:
    """Add a key below ``root``; a key that is there already gets the new value."""
    node, at = root, 0
    while True:
        if key.startswith(node.skip, at):
            at += len(node.skip)
        else:
            shared = _shared(node.skip, key[at:at + len(node.skip)])
            lower = Node(node.skip[shared + 1:], node.value)
            lower.children = node.children
            node.children = Sorted().put(node.skip[shared], lower)
            node.skip, node.value = node.skip[:shared], None
            at += shared
        if at == len(key):
            node.value = value
            return
        following = node.children.get(key[at])
        if following is None:
            node.children = node.children.put(key[at], Node(key[at + 1:], value))
            return
        node, at = following, at + 1


def walk(root: Node) -> list[tuple[Node, int, bytes]]:
    """Every node with the place of its parent in the list (-1 for none) and its whole path, parents first,
    children in the order of their bytes."""
    found, waiting = [], [(root, -1, root.skip)]
    while waiting:
        node, parent, path = waiting.pop()
        place = len(found)
        found.append((node, parent, path))
        below = [(byte, node.children.get(byte)) for byte in range(256)] if not isinstance(node.children, Sorted) \
            else zip(node.children.marks, node.children.below)
        waiting += [(child, place, path + bytes([byte]) + child.skip) for byte, child in reversed(list(below)) if child]
    return found
