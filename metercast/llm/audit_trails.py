"""Minimum-cost path search over a sequence of steps, breaking ties by lexicographic trail order.

A trail is the sequence of symbols emitted along a path. Copying and comparing whole trails would
take time quadratic in their length, so each trail stores its last symbol and a pointer to its
parent, and all candidates share their common prefixes.
"""

from collections.abc import Hashable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

# The rolling hash is a polynomial in BASE, modulo a Mersenne prime.
BASE = 1_000_003
MODULUS = 2**61 - 1


class Trail:
    """An immutable sequence of integer symbols, with ancestor pointers for binary lifting.

    ``ancestors[k]`` is the trail without its last 2**k symbols.
    """

    __slots__ = ("ancestors", "digest", "length", "letter")

    def __init__(self, before: "Trail | None" = None, letter: int = 0):
        self.letter = letter
        self.length = 0
        self.digest = 0
        self.ancestors = []
        if before is not None:
            self.length = before.length + 1
            self.digest = (before.digest * BASE + letter) % MODULUS
            self.ancestors.append(before)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def letters(self) -> list[int]:
        """Return the trail's symbols as a list, from first to last."""
        node, reversed_symbols = self, []
        while node.length:
            reversed_symbols.append(node.letter)
            node = node.ancestors[0]
        return reversed_symbols[::-1]

    def prefix(self, length: int) -> "Trail":
        """Return the prefix of ``length`` symbols, or the whole trail if it is shorter."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: "Trail") -> bool:
        """Compare lexicographically by finding the longest common prefix in logarithmic time.

        Equal digests may be a hash collision, so a common prefix is only confirmed when both trails
        share the same node. Otherwise, fall back to comparing the full symbol sequences.
        """
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        if left is right:
            return self.length < other.length
        if left.digest != right.digest:
            for level in reversed(range(len(left.ancestors))):
                if level < len(left.ancestors):
                    left_ancestor = left.ancestors[level]
                    right_ancestor = right.ancestors[level]
                    if left_ancestor.digest != right_ancestor.digest:
                        left, right = left_ancestor, right_ancestor
            if left.ancestors[0] is right.ancestors[0]:
                return left.letter < right.letter
        return self.letters() < other.letters()


class Transition(NamedTuple):
    """A weighted edge between two states, with the symbols it appends to the trail."""

    source: Hashable
    target: Hashable
    cost: int
    letters: Sequence[int]


def find_min_cost_paths(
    steps: Iterable[Iterable[Transition]], start: Hashable
) -> dict[Hashable, tuple[int, Trail]]:
    """Return the minimum cost and its trail for each state reachable with one transition per step.

    The symbol sequences of transitions with the same step and source must be prefix-free. An
    optimal path then always extends an optimal path, so one trail per state is enough.
    """
    paths = {start: (0, Trail())}
    for transitions in steps:
        candidates = [
            (paths[t.source][0] + t.cost, t) for t in transitions if t.source in paths
        ]
        next_paths = {}
        for cost, transition in sorted(candidates):
            best = next_paths.get(transition.target)
            if best is None or cost == best[0]:
                trail = reduce(Trail, transition.letters, paths[transition.source][1])
                if best is None or trail < best[1]:
                    next_paths[transition.target] = cost, trail
        paths = next_paths
    return paths
