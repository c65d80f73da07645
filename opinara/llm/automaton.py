"""Suffix automata: the smallest machines that recognise every substring of a sequence."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from dataclasses import dataclass, field


@dataclass
class SuffixAutomaton:
    """State 0 is the start. ``length`` is the longest string of a state, ``end`` where one
    occurrence of it ends, and ``link`` the state of its longest suffix in another state."""

    steps: list[dict] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    end: list[int] = field(default_factory=lambda: [0])

    def _add(self, steps: dict, link: int, length: int, end: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        self.end.append(end)
        return len(self.steps) - 1


def suffix_automaton(sequence: Iterable[Hashable]) -> SuffixAutomaton:
    """Build the automaton one symbol at a time."""
    a = SuffixAutomaton()
    last = 0
    for at, c in enumerate(sequence):
        new = a._add({}, 0, a.length[last] + 1, at + 1)
        p = last
        while p >= 0 and c not in a.steps[p]:
            a.steps[p][c] = new
            p = a.link[p]
        if p >= 0:
            q = a.steps[p][c]
            if a.length[q] == a.length[p] + 1:
                a.link[new] = q
            else:
                copy = a._add(dict(a.steps[q]), a.link[q], a.length[p] + 1, a.end[q])
                while p >= 0 and a.steps[p].get(c) == q:
                    a.steps[p][c] = copy
                    p = a.link[p]
                a.link[q] = a.link[new] = copy
        last = new
    return a
