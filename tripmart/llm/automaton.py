"""One deterministic automaton for many secret patterns.

A rule is a head (a small regular expression: literals, [classes], groups with
alternatives, and ? * +) followed by a value, a run of characters of one class.
All rules are compiled together by subset construction, states that behave alike
are merged, and text is read once, byte by byte, through one transition array.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Rule:
    """A kind of secret: head, then at least ``least`` characters of the class ``value``.

    A match takes all value characters that follow, and the search for the same
    kind goes on behind it, also when the value is too short to report.
    """

    kind: str
    head: str
    value: str
    least: int


class Heads:
    """States of the rules' heads as a graph; an edge holds the bytes it accepts, or none for a free move."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.by_byte: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.by_byte.append(None)
        return len(self.free) - 1

    def add(self, pattern: str) -> tuple[int, int]:
        """Add a head; returns its first and last state."""
        first, last, rest = self._choices(pattern)
        if rest:
            raise ValueError(f"unbalanced pattern: {pattern!r}")
        return first, last

    def _choices(self, text: str) -> tuple[int, int, str]:
        first, last = self.state(), self.state()
        while True:
            begin, end, text = self._sequence(text)
            self.free[first].append(begin)
            self.free[end].append(last)
            if not text.startswith("|"):
                return first, last, text
            text = text[1:]

    def _sequence(self, text: str) -> tuple[int, int, str]:
        first = last = self.state()
        while text and text[0] not in "|)":
            begin, end, text = self._item(text)
            if text[:1] in ("?", "*", "+"):
                if text[0] != "+":
                    self.free[begin].append(end)
                if text[0] != "?":
                    self.free[end].append(begin)
                text = text[1:]
            self.free[last].append(begin)
            last = self.state()
            self.free[end].append(last)
        return first, last, text

    def _item(self, text: str) -> tuple[int, int, str]:
        if text[0] == "(":
            begin, end, text = self._choices(text[1:])
            return begin, end, text[1:]
        close = text.index("]") + 1 if text[0] == "[" else 1
        begin, end = self.state(), self.state()
        self.by_byte[begin] = (characters(text[:close]), end)
        return begin, end, text[close:]

    def closed(self, states: set[int]) -> frozenset[int]:
        """The states and all that free moves lead to."""
        found, open_ = set(states), list(states)
        while open_:
            for state in self.free[open_.pop()]:
                if state not in found:
                    found.add(state)
                    open_.append(state)
        return frozenset(found)

    def step(self, states: frozenset[int], byte: int) -> frozenset[int]:
        moves = (self.by_byte[state] for state in states)
        return self.closed({move[1] for move in moves if move and byte in move[0]})


def characters(pattern: str) -> frozenset[int]:
    """The bytes of one character or of a class such as [A-Za-z0-9_-] (a last dash is itself)."""
    if len(pattern) == 1:
        return frozenset(pattern.encode("latin-1"))
    inside, found, i = pattern[1:-1], set(), 0
    while i < len(inside):
        if inside[i + 1 : i + 2] == "-" and i + 2 < len(inside):
            found.update(range(ord(inside[i]), ord(inside[i + 2]) + 1))
            i += 3
        else:
            found.add(ord(inside[i]))
            i += 1
    return frozenset(found)


class Scanner:
    """The compiled rules. ``table[state * width + class of byte]`` is the next state times width."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.heads = Heads()
        self.ends = [self.heads.add(rule.head) for rule in rules]
        self.starts = [self.heads.closed({first}) for first, _ in self.ends]
        self.values = [characters(rule.value) for rule in rules]
        # A rule without a head would report at every letter, so its states count up to the least length.
        self.counted = [1 if rule.head else rule.least for rule in rules]
        self.backward = [self._reversed(i) for i in range(len(rules))]
        self._compile()

    def _move(self, rule: int, state: frozenset[int] | int, byte: int) -> frozenset[int] | int:
        """A rule's state is the set of head states in play, or the number of value characters so far."""
        if isinstance(state, int):
            if byte in self.values[rule]:
                return min(state + 1, self.counted[rule])
            state = self.starts[rule]
        if self.ends[rule][1] in state and byte in self.values[rule]:
            return 1
        return self.heads.step(state, byte) | self.starts[rule]

    def _compile(self) -> None:
        behaviour = [
            tuple(byte in move[0] for move in self.heads.by_byte if move) + tuple(byte in v for v in self.values)
            for byte in range(256)
        ]
        kinds = {b: i for i, b in enumerate(dict.fromkeys(behaviour))}
        samples = [behaviour.index(b) for b in kinds]
        states = {tuple(self.starts): 0}
        rows: list[list[int]] = []
        for state in iter_growing(states):
            after = [tuple(self._move(i, s, byte) for i, s in enumerate(state)) for byte in samples]
            rows.append([states.setdefault(s, len(states)) for s in after])
        reports = [sum(1 << i for i, s in enumerate(state) if s == self.counted[i]) for state in states]
        table, masks = minimised(np.array(rows), np.array(reports))
        order = np.argsort(masks != 0, kind="stable")  # quiet states first: one comparison tells them apart
        place = np.argsort(order)
        width = len(samples)
        self.start = int(place[0]) * width
        self.table = (place[table[order]] * width).ravel().tolist()
        self.reporting = int((masks == 0).sum()) * width
        self.masks = {int(place[i]) * width: int(m) for i, m in enumerate(masks) if m}
        self.classes = bytes(kinds[b] for b in behaviour)

    def _reversed(self, rule: int) -> list[tuple[frozenset[int], int, int]]:
        return [(move[0], move[1], state) for state, move in enumerate(self.heads.by_byte) if move]

    def _head_start(self, rule: int, text: bytes, value_start: int, floor: int) -> int:
        """Where the head that ends at value_start began: the farthest place back, not before floor."""
        best, at = value_start, value_start
        into: dict[int, list[int]] = {}
        for state, others in enumerate(self.heads.free):
            for other in others:
                into.setdefault(other, []).append(state)

        def closed(states: set[int]) -> set[int]:
            open_ = list(states)
            while open_:
                for state in into.get(open_.pop(), ()):
                    if state not in states:
                        states.add(state)
                        open_.append(state)
            return states

        first, last = self.ends[rule]
        states = closed({last})
        while states:
            if first in states:
                best = at
            at -= 1
            if at < floor:
                break
            states = closed({s for accepted, end, s in self.backward[rule] if end in states and text[at] in accepted})
        return best

    def spans(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, end, rule number) of every reported match, in byte offsets, by start and then rule."""
        table, reporting, state, active = self.table, self.reporting, self.start, 0
        begun, floors, found = [0] * len(self.rules), [0] * len(self.rules), []
        for i, kind in enumerate(text.translate(self.classes) + self.classes[:1]):
            state = table[state + kind]
            if state >= reporting or active:
                now = self.masks.get(state, 0) if i < len(text) else 0
                for rule in range(len(self.rules)) if now != active else ():
                    bit = 1 << rule
                    if now & bit and not active & bit:
                        begun[rule] = i + 1 - self.counted[rule]
                    elif active & bit and not now & bit:
                        if i - begun[rule] >= self.rules[rule].least:
                            start = self._head_start(rule, text, begun[rule], floors[rule])
                            found.append((start, i, rule))
                        floors[rule] = i
                active = now
        return sorted(found, key=lambda span: (span[0], span[2]))


def iter_growing(states: dict) -> Iterator:
    """The keys of a dictionary that grows while it is read."""
    done = 0
    while done < len(states):
        for state in list(states)[done:]:
            done += 1
            yield state


def minimised(table: np.ndarray, outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states with equal outputs now and after any input; state 0 stays first."""
    groups = np.unique(outputs, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == groups.max():
            break
        groups = finer
    _, first = np.unique(groups, return_index=True)
    order = np.argsort(first)
    rename = np.argsort(order)
    return rename[groups[table[first[order]]]], outputs[first[order]]
