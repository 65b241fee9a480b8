"""Cheapest edits that bring sequences of conversation turns into order, shared through a grammar.

A turn is one symbol: who speaks, and what is wrong with it.  The effect of any run
of turns is a min-plus matrix: for each pair of states before and after it, the
lowest cost and the edits that reach it.  Matrices multiply, so a run of turns that
occurs in many conversations is worked out once.  Re-Pair finds such runs: it
replaces the most frequent pair of neighbouring symbols by a new one, again and
again, over all sequences at a time.

Edits are letters: K keeps a turn, R gives it the role that fits, D deletes it and I
inserts an empty turn.  Long edit strings are ropes: pairs of shorter ones, which
rules share and which are written out only at the end.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

#: Who speaks, by the first letter of the role; anyone else is OTHER.
ROLES, OTHER = "sua", 3
#: What is wrong with a turn.  Blank and repeated turns must go; an unfinished one may stay at a price.
CLEAN, BLANK, REPEATED, UNFINISHED = range(4)
RELABEL, DELETE, INSERT, KEEP_UNFINISHED = 1, 2, 5, 5

# States by what was said last: nothing, system, user, assistant.  A conversation may end after nothing or an assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_ENDS = (_NOTHING, _ASSISTANT)
# Ropes up to this length are plain strings.
_PLAIN = 256
# A pair gets a rule while it makes up at least this share of all symbols, so the work stays in proportion.
_LEAST_SHARE = 1 / 1000

Rope = str | tuple  # (length, left, right)
Cell = tuple[int, Rope] | None
Matrix = list[list[Cell]]


def symbol(role: int, fault: int) -> int:
    """The symbol of a turn."""
    return role * 4 + fault


def next_role(state: int) -> int:
    """Who has to speak after ``state`` if it is not the system: 1 for the user, 2 for the assistant."""
    return 2 if state == _USER else 1


def _length(rope: Rope) -> int:
    return len(rope) if isinstance(rope, str) else rope[0]


def _joined(left: Rope, right: Rope) -> Rope:
    if not left or not right:
        return left or right
    length = _length(left) + _length(right)
    return left + right if length <= _PLAIN and isinstance(left, str) and isinstance(right, str) else (length, left, right)


def _pieces(rope: Rope) -> Iterator[str]:
    open_parts = [rope]
    while open_parts:
        part = open_parts.pop()
        if isinstance(part, str):
            yield part
        else:
            open_parts += [part[2], part[1]]


def _before(one: Rope, other: Rope) -> bool:
    """Whether ``one`` comes first in ASCII order."""
    if isinstance(one, str) and isinstance(other, str):
        return one < other
    left, right = _pieces(one), _pieces(other)
    a = b = ""
    while True:
        a, b = a or next(left, ""), b or next(right, "")
        size = min(len(a), len(b))
        if not size or a[:size] != b[:size]:
            return a < b
        a, b = a[size:], b[size:]


def _better(one: Cell, other: Cell) -> Cell:
    """The cheaper of two cells; at the same cost, the one whose edits come first in ASCII order."""
    if one is None or other is None:
        return one or other
    if one[0] != other[0]:
        return one if one[0] < other[0] else other
    return one if _before(one[1], other[1]) else other


def _times(left: Matrix, right: Matrix) -> Matrix:
    product: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        for middle, first in enumerate(left[start]):
            for end, second in enumerate(right[middle]):
                if first and second:
                    both = first[0] + second[0], _joined(first[1], second[1])
                    product[start][end] = _better(product[start][end], both)
    return product


@cache
def _inserts() -> Matrix:
    """Up to two inserted turns; more would lead back to the same states."""
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for count in range(3):
            matrix[start][state] = _better(matrix[start][state], (count * INSERT, "I" * count))
            state = next_role(state) + 1
    return matrix


@cache
def turn_matrix(code: int) -> Matrix:
    """What one turn can do, with turns inserted before it."""
    role, fault = divmod(code, 4)
    edits: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        edits[state][state] = (DELETE, "D")
        if fault in (BLANK, REPEATED):
            continue
        price, fitting = KEEP_UNFINISHED * (fault == UNFINISHED), next_role(state)
        options = [(fitting, (price + RELABEL, "R"))]
        if role == fitting or (role == 0 and state == _NOTHING):
            options.append((role, (price, "K")))
        for said, cell in options:
            edits[state][said + 1] = _better(edits[state][said + 1], cell)
    return _times(_inserts(), edits)


def grammar(sequences: Sequence[bytes]) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair rules over all sequences, and each sequence written with them.

    Rule ``i`` is symbol ``16 + i``; its two parts are turns or earlier rules.
    """
    gap = -1
    data = np.concatenate([np.append(np.frombuffer(one, np.uint8).astype(np.int64), gap) for one in sequences])
    rules: list[tuple[int, int]] = []
    while len(data) > 1:
        base = 16 + len(rules)
        pairs = np.where((data[:-1] == gap) | (data[1:] == gap), -1, data[:-1] * base + data[1:])
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        if not len(found) or counts.max() < max(2, _LEAST_SHARE * len(data)):
            break
        pair = found[counts.argmax()]
        at = np.flatnonzero(pairs == pair)
        # In a run such as "aaaa" every second place is taken.
        first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
        at = at[(at - first) % 2 == 0]
        rules.append((int(pair) // base, int(pair) % base))
        data[at] = base
        data = np.delete(data, at + 1)
    ends = np.flatnonzero(data == gap)
    return rules, [part[:-1] for part in np.split(data, ends + 1)[:-1]]


def cheapest_edits(sequences: Sequence[bytes]) -> list[tuple[int, str]]:
    """For each sequence of turn symbols, the lowest cost of putting it in order, and the edits.

    In order is an optional system turn and then user and assistant in turn, ending
    with the assistant, or nothing at all.  Among equally cheap edits the first in
    ASCII order counts.
    """
    if not sequences:
        return []
    rules, written = grammar(sequences)
    matrices = {code: turn_matrix(code) for code in range(16)}
    for i, (left, right) in enumerate(rules):
        matrices[16 + i] = _times(matrices[left], matrices[right])
    solved = []
    for part in written:
        # Halves are multiplied first, so that edits of similar length are compared.
        level = [matrices[int(code)] for code in part]
        while len(level) > 1:
            level = [_times(*level[i:i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
        last = _times(level[0], _inserts()) if level else _inserts()
        best: Cell = None
        for end in _ENDS:
            best = _better(best, last[_NOTHING][end])
        solved.append((best[0], "".join(_pieces(best[1]))))
    return solved
