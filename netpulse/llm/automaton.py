"""Regular expressions compiled into byte automata.

Covers what secret rules need: literals, ``\\x20``-style escapes, classes,
groups, ``|``, ``?``, ``*``, ``+``, ``{m}``, ``{m,}`` and ``{m,n}``. Matches are
leftmost, longest and do not overlap.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

_TOKEN = re.compile(r"\\x[0-9a-fA-F]{2}|\\.|\[(?:\\.|[^\]\\])+\]|\{\d+(?:,\d*)?\}|.", re.S)
EVERY_BYTE = (1 << 256) - 1


def _byte(token: str) -> int:
    return int(token[2:], 16) if token[:2] == "\\x" and len(token) == 4 else ord(token[-1])


def _class(token: str) -> int:
    """The bytes of ``[...]`` as a bit set."""
    items = re.findall(r"\\x[0-9a-fA-F]{2}|\\.|.", token[1:-1], re.S)
    negated = items[0] == "^"
    found, i = 0, int(negated)
    while i < len(items):
        low = high = _byte(items[i])
        if i + 2 < len(items) and items[i + 1] == "-":
            high, i = _byte(items[i + 2]), i + 2
        found |= sum(1 << b for b in range(low, high + 1))
        i += 1
    return EVERY_BYTE ^ found if negated else found


class _Nfa:
    """States with byte moves and free moves, built from one or more patterns."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[tuple[int, int] | None] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, pattern: str, ignore_case: bool, backwards: bool) -> tuple[int, int]:
        """The first and last state of ``pattern``, read backwards if asked."""
        tokens = _TOKEN.findall(pattern)
        at = 0

        def either() -> list:
            nonlocal at
            options = [[]]
            while at < len(tokens) and tokens[at] != ")":
                token = tokens[at]
                at += 1
                if token == "|":
                    options.append([])
                    continue
                if token == "(":
                    item = either()
                    at += 1
                elif token[0] == "[" and len(token) > 1:
                    item = _class(token)
                else:
                    item = 1 << _byte(token)
                low = high = 1
                if at < len(tokens) and (tokens[at] in "?*+" or re.fullmatch(r"\{\d.*\}", tokens[at])):
                    times = tokens[at]
                    at += 1
                    if times[0] == "{":
                        first, comma, last = times[1:-1].partition(",")
                        low, high = int(first), int(last) if last else None if comma else int(first)
                    else:
                        low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}[times]
                options[-1].append((item, low, high))
            return options

        def single(item, start: int) -> int:
            end = self.state()
            if isinstance(item, int):
                if ignore_case:
                    letters = sum(1 << b for b in range(97, 123))
                    item |= (item & letters) >> 32 | (item & (letters >> 32)) << 32
                self.moves[start] = item, end
                return end
            for option in item:
                here = self.state()
                self.free[start].append(here)
                for part, low, high in option[::-1] if backwards else option:
                    for _ in range(low):
                        here = single(part, here)
                    if high is None:
                        loop = self.state()
                        self.free[here].append(loop)
                        here = self.state()
                        self.free[loop].append(here)
                        inner = self.state()
                        self.free[loop].append(inner)
                        self.free[single(part, inner)].append(loop)
                    else:
                        skip = [here]
                        for _ in range(high - low):
                            here = single(part, here)
                            skip.append(here)
                        here = self.state()
                        for x in skip:
                            self.free[x].append(here)
                self.free[here].append(end)
            return end

        start = self.state()
        return start, single(either(), start)


@dataclass(frozen=True)
class Automaton:
    """A minimal deterministic automaton as plain arrays.

    ``classes`` maps each byte to a column of ``moves``; ``accepts`` has, for
    each state, a bit for every pattern that ends there. State 0 begins.
    """

    classes: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    def rows(self) -> list:
        """The first state as a list of 256 following states, then its accept bits.

        Each following state is such a list itself, so a scan is one list
        look-up per byte. A state that cannot lead to a match is None at 257.
        """
        n = len(self.moves)
        rows: list[list] = [[] for _ in range(n)]
        alive = self.accepts != 0
        while (more := alive | alive[self.moves].any(axis=1)).sum() > alive.sum():
            alive = more
        for row, follow, accept, live in zip(rows, self.moves[:, self.classes].tolist(), self.accepts.tolist(), alive.tolist(), strict=True):
            row.extend(rows[k] for k in follow)
            row += [accept, live]
        return rows[0]


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool = True, backwards: bool = False) -> Automaton:
    """One automaton for all ``(pattern, ignore_case)``.

    With ``anywhere``, matches may begin at any byte; otherwise only at the
    first. Subset construction over classes of equivalent bytes, then merging
    of states that no input tells apart.
    """
    nfa = _Nfa()
    ends, starts = {}, []
    for k, (pattern, ignore_case) in enumerate(patterns):
        start, end = nfa.add(pattern, ignore_case, backwards)
        starts.append(start)
        ends[end] = 1 << k

    sets = {move[0] for move in nfa.moves if move}
    kinds = [tuple(s >> b & 1 for s in sets) for b in range(256)]
    columns = {kind: k for k, kind in enumerate(dict.fromkeys(kinds))}
    classes = np.array([columns[kind] for kind in kinds])
    example = [kinds.index(kind) for kind in columns]

    def reached(first: int) -> int:
        """The states that free moves lead to, as a bit set; only those that matter later."""
        seen, todo = {first}, [first]
        while todo:
            for x in nfa.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return sum(1 << x for x in seen if nfa.moves[x] or x in ends)

    begin = 0
    for start in starts:
        begin |= reached(start)
    again = begin if anywhere else 0
    after = {}
    for x, move in enumerate(nfa.moves):
        if move:
            to = reached(move[1])
            after[x] = [(c, to) for c, b in enumerate(example) if move[0] >> b & 1]
    number, order, moves = {begin: 0}, [begin], []
    for states in order:
        row = [again] * len(example)
        while states:
            low = states & -states
            for c, to in after.get(low.bit_length() - 1, ()):
                row[c] |= to
            states ^= low
        for to in row:
            if to not in number:
                number[to] = len(order)
                order.append(to)
        moves.append([number[to] for to in row])
    table = np.array(moves)
    accepts = np.array([sum(bit for x, bit in ends.items() if states >> x & 1) for states in order])

    group = np.unique(accepts, return_inverse=True)[1]
    factors = np.random.default_rng(1).integers(1, 1 << 63, table.shape[1] + 1, dtype=np.uint64) | np.uint64(1)
    while True:  # a state's own group and those it leads to, as one 64-bit number
        ways = np.column_stack((group, group[table])).astype(np.uint64) @ factors
        finer = np.unique(ways, return_inverse=True)[1]
        if finer.max() == group.max():
            break
        group = finer
    first = np.unique(group, return_index=True)[1]
    rank = np.argsort(np.argsort(first))
    keep = np.sort(first)
    return Automaton(classes, rank[group][table[keep]], accepts[keep])


def longest_match(row: list, data: bytes, start: int) -> int:
    """Where the longest match from ``start`` ends, or -1; ``row`` begins an anchored automaton."""
    end = start if row[256] else -1
    for at in range(start, len(data)):
        row = row[data[at]]
        if row[256]:
            end = at + 1
        elif not row[257]:
            break
    return end


def match_starts(row: list, data: bytes) -> list[int]:
    """Where matches can begin, in order; ``row`` begins the backwards automaton."""
    found = []
    for at in range(len(data) - 1, -1, -1):
        row = row[data[at]]
        if row[256]:
            found.append(at)
    return found[::-1]
