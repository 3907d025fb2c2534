"""Suffix arrays in linear time, by grouping suffixes under their Lyndon prefixes.

The construction is the one of Uwe Baier, "Linear-time Suffix Sorting" (CPM
2016).  First, suffixes are grouped by their longest Lyndon prefix, going
through the groups in descending order and following each suffix to the
nearest smaller one before it.  Then one pass over the growing suffix array
puts every group in order.  No step renames symbols or recurses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import numpy as np


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions of all suffixes of ``symbols`` in lexicographic order."""
    n = len(symbols)
    if n == 0:
        return []
    group, members, below, above, size = _by_first_symbol(symbols)
    previous = [-1] * n
    # free[i + 1] leads to the nearest position <= i whose group is still to come.
    free = list(range(n + 1))
    processed: list[list[int]] = []
    current = below[0]
    while current:
        own = members[current]
        if len(own) != size[current]:
            own = members[current] = [i for i in own if group[i] == current]
        processed.append(own)
        for i in own:
            free[i + 1] = i
        tops = []
        for i in own:
            top = free[i]
            while free[top] != top:
                free[top] = top = free[free[top]]
            free[i + 1] = top
            previous[i] = top - 1
            if top:
                tops.append(top - 1)
        if len(tops) == 1:
            # The usual case, without the bookkeeping of several pointers.
            i = tops[0]
            old = group[i]
            if size[old] > 1:
                size[old] -= 1
                group[i] = new = len(members)
                members.append(tops)
                size.append(1)
                higher = above[old]
                below.append(old)
                above.append(higher)
                below[higher] = above[old] = new
        elif tops:
            _promote(tops, group, members, below, above, size)
        current = below[current]
    return _in_order(n, processed, group, previous)


def _by_first_symbol(symbols):
    """Groups by first symbol as a list linked from the highest (after 0) to the lowest."""
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        by_symbol.setdefault(symbol, []).append(i)
    group, members, below, above = [0] * len(symbols), [[]], [0], [0]
    for number, symbol in enumerate(sorted(by_symbol, reverse=True), 1):
        members.append(by_symbol[symbol])
        for i in by_symbol[symbol]:
            group[i] = number
        below[number - 1] = number
        below.append(0)
        above.append(number - 1)
    return group, members, below, above, [len(x) for x in members]


def _promote(tops, group, members, below, above, size):
    """Lift the suffixes pointed to above the rest of their groups, those with more pointers higher."""
    split: dict[tuple[int, int], list[int]] = {}
    for i, times in Counter(tops).items():
        old = group[i]
        if size[old] > 1:
            split.setdefault((-times, old), []).append(i)
    for key in sorted(split) if len(split) > 1 else split:
        old, lifted = key[1], split[key]
        if len(lifted) == size[old]:
            continue  # nothing would stay behind
        size[old] -= len(lifted)
        new = len(members)
        members.append(lifted)
        size.append(len(lifted))
        for i in lifted:
            group[i] = new
        higher = above[old]
        below.append(old)
        above.append(higher)
        below[higher] = above[old] = new


def _in_order(n, processed, group, previous):
    """Fill the suffix array from the smallest suffix on, each one placing those before it."""
    place, end = {}, n
    for own in processed:
        end -= len(own)
        place[group[own[0]]] = end
    order, placed = [-1] * n, [False] * n
    # The empty suffix is the smallest of all and comes before the first entry.
    at, i = n - 1, -1
    while True:
        while at >= 0 and not placed[at]:
            placed[at] = True
            own = group[at]
            order[place[own]] = at
            place[own] += 1
            at = previous[at]
        i += 1
        if i == n:
            return order
        at = order[i] - 1


def _units(strings: Sequence[bytes], longest: int) -> list[list[bytes]]:
    """Each string cut behind every separator: the space, else all but letters, else every byte.

    The first of these that leaves no unit above ``longest`` bytes serves all
    strings.  Only a string's last unit may lack a separator, so ordering strings
    by units is the same as ordering them by bytes.
    """
    for pattern in (rb"[^ ]* |[^ ]+", rb"[A-Za-z]*[^A-Za-z]|[A-Za-z]+"):
        cut = [re.findall(pattern, s) for s in strings]
        if max((len(u) for units in cut for u in units), default=0) <= longest:
            return cut
    return [[s[i : i + 1] for i in range(len(s))] for s in strings]


def _common(a: bytes, b: bytes) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def repeated_starts(strings: Sequence[bytes], length: int, weights: Sequence[int] | None = None) -> list[np.ndarray]:
    """For each string, the starts of substrings of ``length`` bytes (two or more) that also start elsewhere.

    "Elsewhere" is any other position of any of the strings, or another copy of
    a string: ``weights`` tells how often each occurs.  The suffix array orders
    the strings from every unit on (see ``_units``), so that equal ones are
    neighbours.  A substring consists of the end of a unit, or all of it, and what
    follows from the next unit on; it is repeated where both are the same.
    """
    cut = _units(strings, max(1, length // 2))
    ranks = {unit: i for i, unit in enumerate(sorted({unit for units in cut for unit in units}), 1)}
    symbols = [x for units in cut for x in (*map(ranks.__getitem__, units), 0)]
    sizes = np.fromiter((len(u) for units in cut for u in (*units, b"")), np.int64, len(symbols))
    begins = np.cumsum(sizes) - sizes
    order = np.array(suffix_array(symbols), np.int64)
    order = order[np.array(symbols)[order] > 0]
    if not len(order):
        return [np.zeros(0, np.int64) for _ in strings]

    data, lengths = b"".join(strings), np.array([len(x) for x in strings])
    ends = np.cumsum(lengths)
    begin = begins[order]
    owner = np.searchsorted(ends, begin, side="right")
    least = length - length // 2
    # How many bytes each has in common with its neighbour; fewer than the least that can matter count as none.
    shared = [0] * len(order)
    previous = b""
    for i, (a, b) in enumerate(zip(begin.tolist(), np.minimum(begin + length, ends[owner]).tolist(), strict=True)):
        text = data[a:b]
        if text[:least] == previous[:least]:
            shared[i] = _common(text, previous)
        previous = text
    shared = np.array(shared)

    # Units ordered by their ends tell which ones end alike.
    backwards = sorted((unit[::-1], rank) for unit, rank in ranks.items())
    alike = np.array([0, *(_common(a, b) for (a, _), (b, _) in zip(backwards, backwards[1:], strict=False))])
    place = np.zeros(len(ranks) + 1, np.int64)
    place[[rank for _, rank in backwards]] = np.arange(len(backwards))
    before = np.array([0, *symbols])[order]
    room = np.where(before > 0, np.r_[0, sizes][order], 0)

    weight = np.ones(len(strings), np.int64) if weights is None else np.array(weights, np.int64)
    left, times = ends[owner] - begin, weight[owner]
    repeated = np.zeros(len(data), bool)
    for inside in range(1, int(room.max()) + 1):
        chosen = np.flatnonzero((room >= inside) & (left + inside >= length))
        group = np.cumsum(shared < length - inside) * len(ranks) + np.cumsum(alike < inside)[place[before]] - 1
        _, same = np.unique(group[chosen], return_inverse=True)
        chosen = chosen[np.bincount(same, times[chosen])[same] > 1]
        repeated[begin[chosen] - inside] = True
    return [np.flatnonzero(repeated[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
