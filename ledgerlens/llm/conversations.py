"""Repair the structure of damaged chat conversations with as few edits as possible.

A conversation should hold an optional system turn and then pairs of a user and
an assistant turn, or nothing.  Edits lead through a lattice: a node is the
number of turns read and what the repaired conversation expects next.  The
cheapest way is searched from both ends at once (Dijkstra's algorithm with two
heaps that meet).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: What may follow nothing, a system, a user and an assistant turn, and to which of these states it leads.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
LEGAL = {"su", "ua", "au"}

RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _edits_from(turns: list[tuple[str, str]], at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits that leave a node: letter, cost and the node they lead to."""
    following = NEXT[state]
    yield "I", INSERT, at, following.get("u") or following["a"]
    if at == len(turns):
        return
    initial, fault = turns[at]
    yield "D", DELETE, at + 1, state
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault else 0
        if initial in following:
            yield "K", KEEP + extra, at + 1, following[initial]
        yield "R", REROLE + extra, at + 1, following.get("u") or following["a"]


def _edits_to(turns: list[tuple[str, str]], at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits that lead to a node: letter, cost and the node they leave."""
    for before in range(4):
        for i in (at, at - 1) if at else (at,):
            for letter, cost, to, then in _edits_from(turns, i, before):
                if (to, then) == (at, state):
                    yield letter, cost, i, before


def _prefix(labels: dict, node: tuple[int, int], stop=None) -> str:
    letters = []
    while node != stop and labels[node][1]:
        _, letter, node, _ = labels[node]
        letters.append(letter)
    return "".join(reversed(letters))


def _first_is_less(labels: dict, a: tuple, b: tuple) -> bool:
    """Whether the way of label ``a`` comes before that of ``b``, both of equal cost and to the same node."""
    while a[2] != b[2]:
        # Go back from the longer way until both come from one node; there the letters differ.
        if a[3] >= b[3]:
            a = labels[a[2]]
        else:
            b = labels[b[2]]
    return a[1] < b[1]


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest edits, of equally cheap ones the least in ASCII.

    ``turns`` holds the initial of each role and the turn's fault, or "".
    """
    # Labels by node: cost, letter of the last edit (from the end: the next one), the node it comes from, number of edits.
    ahead: dict = {(0, 0): (0, "", None, 0)}
    back: dict = {(len(turns), state): (0, "", None, 0) for state in COMPLETE}
    # At equal cost, nodes are left in the order of turns, as keeping a turn is free.
    forward, backward = [(0, 0, 0)], [(0, -len(turns), state) for state in COMPLETE]
    best = min((0 for node in back if node in ahead), default=1 << 62)
    while forward and backward and forward[0][0] + backward[0][0] <= best:
        if forward[0][0] <= backward[0][0]:
            cost, at, state = heappop(forward)
            if cost > ahead[at, state][0]:
                continue
            count = ahead[at, state][3] + 1
            for letter, more, to, then in _edits_from(turns, at, state):
                label, old = (cost + more, letter, (at, state), count), ahead.get((to, then))
                if old is None or label[0] < old[0]:
                    heappush(forward, (cost + more, to, then))
                elif label[0] > old[0] or label == old or not _first_is_less(ahead, label, old):
                    continue
                ahead[to, then] = label
                if (to, then) in back:
                    best = min(best, cost + more + back[to, then][0])
        else:
            cost, at, state = heappop(backward)
            at = -at
            if cost > back[at, state][0]:
                continue
            for letter, more, to, then in _edits_to(turns, at, state):
                label, old = (cost + more, letter, (at, state), 0), back.get((to, then))
                if old is None or label[0] < old[0]:
                    heappush(backward, (cost + more, -to, then))
                elif label[:2] >= old[:2]:  # from one node, the first letters differ
                    continue
                back[to, then] = label
                if (to, then) in ahead:
                    best = min(best, cost + more + ahead[to, then][0])
    ways = []
    for node in ahead.keys() & back.keys():
        if ahead[node][0] + back[node][0] == best:
            following = back[node][2]
            if following in ahead and ahead[following][1:3] == (back[node][1], node):
                continue  # the same way also crosses further on
            ways.append(_prefix(ahead, node) + _prefix(back, node)[::-1])
    return best, min(ways)


def _repaired(audit: str, roles: list[str], texts: list[str]) -> Iterator[str]:
    """The turns that ``audit`` leaves, as ``role:text``."""
    at, state = 0, 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else (roles[at], texts[at])
        at += letter != "I"
        if letter != "D":
            initial = role[:1] if letter == "K" else "u" if "u" in NEXT[state] else "a"
            state = NEXT[state][initial]
            yield f"{role if letter == 'K' else ROLES[initial]}:{text}"


def _faults(roles: list[str], texts: list[str]) -> list[str]:
    """The first fault of each turn, or ""."""
    seen, faults = set(), []
    for turn in zip(roles, texts, strict=True):
        text = turn[1].rstrip(BLANKS)
        faults.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _repair(numbers: list[float], roles: list[str], texts: list[str]) -> tuple:
    faults = _faults(roles, texts)
    known = {int(x) for x in numbers if x == x}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    initials = [x[:1] for x in roles]
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:], strict=False))
    cost, audit = cheapest_edits(list(zip(initials, faults, strict=True)))
    digest = hashlib.sha256()
    for i, line in enumerate(_repaired(audit, roles, texts)):
        digest.update(("\n" * (i > 0) + line).encode())
    return gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest.hexdigest()


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repair sorted turns; the last conversation of a batch waits for the next one."""
    names = RESULT.replace(" long", "").replace(" string", "").split(", ")
    current, numbers, roles, texts = None, [], [], []
    for batch in batches:
        found = []
        for conv_id, turn, role, text in batch.itertuples(index=False):
            if conv_id != current and not (pd.isna(conv_id) and pd.isna(current)):
                if roles:
                    found.append((current, *_repair(numbers, roles, texts)))
                current, numbers, roles, texts = conv_id, [], [], []
            numbers.append(turn)
            roles.append(role)
            texts.append(text)
        yield pd.DataFrame(found, columns=names)
    if roles:
        yield pd.DataFrame([(current, *_repair(numbers, roles, texts))], columns=names)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that give it a right structure.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are taken by ``turn``,
    null first, equal ones by role and text; a null role or text counts as a
    space.  A turn's first fault counts: blank, duplicate (role and text seen
    earlier) or truncated (doesn't end in ``.``, ``!`` or ``?``).  Keeping a turn
    costs 0, giving it another role 1, deleting it 2, inserting an empty one 5;
    blank and duplicate turns must go, truncated ones that stay cost 5 more.

    Returns a row for every conversation (null is one like any other): ``conv_id,
    gaps`` (missing turn numbers), counts of the faults and of ``illegal``
    neighbouring roles, ``cost``, the edits as letters in ``audit``, and
    ``repaired_sha256`` of the repaired turns, written as lines ``role:text``.
    A conversation is repaired as a whole, so a task holds the turns of one at a time.
    """
    filled = [F.coalesce(F.col(x).cast("string"), F.lit(" ")).alias(x) for x in ("role", "text")]
    rows = turns.select("conv_id", "turn", *filled)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return rows.mapInPandas(_conversations, RESULT)
