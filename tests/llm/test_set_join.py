import random
from collections import Counter

import pytest

from ledgerlens.llm import set_join
from tests.llm.rows import frame, odd_rows, words


def brute_set(text):
    w = "".join(x.lower() if x.isascii() else x for x in text or "").encode().split()
    return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()


def brute(rows):
    sets = [brute_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    least = {g: min((rows[i][0] for i, x in enumerate(group) if x == g and rows[i][0] is not None), default=None) for g in group}
    return Counter((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def changed(base, pick, times):
    """``base`` with some words replaced, added or removed."""
    out = list(base)
    for _ in range(times):
        at = pick.randrange(len(out))
        out[at : at + pick.randint(0, 1)] = [f"w{pick.randrange(10**6)}"] * pick.randint(0, 2)
    return " ".join(out)


@pytest.mark.parametrize(("part", "frequent", "short"), [(1 << 25, 1 << 17, 16), (4000, 0, 1), (4000, 200, 4)])
def test_matches_brute_force(spark, monkeypatch, part, frequent, short):
    """Chains of small changes, so that many pairs lie near the limit; small parts divide the groups."""
    monkeypatch.setattr(set_join, "SHORT", short)
    monkeypatch.setattr(set_join, "PART_BYTES", part)
    monkeypatch.setattr(set_join, "FREQUENT", frequent)
    pick, rows = random.Random(part + frequent), odd_rows()
    for family in range(6):
        base = words(family, pick.choice([12, 40, 150, 400])).split()
        texts = [" ".join(base)]
        for _ in range(50):
            texts.append(changed(pick.choice(texts).split() if pick.random() < 0.5 else base, pick, pick.randint(0, 1 + len(base) // 30)))
        rows += [(1000 * (family + 1) + i, t.title()) for i, t in enumerate(texts)]
    common = words(99, 40)
    rows += [(9000 + i, f"{common} {words(9000 + i, pick.randint(1, 60))}") for i in range(60)]
    got = set_join.similar_sets(frame(spark, rows)).collect()
    assert Counter(tuple(r) for r in got) == brute(rows)


def test_empty_table(spark):
    assert set_join.similar_sets(frame(spark, [(1, "a")]).limit(0)).count() == 0
    assert [tuple(r) for r in set_join.similar_sets(frame(spark, [(5, None), (5, None)])).collect()] == [(5, 0, 5)] * 2
