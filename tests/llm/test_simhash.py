import random
from collections import Counter

import pytest
import xxhash

from ledgerlens.llm import simhash
from ledgerlens.llm.components import connected_components
from tests.llm.rows import frame, odd_rows, words


def brute_fingerprint(text, shingle=4):
    w = "".join(x.lower() if x.isascii() else x for x in text or "").encode().split()
    shingles = [b" ".join(w[i : i + shingle]) for i in range(max(1, len(w) - shingle + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(x, seed=42) for x in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def brute_groups(values, distance):
    """Smallest index reachable from each value over links of few differing bits."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if ((a ^ values[j]) & (1 << 64) - 1).bit_count() <= distance and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_matches_brute_force(spark):
    pick = random.Random(1)
    base = words(50, 200).split()
    near = [(100 + i, " ".join(x if pick.random() > 0.01 else "new" for x in base).title()) for i in range(40)]
    rows = odd_rows() + near + [(200 + i, words(i, pick.randint(1, 6))) for i in range(80)]
    values = [brute_fingerprint(t) for _, t in rows]
    groups = brute_groups(values, 4)
    least = {g: min((rows[i][0] for i, x in enumerate(groups) if x == g and rows[i][0] is not None), default=None) for g in set(groups)}
    want = Counter((rows[i][0], f"{values[i]:016x}", least[groups[i]]) for i in range(len(rows)))
    got = simhash.near_duplicates(frame(spark, rows)).drop("key", "component").collect()
    assert Counter(tuple(r) for r in got) == want
    kept = simhash.one_of_each(frame(spark, rows))
    assert kept.columns == frame(spark, rows).columns
    assert kept.count() == len(set(groups))


@pytest.mark.parametrize("largest", [20_000, 5])
def test_links_lose_no_component(spark, monkeypatch, largest):
    """Chains and clusters of fingerprints; with a low limit large groups are cut into finer blocks."""
    monkeypatch.setattr(simhash, "LARGEST_GROUP", largest)
    pick = random.Random(4)
    values = {pick.getrandbits(64) for _ in range(30)}
    for start in list(values)[:6]:
        for _ in range(25):
            for bit in pick.sample(range(64), pick.randint(1, 4)):
                start ^= 1 << bit
            values.add(start)
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4)
    found = {r.node: r.component for r in connected_components(links).collect()}
    groups = brute_groups(values, 4)
    assert [found.get(v, v) for v in values] == [values[g] for g in groups]


def test_empty_table(spark):
    assert simhash.near_duplicates(frame(spark, [(1, "a")]).limit(0)).count() == 0
