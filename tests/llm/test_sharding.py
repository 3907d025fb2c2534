import zlib
from collections import Counter, defaultdict

from ledgerlens.llm.sharding import best_fit_decreasing, shard
from tests.llm.rows import frame, odd_rows, words


def test_tightest_bin_is_taken():
    items = [("a", 6), ("b", 5), ("c", 4), ("d", 3), ("e", 2)]
    assert best_fit_decreasing(items, 10) == {"a": 0, "b": 1, "c": 0, "d": 1, "e": 1}
    many = [(str(i), 1 + i * 37 % 50) for i in range(2000)]
    placed, fill = best_fit_decreasing(many, 100), Counter()
    for name, size in many:
        fill[placed[name]] += size
    assert max(fill.values()) <= 100 and len(fill) <= sum(s for _, s in many) / 100 * 1.02 + 1


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, words(i % 700, 5 + i % 60)) for i in range(900)] + [(2000 + i, t) for i, (_, t) in enumerate(odd_rows()) if i != 11]
    got = shard(frame(spark, rows), shards=8).collect()
    texts = dict(rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows
    )
    fill, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        fill[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert set(fill) == set(range(8)) and max(fill.values()) < 1.02 * min(fill.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert all(len(x) == 1 for x in homes.values())


def test_a_group_larger_than_a_shard_is_divided(spark):
    rows = [(i, "the same text" if i % 3 else words(i, 3)) for i in range(900)]
    fill = Counter()
    for r in shard(frame(spark, rows), shards=4).collect():
        fill[r.shard] += r["size"]
    assert len(fill) == 4 and max(fill.values()) < 1.2 * min(fill.values())


def test_small_groups_are_packed_by_size_too(spark):
    rows = [(i, f"{i:05d}" + "x" * (i * 7 % 90)) for i in range(6000)]
    got = shard(frame(spark, rows), shards=8).collect()
    fill = Counter()
    for r in got:
        fill[r.shard] += r["size"]
    packed = best_fit_decreasing([(t, len(t) + 1) for _, t in rows], max(fill.values()))
    assert Counter((r["size"], r.shard) for r in got) == Counter((len(t) + 1, number) for t, number in packed.items())


def test_odd_rows(spark):
    df = frame(spark, odd_rows())
    assert shard(df).count() == len(odd_rows())
    assert shard(df.limit(0)).count() == 0
