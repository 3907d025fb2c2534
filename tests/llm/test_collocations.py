import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from ledgerlens.llm import collocations as c
from tests.llm.rows import frame, odd_rows, words


def brute(rows, least, top, percent):
    f, n, out = defaultdict(Counter), Counter(), []
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        text = "".join(x.lower() if x.isascii() else x for x in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f[lang].update(tuple(w[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(w) - k + 1))
    for lang, counts in f.items():
        found, candidates = [], {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        covering = Counter()
        for p, a in candidates.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covering[p[i : i + k]] = max(covering[p[i : i + k]], a)
        for p, a in candidates.items():
            if p not in covering or 100 * covering[p] < percent * a:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("dictionary", "shard", "section"), [(1 << 22, 1 << 22, 1 << 17), (40, 500, 300)])
def test_matches_brute_force(spark, monkeypatch, dictionary, shard, section):
    """With low limits, the dictionary and the filters come in several parts."""
    monkeypatch.setattr(c, "DICTIONARY", dictionary)
    monkeypatch.setattr(c, "SHARD", shard)
    monkeypatch.setattr(c, "SECTION", section)
    monkeypatch.setattr(c, "TEXT_BYTES", shard)
    pick = random.Random(5)
    vocabulary = [*words(3, 60).split(), "é", "Straße", "日本", "x\x1cy", "A"]
    rows = [(i, t, None, "s") for i, t in odd_rows()]
    for i in range(300):
        text = "".join(pick.choice(vocabulary[: pick.choice([5, 20, 65])]) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "!", "\r\n", "\v"]) for _ in range(40))
        rows.append((100 + i, pick.choice(["", "New york city hall. ", "the new York, ", "in the city of "]) * 2 + text, pick.choice(["en", "de", None, "und", ""]), "s"))
    got = sorted(tuple(r) for r in c.collocations(frame(spark, rows), least=5, top=150).collect())
    assert got == brute(rows, 5, 150, 80)


@pytest.mark.parametrize("section_bits", [0, 3, 11])
def test_filters_lose_nothing(section_bits):
    random_numbers = np.random.default_rng(section_bits)
    keys = random_numbers.integers(0, 1 << 64, 5000, np.uint64)
    low = random_numbers.integers(0, 3, 5000).astype(np.uint64)
    n = random_numbers.choice([1, 2, 254, 255, 10**12], 5000)
    sorted_keys = c.combined(keys, low, n)
    back = [c.unpacked(*x, section_bits) for x in c.packed(*sorted_keys, section_bits)]
    for a, b in zip(sorted_keys, map(np.concatenate, zip(*back, strict=True)), strict=True):
        assert (a == b).all()
    assert (c.unmixed(c.mixed(keys)) == keys).all()


def test_frequent_pairs_reach_the_driver_as_bits(spark, monkeypatch):
    """However many pairs are frequent, the driver gets a row for each bitmap, not for each pair."""
    received = []
    collect = DataFrame.collect
    monkeypatch.setattr(DataFrame, "collect", lambda df: received.extend(collect(df)) or received)
    ids = range(1, 50_001)
    pairs = spark.range(1, 50_001).select(F.array("id", F.col("id") + 7).alias("words"))
    bits = np.unpackbits(c._class_bits(pairs), bitorder="little")
    keys = np.array([(i << 32) | (i + 7) for i in ids], np.uint64)
    expected = np.zeros(c.PAIR_CLASSES, np.uint8)
    expected[(c.mixed(keys) % np.uint64(c.PAIR_CLASSES)).astype(np.int64)] = 1
    assert (bits == expected).all()
    assert len(received) <= c.PAIR_CLASSES // c.BITMAP


def test_words_reach_the_driver_as_bytes(spark):
    codes = [5, -1, 7, -(1 << 63), (1 << 63) - 1]
    got = c._known(spark.createDataFrame([(x,) for x in codes], "code long"))
    assert got.tolist() == sorted(x % (1 << 64) for x in codes)
    assert c._known(spark.createDataFrame([], "code long")).tolist() == []


def test_no_phrases(spark):
    assert c.collocations(frame(spark, [(1, "a b")]).limit(0)).count() == 0
    assert c.collocations(frame(spark, [(1, "a b"), (2, None)])).count() == 0
