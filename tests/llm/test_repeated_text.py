import hashlib
import random
from collections import Counter

import pandas as pd
import pytest

from ledgerlens.llm import repeated_text
from ledgerlens.llm.suffix_array import repeated_starts, suffix_array
from tests.llm.rows import frame, odd_rows, words


def brute(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    times = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for (doc_id, _), text in zip(rows, texts, strict=True):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        kept = bytes(x for x, g in zip(text, gone, strict=True) if not g)
        yield doc_id, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def found(df, length):
    rows = repeated_text.remove_repeats(df, length).drop("key", "kept_text").collect()
    return Counter(tuple(r) for r in rows)


def test_suffix_array_sorts_all_suffixes():
    pick = random.Random(3)
    for _ in range(1500):
        text = [pick.randint(0, pick.choice([1, 2, 4])) for _ in range(pick.randint(0, 40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_starts_match_brute_force():
    """Strings with and without separators, some of them with copies or parts in common."""
    pick = random.Random(2)
    for _ in range(1500):
        length, letters = pick.choice([2, 3, 5, 8, 12]), pick.choice([b"ab", b"a b", b"ab c.", b"ab\0 ", b"abcdefgh   ."])
        strings = [bytes(pick.choices(letters, k=pick.randint(0, 40))) for _ in range(pick.randint(1, 5))]
        strings.append(strings[0][pick.randint(0, 5) :] + strings[-1])
        weights = [pick.choice([1, 1, 1, 2]) for _ in strings]
        times = Counter()
        for s, weight in zip(strings, weights, strict=True):
            for i in range(len(s) - length + 1):
                times[s[i : i + length]] += weight
        want = [[i for i in range(len(s) - length + 1) if times[s[i : i + length]] > 1] for s in strings]
        assert [x.tolist() for x in repeated_starts(strings, length, weights)] == want


def test_matches_brute_force(spark):
    rows = odd_rows()
    assert found(frame(spark, rows), 200) == Counter(brute(rows, 200))


@pytest.mark.parametrize(("largest", "piece", "joined"), [(1 << 22, 1 << 20, 1 << 16), (300, 70, 1 << 16), (1 << 22, 90, 100)])
def test_partial_overlaps_and_large_groups(spark, monkeypatch, largest, piece, joined):
    """Texts that share parts of a few passages; with low limits groups and texts are cut again."""
    monkeypatch.setattr(repeated_text, "PIECE_BYTES", piece)
    monkeypatch.setattr(repeated_text, "JOINED_BYTES", joined)
    monkeypatch.setattr(repeated_text, "LARGEST_GROUP", largest)
    pick, rows = random.Random(5), []
    passages = [words(i, 30) for i in range(4)]
    for i in range(60):
        passage = pick.choice(passages)
        a = pick.randint(0, 60)
        rows.append((i, words(100 + i, 8) + passage[a : a + pick.randint(20, 120)] + words(300 + i, 8) + "ab" * pick.randint(0, 40)))
    rows += [(100 + i, "\n".join(words(500 + j, 30) for j in range(i % 7, i % 7 + 3))) for i in range(20)]
    assert found(frame(spark, rows), 40) == Counter(brute(rows, 40))


def test_suffix_arrays_decide_on_exact_copies_too(spark, monkeypatch):
    df = frame(spark, [(1, words(1, 90)), (2, words(1, 90))])
    assert all(removed for _, _, removed, *_ in found(df, 200))
    monkeypatch.setattr(repeated_text, "_sort", lambda length: lambda group: pd.DataFrame(columns=["stretch", "begin", "end"]))
    assert not any(removed for _, _, removed, *_ in found(df, 200))


def test_clean_documents_keeps_rows_and_columns(spark):
    passage = words(1, 60)
    df = frame(spark, [(1, passage + "é tail"), (2, "head " + passage), (3, None), (4, "short")])
    got = repeated_text.clean_documents(df)
    assert got.columns == df.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: "é tail", 2: "head ", 3: None, 4: "short"}
    assert repeated_text.clean_documents(df.limit(0)).count() == 0
