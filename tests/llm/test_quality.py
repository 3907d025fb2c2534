import re
from collections import Counter

from ledgerlens.llm.quality import judge
from tests.llm.rows import frame, odd_rows, words


def brute(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    times = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
    inside = {j for i in range(len(w) - 4) if times[tuple(w[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(inside)


def test_counts_match_brute_force(spark):
    repeats = "one two three four five six " * 3 + "\nx | y\n\n \nx | y\nx | y" + " tail" * 9
    rows = [*odd_rows(), (20, repeats), (21, "a b c d e f a b c d e")]
    got = Counter(tuple(r)[:7] for r in judge(frame(spark, rows)).collect())
    want = Counter()
    for doc_id, text in rows:
        counts = brute(text)
        want[(doc_id, *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0])] += 1
    assert got == want


def test_host_verdicts(spark):
    good = [(i, words(i, 30), None, "good.example") for i in range(40)]
    bad = [(100 + i, "junk", None, "bad.example") for i in range(40)] + [(150, words(1, 30), None, "bad.example")]
    few = [(200, "junk", None, "new.example"), (201, words(2, 30), None, "new.example"), (202, words(3, 30), None, None)]
    kept = {r.doc_id: r.kept for r in judge(frame(spark, good + bad + few)).collect()}
    assert all(kept[i] for i in range(40)), "clean documents of a clean host stay"
    assert not kept[150], "a host that nearly always fails loses its other documents"
    assert not kept[200] and kept[201] and kept[202]
    assert judge(frame(spark, good).limit(0)).count() == 0
