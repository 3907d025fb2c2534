import hashlib
import re
import uuid
from collections import Counter

import pytest

from ledgerlens.llm.exact_dedup import DigestIndex, deduplicate
from tests.llm.rows import frame, odd_rows


@pytest.fixture
def index(spark):
    return DigestIndex(spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{uuid.uuid4().hex}", buckets=4)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_matches_brute_force(spark, index):
    rows = odd_rows()
    got = Counter(tuple(r) for r in deduplicate(frame(spark, rows), index).collect())
    sizes, best = Counter(plain(t) for _, t in rows), {}
    for doc_id, text in rows:
        rank = (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        best[plain(text)] = min(best.get(plain(text), rank), rank, key=lambda x: x[:3])
    want = [
        (i, best[plain(t)][3], sizes[plain(t)], i == best[plain(t)][3], hashlib.sha256(plain(t).encode()).hexdigest())
        for i, t in rows
    ]
    assert got == Counter(want)


def test_later_batches_meet_the_index(spark, index):
    first = deduplicate(frame(spark, [(5, "a b"), (6, "c")]), index).collect()
    assert {(r.doc_id, r.keep_id) for r in first} == {(5, 5), (6, 6)}
    second = frame(spark, [(1, "ab"), (2, "a longer new text"), (3, "")])
    for _ in range(2):  # a batch that runs again after a failure changes nothing
        found = {(r.doc_id, r.keep_id, r.kept) for r in deduplicate(second, index).collect()}
        assert found == {(1, 5, False), (2, 2, True), (3, 3, True)}
        assert index.read().count() == 4


def test_empty_table(spark, index):
    assert deduplicate(frame(spark, [(1, "a")]).limit(0), index).count() == 0
