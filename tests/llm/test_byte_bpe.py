import os
import random
from collections import Counter

import pytest
import tiktoken

from ledgerlens.llm.byte_bpe import Vocabulary, boundaries, decode, encode, stitch
from tests.llm.rows import frame, odd_rows

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    return Vocabulary(RANKS).encoding


def test_ids_and_round_trip(spark, encoding):
    rows = odd_rows()
    df = frame(spark, rows)
    for ids in (encode(df, RANKS), encode(df, RANKS, chunk=50, overlap=12)):
        got = Counter((r.doc_id, tuple(r.ids), bytes(r.data)) for r in decode(ids, RANKS).collect())
        assert got == Counter((i, tuple(encoding.encode_ordinary(t or "")), (t or "").encode()) for i, t in rows)
    assert encode(df.limit(0), RANKS).count() == 0


def test_stitching_equals_one_pass():
    pick = random.Random(2)
    for _ in range(3000):
        text = "".join(pick.choices(["a", "b", " ", "  ", "\n", "'", "'re", "'ll", "1", "é", ".", "longword"], k=pick.randint(0, 40)))
        size, overlap = pick.randint(4, 20), pick.randint(1, 8)
        starts = range(0, max(1, len(text) - overlap), size)
        chunks = [(s, text[s : s + size + overlap], boundaries(text[s : s + size + overlap], s)) for s in starts]
        ends = boundaries(text)
        assert stitch(chunks) == [text[a:b] for a, b in zip(ends, ends[1:], strict=False)], (text, size, overlap)
