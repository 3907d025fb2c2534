import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import packing
from tests.llm.rows import frame, odd_rows, words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("task_items", [200_000, 40])
def test_every_piece_has_its_place(spark, monkeypatch, task_items):
    monkeypatch.setattr(packing, "TASK_ITEMS", task_items)
    rows = odd_rows() + [(100 + i, words(i, 5 + 7 * (i % 23))) for i in range(150)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    got = packing.pack_documents(frame(spark, rows), TOKENIZER, capacity=256).collect()
    want = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 256)):
            part = ids[start : start + 256]
            want[(doc_id, piece, start, len(part), zlib.crc32(part.tobytes()))] += 1
    assert Counter(tuple(r)[:5] for r in got) == want
    bins = defaultdict(list)
    for r in got:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    least = -(-sum(r.length for r in got) // 256)
    assert len(bins) <= least * (1.02 if task_items > 1000 else 1.1) + 1


def test_empty_table(spark):
    assert packing.pack_documents(frame(spark, odd_rows()).limit(0), TOKENIZER).count() == 0
