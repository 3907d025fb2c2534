import os
import uuid
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import id_files, range_coder
from ledgerlens.llm.tokens import WordIds
from tests.llm.rows import frame, odd_rows

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("size", [0, 1, 2, range_coder.BLOCK, range_coder.BLOCK + 1, 5000])
@pytest.mark.parametrize("largest", [1, 60, 50_257, 1 << 19])
def test_coder_round_trip(size, largest):
    ids = np.random.default_rng(size).integers(0, largest, size)
    blocks = range_coder.encode(ids)
    assert (range_coder.decode(blocks) == ids).all()
    for i, block in enumerate(blocks):  # every block can be read alone
        assert (range_coder.decode([block]) == ids[i * range_coder.BLOCK : (i + 1) * range_coder.BLOCK]).all()


def test_damage_is_noticed():
    block = bytearray(range_coder.encode(np.arange(500))[0])
    block[200] ^= 4
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode([bytes(block)])
    assert len(range_coder.encode(np.tile(np.arange(8), 128))[0]) < 300, "repetition is learned"


def test_a_block_learns_from_all_of_its_stretches():
    # Made-up ids: few and frequent, many and rare, each followed by one of two.
    draw = np.random.default_rng(7)
    first = np.minimum(draw.zipf(1.3, 100_000), 20_000)
    ids = np.stack([first, first * 2 + (draw.random(len(first)) < 0.1)], axis=1).reshape(-1)
    blocks = range_coder.encode(ids)
    assert (range_coder.decode(blocks) == ids).all()
    assert sum(map(len, blocks)) * 8 / len(ids) < 5.5


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_give_the_ids_of_whole_texts(name):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    words = WordIds(os.path.join(FOLDER, name), most=50)
    texts = [t or "" for _, t in odd_rows()] + ["a  b", " a \n b", "ΟΔΟΣ. İx é. É, ª. é. 'S it's. a.b ...", "  ", "a ", "  x"]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<u4").tolist() == ids, text[:50]


@pytest.mark.parametrize("segment", [1 << 20, 100])
def test_files_give_back_every_document(spark, monkeypatch, segment):
    monkeypatch.setattr(id_files, "SEGMENT_TOKENS", segment)
    path = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    tokenizer = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = odd_rows()
    id_files.write_ids(frame(spark, rows), path, tokenizer)
    got = sorted(((r.start, r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in id_files.read_ids(spark, path).collect()))
    words, end = WordIds(tokenizer), np.zeros(1, "<u4").tobytes()
    assert [r[1] for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r[0] for r in got] == [sum(r[2] for r in got[:i]) for i in range(len(got))]
    coded = [(i, words.encode(t or "") + end) for i, t in rows]
    assert sorted(map(str, ((i, len(x) // 4, zlib.crc32(x)) for i, x in coded))) == sorted(str(r[1:]) for r in got)


def test_empty_table(spark):
    path = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    id_files.write_ids(frame(spark, [(1, "a")]).limit(0), path, os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert id_files.read_ids(spark, path).count() == 0
