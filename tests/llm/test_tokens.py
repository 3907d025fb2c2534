import os
import random

import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.tokens import WordIds

#: Letters, marks, digits, spaces and signs at which tokenizers cut or change words.
PARTS = [
    "İ", "I", "ı", "i̇", "ß", "ẞ", "é", "é", "Ω", "Å", "ñ", "Ǆ", "ſ", "K", "ﬁ", "中", "文", "あ", "한", "ش", "א", "ด", "😀", "👩‍💻",
    ".", ",", ";", ":", "!", "?", "'", "'s", "'T", "-", "_", "(", ")", "<|endoftext|>", "0", "12", "½", "²", "́",
    " ", " ", " ", " ", "  ", "\n", "\t", "\r", " ", " ", "​", "\x1c", "\0", "a", "Bc", "the", "DEĞİL", "Mİ", "word", "ÇOK",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    """Made-up texts of unusual characters, joined at random."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    words, pick = WordIds(path), random.Random(8)
    texts = ["DEĞİL Mİ? EVET.", "", " ", *("".join(pick.choices(PARTS, k=pick.randint(1, 12))) for _ in range(6000))]
    texts += ["".join(chr(pick.choice([pick.randint(32, 591), pick.randint(32, 0x2FFF)])) for _ in range(pick.randint(1, 9))) for _ in range(6000)]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert list(memoryview(words.encode(text)).cast("I")) == expected.ids, text
