"""Token ids of whole texts, by the ``tokenizers`` library, with a memory of words.

White space separates words for these tokenizers, so the ids of a text are the
ids of its words one after the other.  Corpora repeat their words, and looking
one up is far cheaper than encoding it.
"""

from __future__ import annotations

import functools
import os
import re
import string
from array import array

#: Latin letters of these code points are single, normalised letters to every tokenizer here.
LAST_LATIN = "ɏ"
#: A space between other white space (or at the end) joins it instead of the next word.
JOINED_SPACE = re.compile(r"(?:^|\s) (?:\s|$)")
#: What every such space looks like from its right; far quicker to search for.
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|$)")


def _byte_alphabet() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    characters from 256 on, in order.
    """
    table, following = {}, 256
    for byte in range(256):
        if chr(byte).isprintable() and byte != 32:
            table[byte] = chr(byte)
        else:
            table[byte], following = chr(following), following + 1
    return table


class WordIds(dict):
    """Encode texts to little-endian unsigned 32-bit ids, remembering up to ``most`` words.

    ``path`` names a byte-level BPE file of the ``tokenizers`` library.
    """

    def __init__(self, path: str, most: int = 800_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        self.half = max(most // 2, 1)
        self.earlier: dict[str, bytes] = {}
        self.alphabet = _byte_alphabet()
        self.lowers = self._whole("A") == self._whole("a")
        self.spaces = bool(self._whole(" "))
        self.space = self.alphabet[32] if self.spaces else ""
        self.line_end = self._whole("\n")
        self.signs = functools.lru_cache(10_000)(self._whole)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str, space: str) -> bytes | None:
        """The ids of plain letters and the signs after them, or None if ``word`` has anything else."""
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha() or not (letters.isascii() or max(letters) <= LAST_LATIN and "İ" not in letters):
            return None
        if letters != word:
            known = self.get(letters) if space == self.space else None
            return (known or self._letters(letters, space)) + self.signs(word[len(letters) :])
        symbols = letters.lower() if self.lowers else letters
        if not letters.isascii():
            symbols = symbols.encode().decode("latin-1").translate(self.alphabet)
        return array("I", [x.id for x in self.tokenize(space + symbols)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self._letters(word, self.space)
        if ids is None:
            ids = self._lines(word)
        if ids is None:
            ids = self._whole(" " + word if self.spaces else word)
        if len(self) >= self.half:
            # Words that are still in use come back from here; the others are forgotten with the next half.
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _lines(self, word: str) -> bytes | None:
        """The ids of two words with a line end between them, or None if ``word`` is anything else."""
        last, _, first = word.partition("\n")
        following = self._letters(first, "") if last and last[-1] <= LAST_LATIN and not last[-1].isspace() else None
        return None if following is None else self[last] + self.line_end + following

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` without special tokens, as the library gives them."""
        if not self.spaces:
            if self.lowers:
                text = text.encode().lower().decode()
            return b"".join(map(self.__getitem__, text.split(" ")))
        if SPACE_BEFORE_SPACE.search(text) and JOINED_SPACE.search(text):
            return self._whole(text)
        first, *words = text.split(" ")
        return self._whole(first) + b"".join(map(self.__getitem__, words))


@functools.cache
def word_ids(path: str) -> WordIds:
    """The encoder for ``path``, shared by all tasks that a Python worker runs."""
    return WordIds(path)
