"""Byte-level BPE of whole texts, long ones pre-tokenised in overlapping chunks side by side.

What the split pattern matches at a token's start depends only on what follows.
So once two neighbouring chunks agree on one token boundary in their overlap,
they agree on all later ones, and the chunks can be stitched together there.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import row_key

#: How byte-level vocabularies of this kind split texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern looks at most two characters past a token ("'" may begin "'re").
LOOKAHEAD = 2
CHUNK, OVERLAP = 1 << 15, 1 << 9

_split = regex.compile(PATTERN).findall


class Vocabulary(dict):
    """Token ids of pieces by the merge ranks in a ``.tiktoken`` file; remembers up to ``most`` pieces."""

    def __init__(self, path: str, most: int = 300_000):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.most = most

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= self.most:
            self.clear()
        ids = self[piece] = self.encoding.encode_ordinary(piece)
        return ids

    def encode(self, pieces: list[str]) -> list[int]:
        return list(chain.from_iterable(map(self.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.cache
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def boundaries(text: str, start: int = 0) -> list[int]:
    """Where the pre-tokens of ``text`` begin and end, counted from ``start``."""
    return list(accumulate(map(len, _split(text)), initial=start))


def stitch(chunks: list[tuple[int, str, list[int]]]) -> list[str]:
    """Pre-tokens of a text from its overlapping chunks: start, characters, boundaries."""
    pieces: list[str] = []
    at = 0
    start, text, own = chunks[0]

    def take(upto: int) -> None:
        nonlocal at
        ends = [x for x in own if at < x <= upto]
        pieces.extend(text[a - start : b - start] for a, b in zip([at, *ends], ends, strict=False))
        at = ends[-1] if ends else at

    for next_start, next_text, next_own in chunks[1:]:
        end = start + len(text)
        there = set(next_own)
        shared = next((x for x in own if x >= max(at, next_start) and x < end - LOOKAHEAD and x in there), None)
        if shared is None:
            # No agreement within the overlap: go on from the last certain boundary through the next chunk.
            take(end - LOOKAHEAD - 1)
            text = text[at - start :] + next_text[end - next_start :]
            start, own = at, boundaries(text, at)
        else:
            take(shared)
            start, text, own = next_start, next_text, next_own
    take(start + len(text))
    return pieces


def _chunks(chunk: int, overlap: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, key, text in zip(batch["doc_id"], batch["key"], batch["text"], strict=True):
                starts = range(0, max(1, len(text) - overlap), chunk)
                yield pd.DataFrame({"doc_id": doc_id, "key": key, "start": starts, "text": [text[x : x + chunk + overlap] for x in starts]})

    return cut


def _bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(bounds=[boundaries(x, y) for x, y in zip(batch["text"], batch["start"], strict=True)])


def _stitched(path: str):
    def encode(group: pd.DataFrame) -> pd.DataFrame:
        copies = int((group["start"] == 0).sum())
        group = group.drop_duplicates("start").sort_values("start")
        pieces = stitch(list(zip(group["start"], group["text"], map(list, group["bounds"]), strict=True)))
        return pd.DataFrame({"doc_id": group["doc_id"].iloc[:1].repeat(copies), "ids": [_vocabulary(path).encode(pieces)] * copies})

    return encode


def _lists(doc_ids, rows: list[list[int]]) -> pa.RecordBatch:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    ids = np.fromiter(chain.from_iterable(rows), np.int32, int(offsets[-1]))
    return pa.RecordBatch.from_arrays([doc_ids, pa.ListArray.from_arrays(offsets, ids)], ["doc_id", "ids"])


def _whole(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = [vocabulary.encode(_split(x)) for x in part["text"].to_pylist()]
                yield _lists(part["doc_id"], rows)

    return encode


def encode(documents: DataFrame, ranks: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Token ids of every text, as ``doc_id, ids``, without special tokens.

    ``ranks`` is the path of a ``.tiktoken`` file that all machines can open.
    Texts of more than ``chunk + overlap`` characters are cut into overlapping
    chunks that different tasks pre-tokenise.  Null and empty texts have no
    ids.  Repeated rows give repeated results.
    """
    rows = documents.select("doc_id", row_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > chunk + overlap
    short = rows.where(~long).select("doc_id", "text").mapInArrow(_whole(ranks), "doc_id long, ids array<int>")
    chunks = rows.where(long).mapInPandas(_chunks(chunk, overlap), "doc_id long, key long, start long, text string")
    chunks = chunks.repartition("key", "start").mapInPandas(_bounded, "doc_id long, key long, start long, text string, bounds array<long>")
    return short.unionByName(chunks.groupBy("key").applyInPandas(_stitched(ranks), "doc_id long, ids array<int>"))


def _decoded(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(path)
        for batch in batches:
            ids = batch.column("ids")
            data = [vocabulary.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else []) for x in ids]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, pa.array(data, pa.binary())], ["doc_id", "ids", "data"])

    return decode


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The bytes that ``ids`` stand for, as ``doc_id, ids, data``; null or no ids give no bytes."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoded(ranks), "doc_id long, ids array<int>, data binary")
