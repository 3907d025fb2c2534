"""Documents packed into training sequences of fixed length, with little room left over."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import written
from ledgerlens.llm.tokens import word_ids

#: Items that one task packs, and how many tasks' rest one task takes over in the next round.
TASK_ITEMS = 200_000
FAN_IN = 8

COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def _pieces(tokenizer: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, item = word_ids(tokenizer), TaskContext.get().partitionId() << 32
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), item))
                    item += 1
            yield pd.DataFrame(rows, columns=[*COLUMNS, "item"])

    return cut


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, largest first, each into the fullest bin that has room.

    Open bins are listed by their room; the bits of one number tell which rooms exist.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number, used = capacity, used, used + 1
        bins[i], offsets[i] = number, capacity - room
        left = room - length
        if left:
            open_bins[left].append(number)
            rooms |= 1 << left
    return bins, offsets


def _pack_task(capacity: int, stage: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = list(batches)
        if not rows:
            return
        items = pd.concat(rows).sort_values(["item", "length"], ignore_index=True)
        bins, offsets = best_fit(items["length"].to_numpy(), capacity)
        # Unique over all rounds and tasks, and the same if a task runs again.
        first = (stage << 56) | (TaskContext.get().partitionId() << 32)
        fill = np.bincount(bins, items["length"])[bins].astype(np.int64)
        yield pd.DataFrame({"item": items["item"], "bin": first + bins, "offset": offsets, "fill": fill})

    return pack


def pack(lengths: DataFrame, capacity: int, nearly_full: float = 0.99) -> DataFrame:
    """Place items (``item`` long, ``length``) into as few bins of ``capacity`` as possible.

    Every task packs its share best-fit.  Bins that are nearly full are done;
    the others become items of the next round, where fewer tasks pack them
    together.  Rounds end when one task held all that was left, or when
    combining no longer saves bins.  A task never takes more than a bounded
    number of items.  Returns ``item, bin, offset``.
    """
    rest, stage, done, n = lengths, 0, None, lengths.count()
    tasks = max(1, -(-n // TASK_ITEMS))
    while n:
        shuffled = rest.repartition(tasks, F.xxhash64("item", F.lit(stage)))
        placed = written(shuffled.mapInPandas(_pack_task(capacity, stage), "item long, bin long, offset long, fill long"), "packed")
        if done is None:
            done = placed
        else:
            # Bins of the last round moved into new ones; their items go along.
            moved = placed.select(F.col("item").alias("bin"), F.col("bin").alias("into"), F.col("offset").alias("by"), F.col("fill").alias("filled"))
            done = done.join(moved, "bin", "left").select(
                "item", F.coalesce("into", "bin").alias("bin"), (F.col("offset") + F.coalesce("by", F.lit(0))).alias("offset"),
                F.coalesce("filled", "fill").alias("fill"),
            )
            done = written(done, "packing")
        rest = placed.where(F.col("fill") < int(nearly_full * capacity)).groupBy("bin").agg(F.first("fill").alias("length"))
        rest = written(rest.select(F.col("bin").alias("item"), "length"), "underfull")
        before, n, stage = n, rest.count(), stage + 1
        if tasks == 1 or stage > 1 and n > 0.99 * before:
            break
        tasks = max(-(-n // TASK_ITEMS), -(-tasks // FAN_IN))
    if done is None:
        return lengths.select("item", F.lit(0).cast("long").alias("bin"), F.lit(0).cast("long").alias("offset"))
    return done.select("item", "bin", "offset")


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most ``capacity`` ids.

    A document is its ids (null text: none) and ``end_id``.  Only longer ones
    are cut, into pieces of ``capacity`` ids and a rest.  ``tokenizer`` is the
    path of a ``tokenizers`` file that all machines can open.

    Returns a row for every piece: ``doc_id, piece, start`` (ids of the document
    before it), ``length, ids_crc32`` (of the ids as little-endian unsigned
    32-bit integers), ``sequence_id`` and ``offset``, the place in the sequence.
    Repeated rows are packed as often as they occur.
    """
    pieces = documents.select("doc_id", "text").mapInPandas(
        _pieces(tokenizer, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids_crc32 long, item long",
    )
    pieces = written(pieces, "pieces")
    short = pieces.where(F.col("length") < capacity)
    placed = short.join(pack(short.select("item", "length"), capacity), "item")
    whole = pieces.where(F.col("length") == capacity)
    return placed.select(*COLUMNS, F.col("bin").alias("sequence_id"), "offset").unionByName(
        whole.select(*COLUMNS, (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )
