"""Byte strings that repeat anywhere in a corpus, found with distributed suffix arrays.

Two equal strings of ``length`` bytes hold the same least ``gram`` (the byte
run with the smallest hash in them).  So texts are cut into stretches that
share their least gram, equal grams meet in one group, and suffix arrays over
those groups find every repeat.  Stretches whose gram occurs once need no
sorting, and of stretches that are equal as a whole one is enough, with their
number as its weight.  Neighbouring stretches overlap by almost a string; where
all copies agree on the neighbour, they are sorted as one.  Groups too large for
one task are cut again by longer grams, until every stretch is one string.
"""

from __future__ import annotations

import gc
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.hashing import BYTE, POWERS, WORD, mixed
from ledgerlens.llm.scratch import row_key, settled, unpacked, written
from ledgerlens.llm.suffix_array import repeated_starts

LENGTH = 200
#: Gram lengths as shares of the string length; the last makes each string its own group.
GRAMS = (0.5, 0.8, 0.95, 1.0)
#: Small groups keep the lists of a suffix array in the CPU's cache.
GROUP_BYTES = 1 << 14
LARGEST_GROUP = 1 << 22
#: Longest text that is looked at in one piece, and longest run of stretches that is sorted as one.
PIECE_BYTES = 1 << 20
JOINED_BYTES = 1 << 16

_U = np.uint64


def stretches(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same least gram.

    Returns text number, first start, number of starts, hash of the gram, hash
    of the bytes that the strings of the run cover, and whether those bytes may
    hold the gram more than once.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(x) for x in texts], np.int64)
    ends = np.cumsum(sizes)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, bool),)
    up, down = POWERS.to(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE[data] * up[: len(data)], out=total[1:])
    hashes = mixed((total[gram:] - total[:-gram]) * down[: len(data) - gram + 1])
    # The low bits hold the position, so that the least value also tells where it is.
    position = _U((1 << max(18, len(hashes).bit_length())) - 1)
    width, reach = length - gram + 1, 1
    least = np.full(len(hashes) + width, WORD, np.uint64)
    least[: len(hashes)] = (hashes & ~position) | np.arange(len(hashes), dtype=np.uint64)
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    at = np.minimum((least & position).astype(np.int64), len(hashes) - 1)
    grams = hashes[at]
    starts = len(data) - length + 1
    steps = np.zeros(len(data) + 1, np.int32)
    long = sizes >= length
    np.add.at(steps, (ends - sizes)[long], 1)
    np.add.at(steps, ends[long] - length + 1, -1)
    valid = np.cumsum(steps)[:starts] > 0
    new = np.ones(starts, bool)
    new[1:] = (grams[1:starts] != grams[: starts - 1]) | ~valid[:-1]
    last = np.ones(starts, bool)
    last[:-1] = new[1:] | ~valid[1:]
    start, stop = np.flatnonzero(new & valid), np.flatnonzero(last & valid) + 1
    # If the window that begins behind the gram has the same least gram, it occurs again.
    twice = grams[np.minimum(at[start] + 1, len(grams) - 1)] == grams[start]
    content = mixed((total[stop + length - 1] - total[start]) * down[start] + (stop - start).astype(np.uint64))
    text = np.searchsorted(ends, start, side="right")
    return text, start - (ends - sizes)[text], stop - start, grams[start], content, twice


def _packs(texts: list[bytes], length: int, size: int = 1 << 17) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Pieces of texts that make up about ``size`` bytes, so that arrays stay in the CPU's cache.

    Each comes with its text's number and its offset there.  Only texts longer
    than ``PIECE_BYTES`` are divided; every string lies whole in one piece.
    """
    numbers, offsets, pieces, held = [], [], [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(1, len(text) - length + 1), PIECE_BYTES):
            piece = text[offset : offset + PIECE_BYTES + length - 1]
            numbers.append(number)
            offsets.append(offset)
            pieces.append(piece)
            held += len(piece)
            if held >= size:
                yield numbers, offsets, pieces
                numbers, offsets, pieces, held = [], [], [], 0
    if pieces:
        yield numbers, offsets, pieces


def _cut(length: int, gram: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, weights = batch["key"].to_numpy(), batch["weight"].to_numpy()
            for numbers, offsets, pieces in _packs([bytes(x) for x in batch["data"]], length):
                piece, start, run, least, content, twice = stretches(pieces, length, gram)
                text = np.array(numbers)[piece]
                yield pd.DataFrame({
                    "gram": least.view(np.int64), "content": content.view(np.int64), "key": keys[text],
                    "start": (start + np.array(offsets)[piece]).astype(np.int32), "run": run.astype(np.int32), "weight": weights[text], "twice": twice,
                })

    return cut


def _sort(length: int):
    def sort(group: pd.DataFrame) -> pd.DataFrame:
        group = group.groupby("stretch", as_index=False).agg({"weight": "sum", "data": "first"})
        gc.disable()  # many small lists and no cycles
        try:
            found = repeated_starts([bytes(x) for x in group["data"]], length, group["weight"])
        finally:
            gc.enable()
        rows = []
        for stretch, at in zip(group["stretch"], found, strict=True):
            if len(at):
                breaks = np.flatnonzero(np.diff(at) > length)
                rows += zip([stretch] * (len(breaks) + 1), at[np.r_[0, breaks + 1]], at[np.r_[breaks, -1]] + length, strict=True)
        return pd.DataFrame(rows, columns=["stretch", "begin", "end"])

    return sort


def _shared_stretches(strings: DataFrame, length: int, gram: int) -> DataFrame:
    """The stretches whose gram occurs more than once, with the stretches just before and behind them."""
    cut = strings.mapInPandas(_cut(length, gram), "gram long, content long, key long, start int, run int, weight int, twice boolean")
    cut = written(cut, "stretches")
    stretch = F.xxhash64("gram", "content", "run").alias("stretch")
    shared = (
        cut.groupBy("gram")
        .agg(F.sum("weight").alias("n"), F.bool_or("twice").alias("within"), F.min(stretch).alias("one"), F.max(stretch).alias("other"))
        .where("n > 1 OR within")
        .select("gram", (F.col("one") == F.col("other")).alias("alone"))
    )
    rows = cut.join(shared, "gram").select("key", "start", "run", "weight", "gram", "alone", stretch)
    # Repeated rows of one key count as copies, not as neighbours.
    rows = rows.repartition("key").groupBy("key", "start", "run", "gram", "alone", "stretch").agg(F.sum("weight").cast("int").alias("weight"))
    text = Window.partitionBy("key").orderBy("start")
    end = F.col("start") + F.col("run")
    return rows.withColumn("behind", F.when(F.lead("start").over(text) == end, F.lead("stretch").over(text))).withColumn(
        "before", F.when(F.lag(end).over(text) == F.col("start"), F.lag("stretch").over(text))
    )


def _distinct_stretches(shared: DataFrame) -> DataFrame:
    """One of each set of equal stretches, joined to its neighbours where all copies have the same ones.

    Only stretches that share their gram with no other are joined.  A joined run
    goes by the name of its first stretch.
    """

    def same(column):
        """What ``column`` holds, if it is the same for all copies."""
        return F.when((F.count(column) == F.count("*")) & (F.min(column) == F.max(column)), F.min(column)).alias(column)

    spots = shared.groupBy("stretch").agg(
        F.first("gram").alias("gram"), F.first("alone").alias("alone"), F.sum("weight").cast("int").alias("weight"),
        F.min(F.struct("key", "start", "run")).alias("at"), same("before"), same("behind"),
    )
    spots = spots.select("stretch", "gram", "alone", "weight", "before", "behind", "at.*")
    text = Window.partitionBy("key").orderBy("start")
    joined = F.col("alone") & F.lag("alone").over(text) & (F.lag("stretch").over(text) == F.col("before")) & (F.lag("behind").over(text) == F.col("stretch"))
    spots = spots.withColumn("new", F.when(joined, 0).otherwise(1)).withColumn("chain", F.sum("new").over(text))
    first = F.min(F.struct("start", "stretch", "gram", "weight")).alias("first")
    spots = spots.groupBy("key", "chain", F.floor(F.col("start") / JOINED_BYTES)).agg(first, F.sum("run").cast("int").alias("run"))
    return spots.select("key", "first.*", "run")


def repeated_ranges(strings: DataFrame, length: int = LENGTH, level: int = 0) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that start in more than one place.

    ``strings`` has ``key`` (long), ``data`` (binary) and ``weight`` (int, how
    often the string occurs).  Returns ``key, begin, end``; ranges may overlap.
    """
    gram = max(1, round(GRAMS[level] * length))
    shared = settled(lambda: _shared_stretches(strings, length, gram), "shared-stretches")
    spots = written(_distinct_stretches(shared), "distinct-stretches")
    volume = spots.groupBy("gram").agg(F.sum(F.col("run") + length).alias("bytes"))
    total, largest = volume.agg(F.sum("bytes"), F.max("bytes")).first()
    if not total:
        return shared.select("key", F.col("start").alias("begin"), F.col("start").alias("end"))
    per_text = spots.groupBy("key").agg(F.collect_list(F.struct("stretch", "gram", "weight", "start", "run")).alias("spots"))
    spot = F.col("spot")
    fetched = (
        strings.select("key", "data").join(per_text, "key")
        .select("data", F.explode("spots").alias("spot"))
        .select("spot.stretch", "spot.gram", "spot.weight", F.substring("data", spot["start"] + 1, spot["run"] + F.lit(length - 1)).alias("data"))
    )
    deeper = None
    if largest > LARGEST_GROUP and level + 1 < len(GRAMS):
        fetched = written(fetched, "stretch-bytes").join(volume, "gram")
        hot = fetched.where(F.col("bytes") > LARGEST_GROUP).select(F.col("stretch").alias("key"), "data", "weight")
        deeper = repeated_ranges(hot, length, level + 1).withColumnRenamed("key", "stretch")
        fetched = fetched.where(F.col("bytes") <= LARGEST_GROUP).drop("bytes")
    groups = F.pmod(F.xxhash64("gram"), F.lit(total // GROUP_BYTES + 1))
    found = fetched.groupBy(groups.alias("group")).applyInPandas(_sort(length), "stretch long, begin int, end int")
    found = found if deeper is None else found.unionByName(deeper)
    return shared.join(written(found, "repeats"), "stretch").select(
        "key", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end")
    )


def _merged(spans) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted((x["begin"], x["end"]) for x in spans) if spans is not None else ():
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((begin, end))
    return merged


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for data, spans in zip(batch.pop("data"), batch.pop("spans"), strict=True):
            data, spans = bytes(data), _merged(spans)
            gaps = zip([0, *(end for _, end in spans)], [*(begin for begin, _ in spans), len(data)], strict=True)
            kept = [data[a:b] for a, b in gaps]
            size, digest = sum(map(len, kept)), hashlib.sha256(b"".join(kept)).hexdigest()
            rows.append((len(data), len(data) - size, len(spans), digest, "".join(x.decode(errors="ignore") for x in kept)))
        found = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"], index=batch.index)
        yield pd.concat([batch, found], axis=1)


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes occurring more than once.

    All occurrences go, the first one too; strings never reach from one text
    into the next and are judged on the texts as given.  Null counts as empty,
    and texts shorter than ``length`` bytes stay whole.  A row that occurs
    twice repeats itself and so loses all strings of ``length`` bytes.

    Returns for every row ``doc_id, key`` (see ``row_key``), ``n_bytes,
    n_removed, n_spans, kept_sha256`` (of the remaining bytes) and
    ``kept_text``, the remaining text without characters that a cut divides.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    strings = documents.select(row_key().alias("key"), data.alias("data"), F.lit(1).alias("weight"))
    spans = settled(
        lambda: repeated_ranges(strings, length).groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("spans")),
        "repeated-ranges",
    )
    rows = documents.select("doc_id", row_key().alias("key"), data.alias("data")).join(spans, "key", "left")
    return rows.select("doc_id", "key", "data", "spans").mapInPandas(
        _without, "doc_id long, key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    )


def clean_documents(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with repeated strings removed from ``text``; all rows stay, null texts stay null."""
    kept = remove_repeats(documents, length).select("key", "kept_text").dropDuplicates(["key"])
    rows = documents.select(F.struct("*").alias("row"), row_key().alias("key")).join(kept, "key")
    return unpacked(rows, documents, text=F.when(F.col("row.text").isNotNull(), F.col("kept_text")))
