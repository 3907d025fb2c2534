"""Near duplicates by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.scratch import row_key, settled, unpacked, written

BITS = 64
#: Fingerprints are cut into so many blocks; groups with too many members are cut again, finer.
BLOCKS = (6, 9, 12)
LARGEST_GROUP = 20_000


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it.

    Words are runs without ASCII white space, in lower case as far as A-Z go.
    Shorter texts are one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(x) + 1 for x in words]) - 1
    n = max(1, len(words) - shingle + 1)
    begins = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(begins, ends[-n:].tolist(), strict=True)], np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > n
    return int.from_bytes(np.packbits(set_bits).tobytes(), "big")


def _fingerprints(shingle: int):
    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(x, shingle) for x in batch.pop("text")], np.uint64)
            yield batch.assign(fingerprint=values.view(np.int64))

    return made


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= distance


def _linked(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all values within ``distance`` bits of each other, one less than a component has values."""
    while len(values) > 1:
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            here = reached.pop()
            near = _near(values, here, distance)
            if near.any():
                yield from ((int(here), int(x)) for x in values[near])
                reached += list(values[near])
                values = values[~near]


def _verify(distance: int):
    """Compare the fingerprints of each block value; rows come sorted by block value."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_block, held = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def links(block, value):
            starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(block) else np.zeros(0, int)
            sizes = np.diff(np.r_[starts, len(block)])
            pairs = starts[sizes == 2]
            near = pairs[_near(value[pairs], value[pairs + 1], distance)]
            found = list(zip(value[near].tolist(), value[near + 1].tolist(), strict=True))
            for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                found += _linked(value[start : start + size], distance)
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        for batch in batches:
            block, value = np.r_[held_block, batch["block"].to_numpy()], np.r_[held, batch["fingerprint"].to_numpy()]
            if not len(block):
                continue
            last = np.searchsorted(block, block[-1])
            yield links(block[:last], value[:last])
            held_block, held = block[last:], value[last:]
        yield links(held_block, held)

    return verify


def near_links(fingerprints: DataFrame, distance: int, level: int = 0) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Values are cut into blocks.  Two that differ in ``distance`` bits agree in all
    blocks but as many, so they meet under at least one set of blocks.  Each
    set's groups are then compared bit by bit.
    """
    blocks = max(BLOCKS[level], distance + 1)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen) for chosen in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    chosen = F.explode(F.array(*[F.struct(F.lit(i).alias("set"), F.lit(m).cast("long").alias("mask")) for i, m in enumerate(signed)]))
    rows = fingerprints.select("fingerprint", chosen.alias("blocks"))
    rows = rows.select("fingerprint", F.xxhash64(F.col("blocks.set"), F.col("fingerprint").bitwiseAND(F.col("blocks.mask"))).alias("block"))
    sizes = rows.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    met = written(rows.join(sizes, "block"), "fingerprint-blocks")
    finer = None
    if level + 1 < len(BLOCKS):
        hot = met.where(F.col("n") > LARGEST_GROUP)
        if not hot.isEmpty():
            finer = near_links(written(hot.select("fingerprint").distinct(), "hot-fingerprints"), distance, level + 1)
            met = met.where(F.col("n") <= LARGEST_GROUP)
    met = met.select("block", "fingerprint").repartition("block").sortWithinPartitions("block", "fingerprint")
    links = met.mapInPandas(_verify(distance), "a long, b long")
    return links if finer is None else links.unionByName(finer)


def _components(rows: DataFrame, distance: int) -> DataFrame:
    """Every distinct fingerprint with its smallest ``doc_id`` and the least fingerprint that it is linked to."""
    values = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    components = connected_components(near_links(values.select("fingerprint"), distance))
    values = values.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return values.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns for every row ``doc_id, key`` (see ``row_key``), ``fingerprint``
    (16 hex digits), ``component_id``, the smallest ``doc_id`` of the group, and
    ``component``, a key of the group.
    Null and wordless texts have fingerprint 0 and are linked like any other.
    Null ids count only where a group has no other.  Repeated rows share a group.
    """
    rows = documents.select("doc_id", row_key().alias("key"), "text")
    rows = written(rows.mapInPandas(_fingerprints(shingle), "doc_id long, key long, fingerprint long"), "fingerprints")
    values = settled(lambda: _components(rows, distance), "components")
    least = values.groupBy("component").agg(F.min("least_id").alias("component_id"))
    values = values.join(least, "component").select("fingerprint", "component_id", "component")
    return rows.join(values, "fingerprint").select(
        "doc_id", "key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "component"
    )


def one_of_each(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` reduced to one row of each group of near duplicates, the one with the smallest ``doc_id``."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).getField("key")
    kept = near_duplicates(documents, shingle, distance).groupBy("component").agg(first.alias("key")).select("key")
    rows = documents.select(F.struct("*").alias("row"), row_key().alias("key")).join(kept, "key", "left_semi")
    return unpacked(rows.dropDuplicates(["key"]), documents)
