"""Shards of equal capacity by best-fit-decreasing bin packing of indivisible groups."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import written


def best_fit(sizes: Iterable[tuple[int, int]], capacity: int, most: int | None = None) -> list[tuple[int, int, int]] | None:
    """Place items given as ``(size, count)``, largest first, each into the fullest bin that has room.

    Returns ``(size, bin, count)`` in the order of placing, or None if that
    takes more than ``most`` bins.  A bin that took an item stays the fullest
    one, so equal items enter it together.
    """
    rooms: list[tuple[int, int]] = []
    used, placed = 0, []
    for size, count in sorted(sizes, reverse=True):
        while count:
            at = bisect_left(rooms, (size, -1))
            if at < len(rooms):
                room, number = rooms.pop(at)
            elif used == most:
                return None
            else:
                room, number, used = capacity, used, used + 1
            n = min(count, max(1, room // size))
            placed.append((size, number, n))
            insort(rooms, (room - n * size, number))
            count -= n
    return placed


def best_fit_decreasing(items: Iterable[tuple[str, int]], capacity: int) -> dict[str, int]:
    """Bin number of every item; each item must fit into an empty bin."""
    ordered = sorted(items, key=lambda x: (-x[1], x[0]))
    placed = best_fit(Counter(size for _, size in ordered).items(), capacity)
    bins = [number for _, number, n in placed for _ in range(n)]
    return {name: number for (name, _), number in zip(ordered, bins, strict=True)}


def _into(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Pack into at most ``shards`` bins of the smallest capacity for which that works."""
    total, largest = sum(s * n for s, n in sizes), max((s for s, _ in sizes), default=0)
    low = high = max(largest, -(-total // shards))
    step = 1
    while (placed := best_fit(sizes, high, shards)) is None:
        low, high, step = high + 1, high + step, 2 * step
    while low < high:
        middle = (low + high) // 2
        tried = best_fit(sizes, middle, shards)
        if tried is None:
            low = middle + 1
        else:
            high, placed = middle, tried
    return placed


def shard(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Distribute documents over ``shards`` shards of nearly equal bytes.

    A document weighs the UTF-8 bytes of its text (null: none) plus one.
    Copies of a text are one group and land in one shard.  Every group is packed
    by its size.  The packing works on the number of groups of each size, and
    there are at most about the square root of twice all bytes different sizes.
    Only a group that is larger than a whole shard is divided, since no shard
    could hold it.

    Returns ``doc_id, size, text_crc32, shard, slot`` for every row; ``slot``
    numbers the rows of a shard from 0 without gaps, in no particular order.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(
        documents.select(
            "doc_id",
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.md5(F.concat(F.col("text").isNull().cast("string"), text)).alias("copy_of"),
        ),
        "shard-sizes",
    )
    groups = _groups(rows)
    total, largest, n_rows = groups.agg(F.sum("bytes"), F.max("bytes"), F.sum("n")).first()
    share = max(1, (total or 0) // shards)
    if (largest or 0) > share:
        # Fewer than 2 * shards groups are that large.
        parts = groups.where(F.col("bytes") > share).select("copy_of", F.ceil(F.col("bytes") * 4 / share).alias("parts"))
        part = F.concat_ws(" ", "copy_of", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("string"))
        rows = rows.join(F.broadcast(parts), "copy_of", "left").withColumn("copy_of", part).drop("parts")
        groups = _groups(rows)
    sizes = [(r["bytes"], r["groups"]) for r in groups.groupBy("bytes").agg(F.count("*").alias("groups")).collect()]
    ranges, dealt = [], Counter()
    for size, number, n in _into(sizes, shards):
        ranges.append((size, number, dealt[size], dealt[size] + n))
        dealt[size] += n
    ranges = documents.sparkSession.createDataFrame(ranges, "bytes long, shard int, first long, until long")
    ranked = _numbered(groups, "bytes", ["copy_of"], sum(dealt.values()))
    homes = ranked.join(F.broadcast(ranges), "bytes").where("first <= number AND number < until").select("copy_of", "shard")
    rows = written(rows.join(homes, "copy_of").select("doc_id", "size", "text_crc32", "shard"), "sharded")
    return _numbered(rows, "shard", ["doc_id", "text_crc32"], n_rows or 0).select(
        "doc_id", "size", "text_crc32", "shard", F.col("number").alias("slot")
    )


def _groups(rows: DataFrame) -> DataFrame:
    return written(rows.groupBy("copy_of").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")), "shard-groups")


def _numbered(rows: DataFrame, within: str, order: list[str], n_rows: int) -> DataFrame:
    """Add ``number``, from 0 for each value of ``within``, counting in hashed pieces side by side."""
    rows = rows.withColumn("piece", F.pmod(F.xxhash64(*order), F.lit(n_rows // 100_000 + 64)))
    counts = rows.groupBy(within, "piece").agg(F.count("*").alias("size_of_piece"))
    before = Window.partitionBy(within).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(within, "piece", F.coalesce(F.sum("size_of_piece").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(within, "piece").orderBy(*order))
    numbered = rows.withColumn("place", place).join(counts, [within, "piece"])
    return numbered.withColumn("number", F.col("before") + F.col("place") - 1).drop("piece", "place", "before")
