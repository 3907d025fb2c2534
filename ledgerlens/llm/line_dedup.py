"""Repeated passages of lines, found through overlapping windows of three lines.

DataFrame functions only: the whole path runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import row_key, settled, unpacked, written

#: ASCII white space that a line can hold; a line of nothing else is blank.
BLANK = " \t\r\x0b\f"


def _windows(documents: DataFrame) -> DataFrame:
    """Every window of three consecutive lines that are not blank, by hash and position."""
    solid = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.xxhash64(line).alias("hash"), (F.btrim(line, F.lit(BLANK)) != "").alias("solid"))),
        lambda x: x["solid"],
    )
    rows = documents.select(row_key().alias("key"), "doc_id", solid.alias("lines"))
    zipped = F.arrays_zip(
        F.col("lines").alias("a"),
        F.slice("lines", F.lit(2), F.size("lines") + 1).alias("b"),
        F.slice("lines", F.lit(3), F.size("lines") + 1).alias("c"),
    )
    rows = rows.where(F.size("lines") >= 3).select("key", "doc_id", F.explode(zipped).alias("w"))
    a, b, c = (F.col(f"w.{x}") for x in "abc")
    return rows.where(c.isNotNull()).select(
        "key",
        "doc_id",
        a["at"].alias("first"),
        c["at"].alias("last"),
        F.xxhash64(a["hash"], b["hash"], c["hash"]).alias("hash"),
        F.hash(c["hash"], b["hash"], a["hash"]).alias("check"),
    )


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Positions of the lines to remove, as ``key`` (see ``row_key``) and an array ``removed``.

    The first occurrence of a window is the one with the smallest ``doc_id``
    (null first), then the earliest position; all later ones are covered.  Where a later
    occurrence overlaps the first in the same text, the first stays whole.
    """
    windows = written(_windows(documents), "line-windows")
    repeated = (
        windows.groupBy("hash", "check")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "key", "first", "last")).alias("origin"))
        .where("n > 1")
    )
    here = F.col("origin.key") == F.col("key")
    later = ~(here & (F.col("origin.first") == F.col("first")))
    start = F.when(here, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    return (
        windows.join(repeated, ["hash", "check"])
        .where(later)
        .select("key", start.alias("start"), "last")
        .where("start <= last")
        .groupBy("key")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "last")))).alias("removed"))
    )


def remove_repeated_lines(documents: DataFrame, with_counts: bool = False) -> DataFrame:
    """``documents`` without the lines that repeat an earlier passage of three lines or more.

    All rows and columns stay; only ``text`` changes.  Lines that are empty or hold only white space never count
    towards a passage; those inside a removed one go with it.  Texts with fewer
    than three lines, empty and null texts stay as they are.  Of repeated rows
    (same ``doc_id`` and text) all keep their lines, as they are one document.
    With ``with_counts``, the result is ``doc_id, text, n_lines, n_removed``.
    """
    removed = settled(lambda: repeated_lines(documents), "repeated-lines")
    rows = documents.select(F.struct("*").alias("row"), row_key().alias("key"))
    lines = F.split(F.col("row.text"), "\n")
    # The array of lines crosses the exchange, so that each line is looked up, not split again.
    rows = rows.select("key", F.col("row").dropFields("text").alias("row"), lines.alias("lines"))
    # A broadcast would need all removed positions on every machine, and they grow with the documents.
    rows = rows.join(removed.hint("merge"), "key", "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")
    )
    if with_counts:
        n_removed = F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed"))
        return rows.select(F.col("row.doc_id"), text.alias("text"), F.size("lines").alias("n_lines"), n_removed.alias("n_removed"))
    return unpacked(rows, documents, text=text)
