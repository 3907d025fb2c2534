"""Exact duplicates, found through a persistent index of text digests.

The index is a table bucketed and sorted by digest.  A batch of documents is
reduced to one row per digest, anti-joined with the index, and what is new is
appended.  The index side of these joins is never shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import written

WHITE_SPACE = r"[\x20\x09-\x0D]+"


class DigestIndex:
    """Digests of all texts seen so far and, for each, the document that was kept.

    ``path`` is a shared folder; opening the same path in another session
    continues the same index.  ``buckets`` must stay the same for a path.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, entries: DataFrame) -> None:
        """Add entries whose digests the index doesn't hold; repeating a batch adds nothing."""
        new = entries.join(self.read().hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)


def deduplicate(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for every document whether it stays, and add the new texts to ``index``.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty.  Of a text that the index doesn't know, the row with the
    most characters stays, then the smallest ``doc_id`` (null last).  A text
    that it knows keeps the document recorded there, so running a batch again
    after a failure gives the same answer.  Repeated rows of one ``doc_id``
    share its decision.  An empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every row;
    ``group_size`` counts the rows of this batch with that text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = written(
        documents.select(
            "doc_id",
            F.unhex(F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256)).alias("digest"),
            F.length(text).alias("n_chars"),
        ),
        "digests",
    )
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), F.col("doc_id")))
    groups = written(
        rows.groupBy("digest").agg(best.getField("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
        "digest-groups",
    )
    index.append(groups)
    decided = groups.select("digest", "group_size").join(index.read().hint("merge"), "digest")
    return rows.join(written(decided, "digest-decisions"), "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
