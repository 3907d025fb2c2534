"""Token ids of a corpus in compressed files that can be read back in any order.

The files are Parquet.  A row is a segment of whole documents in ascending
``doc_id`` order: their ids and token counts, and the ids of all tokens in
independently coded, checksummed blocks (see ``range_coder``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm import range_coder
from ledgerlens.llm.tokens import word_ids

SEGMENT_TOKENS = 1 << 21
SEGMENTS = "part int, number int, n_tokens long, doc_ids array<long>, lengths array<int>, blocks array<binary>"


def _segments(tokenizer: str, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part, number = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, texts, held = [], [], 0

        def segment():
            ids = np.frombuffer(b"".join(texts), "<u4")
            lengths = [len(x) // 4 for x in texts]
            row = (part, number, len(ids), doc_ids, lengths, range_coder.encode(ids))
            return pd.DataFrame([row], columns=["part", "number", "n_tokens", "doc_ids", "lengths", "blocks"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = words.encode(text or "") + end
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                texts.append(ids)
                held += len(ids) // 4
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    doc_ids, texts, held, number = [], [], 0, number + 1
        if texts:
            yield segment()

    return code


def write_ids(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Write the token ids of all documents, each followed by ``end_id``, in ascending ``doc_id`` order.

    Null texts count as empty; a null ``doc_id`` comes first.  Repeated rows
    are written as often as they occur.  ``path`` must not exist yet.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(_segments(tokenizer, end_id), SEGMENTS).write.parquet(path)


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start, doc_ids, lengths, blocks in zip(batch["start"], batch["doc_ids"], batch["lengths"], batch["blocks"], strict=True):
            ids = range_coder.decode([bytes(x) for x in blocks]).astype("<u4").tobytes()
            ends = np.cumsum(lengths)
            begins = ends - lengths
            data = [ids[4 * a : 4 * b] for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
            yield pd.DataFrame({"doc_id": pd.array(doc_ids, "Int64"), "start": start + begins, "n_tokens": lengths, "ids": data})


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id, start`` (tokens of all documents before it), ``n_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.  A damaged block
    fails the job.
    """
    segments = spark.read.parquet(path)
    # One row for each file part is enough to know where each part starts.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.select("part", "number", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("within"))
    starts = starts.join(parts, "part").select("part", "number", (F.col("part_start") + F.col("within")).alias("start"))
    rows = segments.join(starts, ["part", "number"]).select("start", "doc_ids", "lengths", "blocks")
    return rows.mapInPandas(_decoded, "doc_id long, start long, n_tokens long, ids binary")
