"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

#: For each running ``settled`` of a thread, the folders that were written for it.
_running = threading.local()


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: steps that read the table again neither repeat the
    work above it nor depend on an executor that may be gone by then.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{label}-{uuid.uuid4().hex}"
    open_lists = getattr(_running, "folders", [])
    if open_lists:
        open_lists[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], label: str) -> DataFrame:
    """Write what ``build`` returns, then remove the tables that were written on the way.

    Nothing that ``build`` made may be used elsewhere, as its tables are gone.
    """
    if not hasattr(_running, "folders"):
        _running.folders = []
    _running.folders.append([])
    try:
        result = build()
    except BaseException:
        _running.folders.pop()
        raise
    made = _running.folders.pop()
    result = written(result, label)
    context = result.sparkSession.sparkContext
    for folder in made:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's id and text, also defined where either is null."""
    return F.xxhash64(F.lit(1), F.col(doc_id), F.lit(2), F.col(text))


def unpacked(df: DataFrame, documents: DataFrame, **replaced: Column) -> DataFrame:
    """The columns of ``documents`` out of the struct column ``row``, some of them replaced."""
    return df.select(*[replaced.get(c, F.col("row").getField(c)).alias(c) for c in documents.columns])
