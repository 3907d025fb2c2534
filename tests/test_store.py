"""The table store: atomic versions, idempotent named versions, nothing deleted in place."""

import os
import tempfile

from ledgerlens.sources.store import TableStore


def _local(path: str) -> str:
    return path.replace("file:", "")


def test_publish_versions_and_partial_writes(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish(spark.createDataFrame([(1,)], "x long"), "t")
    store.publish(spark.createDataFrame([(2,), (3,)], "x long"), "t")
    assert sorted(r["x"] for r in store.read("t").collect()) == [2, 3]
    # a folder without a commit marker is an interrupted write and is never read
    os.makedirs(os.path.join(_local(store.table_dir("t")), "vzzzz.partial"))
    assert len(store.versions("t")) == 2
    assert sorted(r["x"] for r in store.read("t").collect()) == [2, 3]


def test_named_versions_are_written_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish(spark.createDataFrame([(1,)], "x long"), "t", version="v1")
    again = store.publish(spark.createDataFrame([(9,)], "x long"), "t", version="v1")
    assert [r["x"] for r in again.collect()] == [1]


def test_retry_after_interrupted_write_leaves_the_partial_folder(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    partial = os.path.join(_local(store.table_dir("t")), "v7.dead")
    os.makedirs(partial)
    store.publish(spark.createDataFrame([(5,)], "x long"), "t", version="v7")
    assert os.path.isdir(partial)
    assert [r["x"] for r in store.read_version("t", "v7").collect()] == [5]


def test_read_all_unions_one_version_per_epoch(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for epoch in (1, 2, 2, 3):
        store.publish(spark.createDataFrame([(epoch,)], "e long"), "parts", version=f"v{epoch:012d}")
    assert sorted(r["e"] for r in store.read_all("parts").collect()) == [1, 2, 3]
