"""Feed streams: resume after a stop, replayed epochs, and equality with the batch jobs."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlens.operators.balances import daily_balances
from ledgerlens.operators.snapshot import merge_feed, with_load_columns
from ledgerlens.operators.staging import stage_invoices
from ledgerlens.schemas import FACT_COLUMNS
from ledgerlens.sources import landing_path, read_landing
from ledgerlens.sources.store import TableStore
from ledgerlens.streaming.feed import (
    FeedMaintainer,
    alert_rows,
    count_feed_rows,
    current_snapshot,
    maintain_feed,
)


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _write_part(folder, table, lo, hi, name):
    batch = pc.field("batch_id")
    part = table.filter((batch >= lo) & (batch <= hi))
    pq.write_table(part, os.path.join(folder, name))


def test_feed_maintenance_resumes_and_matches_batch(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed_table = pq.read_table(landing_path(data, "invoice_updates"))
    feed_dir = tempfile.mkdtemp(prefix="feed-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-store-"))
    _write_part(feed_dir, feed_table, 1, 30, "part-001.parquet")
    _write_part(feed_dir, feed_table, 31, 60, "part-002.parquet")
    args = (spark, landing_path(data, "invoices"), feed_dir, store, "balances")
    tables = maintain_feed(*args, with_balances=True, with_alerts=True, max_files_per_trigger=1, compact_every=2)
    versions_before = store.versions(tables.alerts)
    assert len(store.versions(tables.snapshot)) == 2  # the initial base and one compaction
    # the job stops here; new files arrive and it is started again
    _write_part(feed_dir, feed_table, 61, 1000, "part-003.parquet")
    tables = maintain_feed(*args, with_balances=True, with_alerts=True, max_files_per_trigger=1, compact_every=2)
    assert len(store.versions(tables.alerts)) == len(versions_before) + 1

    base = with_load_columns(stage_invoices(read_landing(spark, data, "invoices")))
    merged = merge_feed(base, stage_invoices(read_landing(spark, data, "invoice_updates")))
    assert _same(current_snapshot(store, tables), merged)
    assert _same(current_snapshot(store, tables, upto=2), merge_feed(base, stage_invoices(
        read_landing(spark, data, "invoice_updates")).where(F.col("batch_id") <= 60)))
    assert _same(store.read(tables.fact).select(*FACT_COLUMNS), daily_balances(merged))
    assert _same(store.read(tables.alerts), alert_rows(daily_balances(merged)))

    # replaying an epoch that was already committed writes nothing
    maintainer = FeedMaintainer(store, tables)
    maintainer(spark.read.parquet(os.path.join(feed_dir, "part-001.parquet")), 0)
    assert len(store.versions(tables.alerts)) == len(versions_before) + 1


def test_feed_quality_stream(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-q-"))
    got = count_feed_rows(spark, landing_path(data, "invoice_updates"), store)
    staged = with_load_columns(stage_invoices(read_landing(spark, data, "invoice_updates")))
    rows = staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    distinct = staged.distinct().groupBy("batch_id").agg(F.count(F.lit(1)).alias("d"))
    want = {r["batch_id"]: (r["rows"], r["rows"] - r["d"]) for r in rows.join(distinct, "batch_id").collect()}
    out = {r["batch_id"]: (r["rows"], r["repeats"]) for r in got.collect()}
    assert out == want
    assert all(r["invalid"] <= r["rows"] for r in got.collect())


def test_feed_quality_counts_repeats_across_files(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    feed_table = pq.read_table(landing_path(data, "invoice_updates"))
    feed_dir = tempfile.mkdtemp(prefix="feed-q-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="stream-q2-"))
    _write_part(feed_dir, feed_table, 1, 2, "part-001.parquet")
    first = {r["batch_id"]: r for r in count_feed_rows(spark, feed_dir, store).collect()}
    _write_part(feed_dir, feed_table, 2, 3, "part-002.parquet")
    second = {r["batch_id"]: r for r in count_feed_rows(spark, feed_dir, store).collect()}
    assert sorted(first) == [1, 2] and sorted(second) == [1, 2, 3]
    assert second[1] == first[1]
    assert second[2]["rows"] == 2 * first[2]["rows"]
    assert second[2]["repeats"] == first[2]["rows"] + first[2]["repeats"]
