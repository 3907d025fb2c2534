"""Batch-by-batch feed application and CSV exports."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.operators.balances import daily_balances
from ledgerlens.operators.snapshot import merge_feed, with_load_columns
from ledgerlens.operators.staging import stage_invoices
from ledgerlens.plans.incremental import apply_feed, apply_feed_to_balances, latest_snapshot_version, read_snapshot
from ledgerlens.sources import read_landing
from ledgerlens.sources.store import TableStore, export_csv
from tests.helpers import invoice, invoices_frame


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_new_batches_are_merged_and_known_ones_skipped(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="batches-"))
    landing = stage_invoices(read_landing(spark, data, "invoices"))
    feed = stage_invoices(read_landing(spark, data, "invoice_updates"))
    upto = lambda n: feed.where(F.col("batch_id") <= n)
    for batch in (1, 3):
        apply_feed(store, "snap", landing, upto(batch))
    after_three = read_snapshot(store, "snap", latest_snapshot_version(store, "snap"))
    assert store.versions("snap") == ["v000000000000"], "a few new batches don't rewrite the snapshot"
    assert store.versions("snap_changes") == [f"v{n:012d}" for n in (1, 3)]
    assert _same(apply_feed(store, "snap", landing, upto(2)), after_three)
    assert len(store.versions("snap_changes")) == 2
    assert _same(after_three, merge_feed(with_load_columns(landing), feed, through_batch=3))


def test_repeated_events_of_few_invoices_do_not_rewrite_the_snapshot(spark):
    """The invoices are made up for the test."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="repeats-"))
    day = "2024-01-{:02}T00:00:00Z".format
    landing = stage_invoices(invoices_frame(spark, [invoice(i, i, "open", 10, 1, 1, day(1)) for i in range(8)]))
    events = stage_invoices(invoices_frame(spark, [invoice(1, 1, "paid", 10, 1, 1, day(d)) for d in range(2, 9)]))
    feed = events.withColumn("batch_id", F.lit(1).cast("long")).withColumn("loaded_at", F.lit("2024-02-01").cast("timestamp"))
    merged = apply_feed(store, "snap", landing, feed)
    assert len(store.versions("snap")) == len(store.versions("snap_changes")) == 1
    assert _same(merged, merge_feed(with_load_columns(landing), feed))


def test_balances_follow_the_feed_and_go_on_after_a_stop(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="balances-"))
    landing = stage_invoices(read_landing(spark, data, "invoices"))
    feed = stage_invoices(read_landing(spark, data, "invoice_updates"))
    apply_feed_to_balances(store, "snap", "fact", landing, feed.where("batch_id <= 20"))
    # a run that stopped after the snapshot leaves the fact behind by some batches
    apply_feed(store, "snap", landing, feed.where("batch_id <= 40"))
    fact = apply_feed_to_balances(store, "snap", "fact", landing, feed)
    assert _same(fact, daily_balances(merge_feed(with_load_columns(landing), feed)))


def test_batches_that_grow_or_are_corrected_are_merged_again(spark):
    """The invoices are made up for the test."""
    store = TableStore(spark, tempfile.mkdtemp(prefix="changes-"))
    day = "2024-01-0{}T00:00:00Z".format

    def staged(*rows):
        """Feed rows of ``(batch, invoice)``."""
        feed = stage_invoices(invoices_frame(spark, [r for _, r in rows]))
        batches = spark.createDataFrame([(r[0], b) for b, r in rows], "invoice_id long, batch_id long")
        return feed.join(batches, "invoice_id").withColumn("loaded_at", F.lit("2024-02-01").cast("timestamp"))

    landing = stage_invoices(invoices_frame(spark, [invoice(i, i, "paid", 10, 1, 1, day(1)) for i in (1, 2, 3, 4)]))
    first = (1, invoice(1, 1, "paid", 20, 1, 1, day(5)))
    second = (2, invoice(2, 2, "paid", 30, 1, 1, day(5)))
    late = (2, invoice(3, 3, "paid", 40, 1, 1, day(5)))
    unnumbered = (None, invoice(4, 4, "refunded", 5, 1, 1, day(6)))
    third = (3, invoice(5, 1, "paid", 50, 1, 1, day(7)))
    corrected = (1, invoice(1, 9, "paid", 7, 1, 1, day(4)))
    steps = [
        (first, second), (first, second, late), (first, second, late, unnumbered), (first, second, late, unnumbered, third),
        (corrected, second, late, unnumbered, third), (corrected, second, late, (None, invoice(6, 4, "paid", 5, 1, 1, day(6))), third),
    ]
    for rows in steps:
        feed = staged(*rows)
        rebuilt = merge_feed(with_load_columns(landing), feed)
        fact = apply_feed_to_balances(store, "snap", "fact", landing, feed)
        assert _same(apply_feed(store, "snap", landing, feed), rebuilt)
        assert _same(fact, daily_balances(rebuilt))
        assert len(store.versions("snap")) + len(store.versions("snap_changes")) == len(store.versions("fact")) == steps.index(rows) + 2


def test_csv_export_writes_plain_decimals_and_iso_dates(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    fact = daily_balances(stage_invoices(read_landing(spark, data, "invoices"))).where(F.col("balance_date").isNotNull())
    folder = os.path.join(tempfile.mkdtemp(prefix="export-"), "fact")
    export_csv(fact, folder)
    lines = []
    for path in glob.glob(os.path.join(folder, "*.csv")):
        with open(path, encoding="utf-8") as f:
            lines += f.read().splitlines()
    header = lines[0].split(",")
    assert header[:2] == ["organization_id", "balance_date"]
    first = [line for line in lines[1:] if line != lines[0]][0].split(",")
    assert len(first[1]) == 10 and first[1][4] == "-"
    balance = first[header.index("balance_usd")]
    assert "E" not in balance and len(balance.split(".")[1]) == 14
    assert len([line for line in lines if line != lines[0]]) == fact.count()
