"""Snapshots and change-feed merges: laws of the merge and the status history."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.balances import daily_balances
from ledgerlens.operators.snapshot import (
    SNAPSHOT_COLUMNS,
    invoice_current_snapshot,
    invoice_status_history,
    latest_version_per_invoice,
    merge_feed,
    with_load_columns,
)
from ledgerlens.operators.staging import stage_invoices
from ledgerlens.plans import incremental
from ledgerlens.plans.incremental import daily_moves, refresh_fact, stored_fact, versions_of
from ledgerlens.schemas import FACT_COLUMNS
from ledgerlens.plans import jobs
from ledgerlens.sources import default_store, read_landing
from ledgerlens.streaming.feed import alert_rows
from tests.helpers import invoice, invoices_frame


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _inputs(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    base = with_load_columns(stage_invoices(read_landing(spark, data, "invoices")))
    feed = stage_invoices(read_landing(spark, data, "invoice_updates"))
    return base, feed


def test_snapshot_has_one_row_per_distinct_id(spark, odd):
    staged = stage_invoices(read_landing(spark, odd, "invoices"))
    snap = invoice_current_snapshot(staged)
    ids = staged.where(F.col("invoice_id").isNotNull()).select("invoice_id").distinct()
    assert snap.count() == snap.select("invoice_id").distinct().count() == ids.count()
    latest = staged.groupBy("invoice_id").agg(F.max("created_at_utc").alias("t"))
    joined = snap.join(latest, "invoice_id").where(~F.col("created_at_utc").eqNullSafe(F.col("t")))
    assert joined.count() == 0


def test_batchwise_merge_equals_merge_at_once(spark):
    base, feed = _inputs(spark, "sf0.001")
    at_once = merge_feed(base, feed)
    state = latest_version_per_invoice(base).select(*SNAPSHOT_COLUMNS)
    for lo, hi in [(1, 30), (31, 31), (32, 95)]:
        state = merge_feed(state, feed.where(F.col("batch_id").between(lo, hi))).checkpoint()
    assert _same(at_once, state)
    # applying a batch again changes nothing
    assert _same(state, merge_feed(state, feed.where(F.col("batch_id") == 31)))


def test_as_of_batch_zero_is_the_landing_snapshot(spark):
    base, feed = _inputs(spark, "sf0.001")
    zero = merge_feed(base, feed, through_batch=0).select("invoice_id", "created_at_utc")
    current = invoice_current_snapshot(base.drop("loaded_at", "batch_id")).select("invoice_id", "created_at_utc")
    assert _same(zero, current)


def test_incremental_refresh_equals_full_rebuild(spark):
    for folder in ("sf0.001", "odd"):
        base, feed = _inputs(spark, folder)
        snap = latest_version_per_invoice(base).select(*SNAPSHOT_COLUMNS)
        merged = merge_feed(snap, feed)
        moves = daily_moves(versions_of(snap, feed), versions_of(merged, feed))
        fact = refresh_fact(stored_fact(snap), moves)
        assert _same(fact, stored_fact(merged))
        assert _same(fact.select(*FACT_COLUMNS), daily_balances(merged))


def test_late_events_move_nothing(spark):
    """The invoices are made up for the test."""
    rows = [invoice(i, i, "paid", 10, 1, 1, "2024-01-05T00:00:00Z") for i in (1, 2)]
    late = [invoice(1, 1, "refunded", 10, 1, 1, "2024-01-01T00:00:00Z")]
    snap, feed = (with_load_columns(stage_invoices(invoices_frame(spark, x))) for x in (rows, late))
    assert daily_moves(None, feed, snap, feed).count() == 0


@pytest.mark.parametrize("looked_up", [0, 100_000])
def test_many_and_few_changes_move_the_same(spark, monkeypatch, looked_up):
    """The invoices are made up for the test."""
    monkeypatch.setattr(incremental, "LOOKED_UP", looked_up)
    day = "2024-02-{:02}T00:00:00Z".format
    rows = [invoice(i, i % 3, "paid", 10 + i, 1, 1, day(1 + i % 9)) for i in range(40)]
    changed = [invoice(i, i % 2, "paid", 90 * i, 1, 1, day(i)) for i in range(1, 20, 3)] + [invoice(99, 7, "paid", 1, 1, 1, day(3))]
    snap, feed = (
        latest_version_per_invoice(with_load_columns(stage_invoices(invoices_frame(spark, x)))).select(*SNAPSHOT_COLUMNS)
        for x in (rows, changed)
    )
    fact, rebuilt = refresh_fact(stored_fact(snap), daily_moves(None, feed, snap, feed)), stored_fact(merge_feed(snap, feed))
    assert _same(fact, rebuilt)
    assert _same(alert_rows(fact), alert_rows(rebuilt)) and alert_rows(fact).count() > 0


def test_refresh_moves_an_invoice_between_organizations_and_days(spark):
    rows = [invoice(1, 1, "paid", 10, 1, 1, "2024-01-01T00:00:00Z"), invoice(2, 1, "paid", 5, 1, 1, "2024-01-02T00:00:00Z"),
            invoice(3, 2, "open", None, 1, None, "2024-01-01T00:00:00Z"), invoice(4, 2, "paid", None, 1, 1, "2024-01-01T00:00:00Z")]
    changed = [invoice(1, None, "refunded", 10, 2, 1, "2024-01-03T00:00:00Z"), invoice(3, 1, "paid", 7, 1, 1, "2024-01-02T00:00:00Z")]
    snap = latest_version_per_invoice(with_load_columns(stage_invoices(invoices_frame(spark, rows))))
    feed = with_load_columns(stage_invoices(invoices_frame(spark, changed)))
    moves = daily_moves(versions_of(snap, feed), versions_of(merge_feed(snap, feed), feed))
    fact = refresh_fact(stored_fact(snap), moves)
    got = {(r[0], str(r[1])): (r[2], r[3], r[6]) for r in fact.collect()}
    # organization 2 keeps only an invoice without an amount, so its change is null again
    assert got == {(1, "2024-01-02"): (12, 2, 12), (2, "2024-01-01"): (None, 1, None), (None, "2024-01-03"): (-20, 1, -20)}


def test_snapshot_takes_one_shuffle_and_one_sort(spark):
    base, _ = _inputs(spark, "sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = latest_version_per_invoice(base)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange ") == plan.count("Sort [") == 1


def test_status_history_intervals(spark):
    base, feed = _inputs(spark, "sf0.001")
    h = invoice_status_history(base.drop("loaded_at", "batch_id"), feed.drop("loaded_at", "batch_id"))
    assert h.where(F.col("valid_to") <= F.col("valid_from")).count() == 0
    current = h.where("is_current").groupBy("invoice_id").agg(F.max("valid_from").alias("t"))
    latest = h.groupBy("invoice_id").agg(F.max("valid_from").alias("t"))
    assert _same(current, latest)


def test_incremental_jobs_equal_full_rebuild_and_write_once(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    base, feed = _inputs(spark, "odd")
    merged = jobs.incremental_invoice_merge(spark, data)
    assert _same(merged, merge_feed(base, feed))
    fact = jobs.incremental_balance_refresh(spark, data)
    assert _same(fact, daily_balances(merged))
    store, tables = default_store(spark), jobs._feed_state(spark, data)
    versions = [store.versions(t) for t in tables]
    assert jobs.incremental_invoice_merge(spark, data).count() == merged.count()
    assert _same(jobs.incremental_balance_refresh(spark, data), fact)
    assert [store.versions(t) for t in tables] == versions


def test_merge_picks_latest_event_then_latest_load(spark):
    import datetime as dt

    base, feed = _inputs(spark, "odd")
    rows = base.unionByName(with_load_columns(feed)).where(F.col("invoice_id").isNotNull())
    low = dt.datetime.min
    best = {}
    for r in rows.select("invoice_id", "created_at_utc", "loaded_at").collect():
        key = (r["created_at_utc"] or low, r["loaded_at"] or low)
        if r["invoice_id"] not in best or key > best[r["invoice_id"]]:
            best[r["invoice_id"]] = key
    merged = merge_feed(base, feed)
    got = {
        r["invoice_id"]: (r["created_at_utc"] or low, r["loaded_at"] or low)
        for r in merged.select("invoice_id", "created_at_utc", "loaded_at").collect()
    }
    assert got == best
    assert merged.exceptAll(rows.select(*SNAPSHOT_COLUMNS)).count() == 0
