"""Payments, matching, receivables and restated balances on small ledgers made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.payments import invoice_payment_matching, payment_dated_balances, receivables_aging
from ledgerlens.operators.restatements import balance_restatements
from ledgerlens.operators.staging import stage_invoices
from ledgerlens.schemas import PAYMENTS_LANDING
from tests.helpers import invoice, invoices_frame, ts

D = dt.date


def payment(payment_id, invoice_id, kind, amount, day, rate=1):
    at = day and ts(f"{day}T12:00:00Z")
    return payment_id, invoice_id, kind, None if amount is None else Decimal(amount), "usd", Decimal(rate), at


def payments_frame(spark, *rows):
    return spark.createDataFrame(rows, PAYMENTS_LANDING)


def plain(df):
    return {tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()}


def test_balances_by_payment_day(spark):
    staged = stage_invoices(invoices_frame(spark, [
        invoice(1, 7, "paid", 1, 1, 1, "2024-01-01T00:00:00Z"),
        invoice(-1, -5, "open", 1, 1, 1, "2024-01-01T00:00:00Z"),
        invoice(2, None, "paid", 1, 1, 1, None),
    ]))
    moved = payments_frame(
        spark,
        payment(1, 1, "PAYMENT", 100, "2024-03-01"), payment(1, 1, "PAYMENT", 100, "2024-03-01"),
        payment(2, -1, "refund", 30, "2024-03-02", rate=2), payment(3, 1, "payment", 5, None),
        payment(4, 1, " payment", 999, "2024-03-02"), payment(5, 2, "payment", None, "2024-03-02"),
        payment(6, None, "payment", 8, "2024-03-03"), payment(7, 99, None, 8, "2024-03-03"),
    )
    assert plain(payment_dated_balances(moved, staged)) == {
        (5, D(2024, 3, 1), 1, 0, 100, 100), (5, D(2024, 3, 2), 0, 1, -60, 40), (5, None, 1, 0, 5, 45),
        (None, D(2024, 3, 2), 1, 0, None, None), (None, D(2024, 3, 3), 1, 0, 8, 8),
    }


def test_matching_of_invoices_and_payments(spark):
    day = "2024-01-01T00:00:00Z"
    staged = stage_invoices(invoices_frame(spark, [
        invoice(1, 1, "paid", 10, 1, 1, day), invoice(-1, 1, "PAID", 10, 1, 1, day),
        invoice(2, 1, "paid", 10, 1, 1, day), invoice(3, 1, None, 10, 1, 1, day), invoice(4, 1, "open", 10, 1, 1, day),
        invoice(5, 1, "open", 10, 1, 1, day), invoice(5, 1, None, 10, 1, 1, day),
    ]))
    moved = payments_frame(
        spark,
        payment(1, -1, "payment", 12, "2024-01-01"), payment(2, 1, "Refund", 2, "2024-01-01"), payment(3, 2, "payment", 4, "2024-01-01"),
        payment(4, 4, "payment", 4, None), payment(5, None, "payment", 1, None), payment(6, None, "payment", 1, None), payment(7, 8, "fee", 1, None),
    )
    assert plain(invoice_payment_matching(moved, staged)) == {
        (1, 10, 12, 2, "matched"), (2, 10, 4, 0, "short"), (3, 0, 0, 0, "matched"), (4, 0, 4, 0, "over"),
        (5, None, 0, 0, "unclear"), (None, None, 2, 0, "no_invoice"), (8, None, 0, 0, "no_invoice"),
    }


def test_receivables_by_age(spark):
    rows = [
        invoice(1, 1, "Open", 10, 2, 1, "2024-12-02T00:00:00Z"), invoice(2, 1, "pending", 5, 1, 1, "2024-12-01T00:00:00Z"),
        invoice(3, 1, "open", 5, 1, 1, "2024-01-01T00:00:00Z"), invoice(3, 1, "paid", 5, 1, 1, "2024-01-01T00:00:00Z"),
        invoice(4, None, "processing", 5, None, 1, None), invoice(5, 2, "open", 5, 1, 1, "2025-01-02T00:00:00Z"),
        invoice(6, 2, " open", 5, 1, 1, "2024-01-01T00:00:00Z"),
    ]
    want = {(1, "0-30", 1, 20), (1, "31-60", 1, 5), (None, "undated", 1, None)}
    for repeated in (rows, rows + rows):
        assert plain(receivables_aging(stage_invoices(invoices_frame(spark, repeated)), "2025-01-01")) == want


def test_restated_balances(spark):
    landing = stage_invoices(invoices_frame(spark, [
        invoice(1, 1, "paid", 10, 1, 1, "2024-01-01T00:00:00Z"), invoice(2, 1, "paid", 5, 1, 1, "2024-01-03T00:00:00Z"),
        invoice(3, 2, "paid", 7, 1, 1, "2024-01-01T00:00:00Z"),
    ]))
    updates = invoices_frame(spark, [invoice(1, 1, "open", 10, 1, 1, "2024-01-02T00:00:00Z"), invoice(9, 3, "paid", 1, 1, 1, "2024-01-01T00:00:00Z")])
    feed = stage_invoices(updates.withColumn("batch_id", F.lit(2).cast("long")).withColumn("loaded_at", F.lit(ts("2024-02-01T00:00:00Z"))))
    assert plain(balance_restatements(landing, feed, reported_batch=1)) == {
        (1, D(2024, 1, 1), 10, None, None), (1, D(2024, 1, 3), 15, 5, -10),
    }
    assert plain(balance_restatements(landing, feed, reported_batch=2)) == set()
