"""Small frames built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.schemas import INVOICES_LANDING, ORGANIZATIONS_LANDING

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An aware instant from ISO text (``Z`` or an offset)."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def invoice(invoice_id, organization_id, status, payment_amount, fx_rate, fx_rate_payment, created_at, **extra):
    row = {
        "invoice_id": invoice_id,
        "parent_invoice_id": extra.get("parent_invoice_id"),
        "transaction_id": extra.get("transaction_id", invoice_id),
        "organization_id": organization_id,
        "type": extra.get("type", "invoice"),
        "status": status,
        "currency": extra.get("currency", "usd"),
        "payment_currency": extra.get("payment_currency", "usd"),
        "payment_method": extra.get("payment_method", "card"),
        "amount": Decimal(str(extra.get("amount", payment_amount if payment_amount is not None else 1))),
        "payment_amount": None if payment_amount is None else Decimal(str(payment_amount)),
        "fx_rate": None if fx_rate is None else Decimal(str(fx_rate)),
        "fx_rate_payment": None if fx_rate_payment is None else Decimal(str(fx_rate_payment)),
        "created_at": ts(created_at) if isinstance(created_at, str) else created_at,
    }
    return tuple(row[f.name] for f in INVOICES_LANDING.fields)


def invoices_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, INVOICES_LANDING)


def organization(organization_id, first=None, last=None, country=1, contracts=1, created="2020-01-01T00:00:00Z"):
    return (
        organization_id,
        None if first is None else dt.date.fromisoformat(first),
        None if last is None else dt.date.fromisoformat(last),
        country,
        contracts,
        None if created is None else ts(created),
    )


def organizations_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, ORGANIZATIONS_LANDING)


# Ledger rows covering the balance rules: signs, UTC days, rates, nulls, gaps, refunds.
# The rows are made up for the test.
GOLDEN_LEDGER = [
    invoice(1, 1, "PAID", 100, 1, 1, "2024-01-01T10:00:00Z"),
    invoice(-2, -1, "Paid", 40, 1.1, 1.25, "2024-01-01T23:30:00-02:00"),
    invoice(3, 1, "pending", None, 1, None, "2024-01-03T10:00:00Z"),
    invoice(4, 1, "paid", 150, 1, 1, "2024-01-06T10:00:00Z"),
    invoice(5, 1, "REFUNDED", 200, 1.2, 1.5, "2024-01-07T10:00:00Z"),
    invoice(6, 2, "paid", None, 1, 1, "2024-01-01T10:00:00Z"),
    invoice(7, 2, "paid", None, 1, 1, "2024-01-02T10:00:00Z"),
    invoice(8, 2, "open", None, 1, None, "2024-01-02T11:00:00Z"),
    invoice(9, 2, "paid", 80, 1, 1, "2024-01-03T10:00:00Z"),
    invoice(10, 2, "paid", 10, 1, None, "2024-01-04T10:00:00Z"),
    invoice(11, 3, "refunded", 100, 1, 1, "2023-12-31T10:00:00Z"),
    invoice(12, 3, "paid", 60, 1, 1, "2024-01-01T10:00:00Z"),
    invoice(13, 3, "paid", 30, 1, 1, "2024-01-02T10:00:00Z"),
]

D = dt.date

# Expected fact: (org, date, change, count, paid, refunded, balance, previous, previous date, gap, percent)
GOLDEN_FACT = [
    (1, D(2024, 1, 1), 100, 1, 1, 0, 100, None, None, None, None),
    (1, D(2024, 1, 2), 50, 1, 1, 0, 150, 100, D(2024, 1, 1), 1, 50.0),
    (1, D(2024, 1, 3), 0, 1, 0, 0, 150, 150, D(2024, 1, 2), 1, 0.0),
    (1, D(2024, 1, 6), 150, 1, 1, 0, 300, 150, D(2024, 1, 3), 3, 100.0),
    (1, D(2024, 1, 7), -240, 1, 0, 1, 60, 300, D(2024, 1, 6), 1, -80.0),
    (2, D(2024, 1, 1), None, 1, 1, 0, None, None, None, None, None),
    (2, D(2024, 1, 2), 0, 2, 1, 0, 0, None, D(2024, 1, 1), 1, None),
    (2, D(2024, 1, 3), 80, 1, 1, 0, 80, 0, D(2024, 1, 2), 1, None),
    (2, D(2024, 1, 4), None, 1, 1, 0, 80, 80, D(2024, 1, 3), 1, 0.0),
    (3, D(2023, 12, 31), -100, 1, 0, 1, -100, None, None, None, None),
    (3, D(2024, 1, 1), 60, 1, 1, 0, -40, -100, D(2023, 12, 31), 1, 60.0),
    (3, D(2024, 1, 2), 30, 1, 1, 0, -10, -40, D(2024, 1, 1), 1, 75.0),
]
