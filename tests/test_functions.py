"""Column expressions: UTC conversion, buckets, signed amounts, number text."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import decimal_text, float_text, percent_change, portfolio_bucket, signed_usd_amount, to_utc_wallclock
from ledgerlens.operators.reports import amount_bucket


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/London"])
def test_utc_wallclock_across_daylight_saving(spark, zone):
    # 2024-11-03 05:30 UTC is inside New York's repeated hour, 2024-03-31 01:30 UTC inside
    # London's skipped hour and 2024-03-10 07:30 UTC inside New York's skipped hour
    instants = [
        dt.datetime(2024, 11, 3, 5, 30, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 3, 31, 1, 30, tzinfo=dt.timezone.utc),
        dt.datetime(2024, 3, 10, 7, 30, tzinfo=dt.timezone.utc),
    ]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
        got = [r[0] for r in df.select(to_utc_wallclock("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [t.replace(tzinfo=None) for t in instants]


def test_portfolio_bucket_edges(spark):
    values = [1, -1, 0, 2, 5, 6, 20, 21, None]
    df = spark.createDataFrame([(v,) for v in values], "c long")
    got = [r[0] for r in df.select(portfolio_bucket("c")).collect()]
    assert got == ["single_contract"] + ["small_portfolio"] * 4 + ["medium_portfolio"] * 2 + ["large_portfolio"] * 2


def test_signed_amount_rules(spark):
    rows = [("paid", "10", "1.5", "2"), ("refunded", "10", "1.5", "2"), (" paid", "10", "1", "1"), (None, "10", "1", "1"), ("paid", None, "1", "1")]
    df = spark.createDataFrame(
        [(s, None if a is None else Decimal(a), Decimal(p), Decimal(i)) for s, a, p, i in rows],
        "invoice_status string, payment_amount decimal(19,4), payment_fx_rate decimal(18,10), invoice_fx_rate decimal(18,10)",
    )
    got = [r[0] for r in df.select(signed_usd_amount()).collect()]
    assert got == [Decimal("15"), Decimal("-20"), 0, 0, None]


def test_percent_change(spark):
    df = spark.createDataFrame([(150.0, 100.0), (-40.0, -100.0), (80.0, 0.0), (1.0, None), (7.0, 100.0)], "c double, p double")
    df = df.select(F.col("c").cast("decimal(36,14)").alias("c"), F.col("p").cast("decimal(36,14)").alias("p"))
    assert [r[0] for r in df.select(percent_change("c", "p")).collect()] == [50.0, 60.0, None, None, -93.0]


def test_amount_bucket_is_exact(spark):
    values = ["1", "9.9999", "10", "0.5", "0.0001", "0.05", "123456789012345", "0", "-3"]
    df = spark.createDataFrame([(Decimal(v),) for v in values] + [(None,)], "a decimal(19,4)")
    got = [r[0] for r in df.select(amount_bucket("a")).collect()]
    assert got == ["e0", "e0", "e1", "e-1", "e-4", "e-2", "e14", "zero", "negative", "null"]


def test_float_text(spark):
    df = spark.createDataFrame([(100.0,), (12.5,), (1e16,), (1e-06,), (None,)], "v double")
    assert [r[0] for r in df.select(float_text("v")).collect()] == ["100.0", "12.5", "1e+16", "1e-06", None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_history_and_payment_times_ignore_the_session_zone(spark, zone):
    from ledgerlens.operators.snapshot import invoice_status_history, time_to_payment

    # made-up events around New York's spring-forward gap (02:00-03:00 local on 2024-03-10)
    rows = [
        (1, dt.datetime(2024, 3, 10, 2, 30), "open"),
        (1, dt.datetime(2024, 3, 10, 3, 30), "paid"),
        (1, dt.datetime(2024, 3, 10, 3, 45), "refunded"),
    ]
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        events = spark.createDataFrame(rows, "invoice_id long, created_at_utc timestamp_ntz, invoice_status string")
        history = invoice_status_history(events)
        ends = sorted((r["valid_from"], r["valid_to"]) for r in history.collect())
        hours = [r["hours"] for r in time_to_payment(history).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ends == [
        (dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 30)),
        (dt.datetime(2024, 3, 10, 3, 30), dt.datetime(2024, 3, 10, 3, 45)),
        (dt.datetime(2024, 3, 10, 3, 45), None),
    ]
    assert hours == [1.0]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_print_in_plain_notation(spark, ansi):
    values = ["0", "-0.00000001", "0.5", "-1.25", "1234567890123456789012.12345678901234", None]
    df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values], "x decimal(36,14)")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = [r[0] for r in df.select(decimal_text("x", 14)).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == [None if v is None else f"{Decimal(v):.14f}" for v in values]
