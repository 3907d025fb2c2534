"""The daily balance fact on a golden ledger, and its laws on the test tables."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.balances import calendar_daily_balances, daily_balances, latest_balance_per_organization
from ledgerlens.operators.staging import stage_invoices
from ledgerlens.schemas import FACT_COLUMNS
from ledgerlens.sources import read_landing
from tests.helpers import GOLDEN_FACT, GOLDEN_LEDGER, invoices_frame


def _num(v):
    return None if v is None else float(v)


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Europe/Berlin"])
def test_golden_fact(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        fact = daily_balances(stage_invoices(invoices_frame(spark, GOLDEN_LEDGER)))
        assert tuple(fact.columns) == FACT_COLUMNS
        got = sorted(tuple(r) for r in fact.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(got) == len(GOLDEN_FACT)
    for g, w in zip(got, sorted(GOLDEN_FACT)):
        assert g[0:2] == w[0:2]
        assert _num(g[2]) == _num(w[2])
        assert g[3:6] == w[3:6]
        assert _num(g[6]) == _num(w[6]) and _num(g[7]) == _num(w[7])
        assert g[8:10] == w[8:10]
        assert g[10] == w[10]


def test_fact_types(spark):
    fact = daily_balances(stage_invoices(invoices_frame(spark, GOLDEN_LEDGER)))
    types = dict(fact.dtypes)
    assert types["daily_balance_change_usd"] == "decimal(36,14)"
    assert types["balance_usd"] == "decimal(36,14)"
    assert types["days_since_last_balance_change"] == "bigint"
    assert types["balance_change_percentage"] == "double"


def test_last_balance_is_sum_of_changes(spark, sf001):
    """The last row in balance order carries the sum of all changes.

    A row without a date sorts last, so for an organization that has one the
    sum sits on that row, while its latest dated row carries the sum of the
    dated changes only.
    """
    fact = daily_balances(stage_invoices(read_landing(spark, sf001, "invoices")))
    sums = fact.groupBy("organization_id").agg(
        F.sum("daily_balance_change_usd").cast("decimal(36,14)").alias("total"),
        F.sum(F.when(F.col("balance_date").isNotNull(), F.col("daily_balance_change_usd"))).cast("decimal(36,14)").alias("dated"),
        F.max_by("balance_usd", F.struct(F.col("balance_date").isNull(), F.col("balance_date"))).alias("last_in_order"),
    )
    assert sums.where(~F.col("last_in_order").eqNullSafe(F.col("total"))).count() == 0
    latest = latest_balance_per_organization(fact).select("organization_id", "balance_usd")
    joined = latest.join(sums, latest["organization_id"].eqNullSafe(sums["organization_id"]))
    assert joined.where(~F.col("balance_usd").eqNullSafe(F.col("dated"))).where(F.col("dated").isNotNull()).count() == 0


def test_input_order_and_partitioning_do_not_matter(spark, sf001):
    inv = read_landing(spark, sf001, "invoices")
    a = daily_balances(stage_invoices(inv))
    b = daily_balances(stage_invoices(inv.repartition(13, "created_at").sortWithinPartitions(F.rand(7))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_plan_has_two_exchanges_and_no_python(spark, sf001):
    fact = daily_balances(stage_invoices(read_landing(spark, sf001, "invoices")))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan


def test_calendar_balances_on_golden_ledger(spark):
    fact = daily_balances(stage_invoices(invoices_frame(spark, GOLDEN_LEDGER)))
    cal = calendar_daily_balances(fact, "2024-01-08")
    rows = {(r["organization_id"], r["day"].isoformat()): r for r in cal.collect()}
    # org 1 runs from 2024-01-01 to the end date: 8 days
    assert sum(1 for k in rows if k[0] == 1) == 8
    gap_day = rows[(1, "2024-01-04")]
    assert gap_day["balance_usd"] == Decimal("150") and gap_day["change_usd"] == 0
    assert gap_day["previous_day_balance_usd"] == Decimal("150") and gap_day["day_change_percentage"] == 0.0
    first = rows[(3, "2023-12-31")]
    assert first["previous_day_balance_usd"] is None
    assert rows[(2, "2024-01-01")]["change_usd"] is None


def test_staging_does_not_depend_on_session_zone(spark, sf001):
    inv = read_landing(spark, sf001, "invoices")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = stage_invoices(inv).select("invoice_id", "created_at_utc").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = stage_invoices(inv).select("invoice_id", "created_at_utc").collect()
    assert sorted(ny, key=str) == sorted(utc, key=str)
    assert os.environ["TEST_DATA_DIR"]


def test_reconciliation_matches_everywhere(spark, odd):
    from ledgerlens.operators.reports import balance_reconciliation

    staged = stage_invoices(read_landing(spark, odd, "invoices"))
    out = balance_reconciliation(staged, daily_balances(staged))
    assert out.count() == daily_balances(staged).select("organization_id").distinct().count()
    assert out.where(~F.col("matches")).count() == 0
