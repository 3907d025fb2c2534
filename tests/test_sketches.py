"""Approximate summaries against exact answers."""

from pyspark.sql import functions as F

from ledgerlens.operators.balances import daily_balances
from ledgerlens.operators.sketches import (
    approx_amount_quantiles_by_currency,
    approx_balance_quantiles,
    approx_distinct_paying_orgs_daily,
    heavy_hitter_organizations,
    month_end_balances,
)
from ledgerlens.operators.staging import stage_invoices
from ledgerlens.sources import read_landing


def test_distinct_paying_orgs(spark, sf001):
    staged = stage_invoices(read_landing(spark, sf001, "invoices"))
    approx = approx_distinct_paying_orgs_daily(staged)
    exact = (
        staged.where((F.col("invoice_status") == "paid") & F.col("organization_id").isNotNull())
        .groupBy(F.to_date("created_at_utc").alias("day"))
        .agg(F.count_distinct("organization_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    )
    rows = approx.join(exact, approx["day"].eqNullSafe(exact["day"])).collect()
    assert len(rows) == exact.count()
    for r in rows:
        assert r["paid_rows"] == r["rows"]
        if r["exact"] <= 100:
            assert r["approx_organizations"] == r["exact"]
        else:
            assert abs(r["approx_organizations"] - r["exact"]) <= 0.05 * r["exact"]


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    target = q * n
    return below - 0.01 * n <= target <= at_most + 0.01 * n


def test_amount_quantiles_rank_error(spark, sf001):
    staged = stage_invoices(read_landing(spark, sf001, "invoices"))
    got = approx_amount_quantiles_by_currency(staged).collect()
    amounts = {}
    for r in staged.where(F.col("invoice_amount").isNotNull()).select("invoice_currency", "invoice_amount").collect():
        amounts.setdefault(r[0], []).append(float(r[1]))
    for r in got:
        vals = amounts[r["invoice_currency"]]
        assert r["rows"] == len(vals)
        assert _rank_ok(vals, r["value"], r["q"])


def test_balance_quantiles_population(spark, sf001):
    fact = daily_balances(stage_invoices(read_landing(spark, sf001, "invoices")))
    pop = month_end_balances(fact)
    assert pop.groupBy("organization_id", "month").count().where("count > 1").count() == 0
    got = approx_balance_quantiles(fact).collect()
    sizes = {r["month"]: r["count"] for r in pop.groupBy("month").count().collect()}
    assert all(r["organizations"] == sizes[r["month"]] for r in got)
    assert {r["q"] for r in got} == {0.01, 0.25, 0.5, 0.75, 0.99}


def test_heavy_hitters_are_exact(spark, odd):
    staged = stage_invoices(read_landing(spark, odd, "invoices"))
    rows = staged.where(F.col("organization_id").isNotNull())
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("organization_id").count().collect()}
    got = {r["organization_id"]: r["approx_rows"] for r in heavy_hitter_organizations(staged).collect()}
    assert got == {k: v for k, v in exact.items() if v >= 0.01 * n}
