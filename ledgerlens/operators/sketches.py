"""Approximate summaries with mergeable sketches, for dashboards over long histories.

Each reads the data once and keeps bounded state per task (HLL registers,
quantile summaries, one partial count per key), so the shuffle stays small
whatever the size of the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_start, utc_day
from ledgerlens.session import ensure_checkpoint_dir

QUANTILE_ACCURACY = 10_000  # rank error of at most 1/10000 of the group size


def approx_distinct_paying_orgs_daily(staged: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Distinct organizations with a paid invoice per UTC day, from HLL sketches.

    The sketches keep exact coupon lists while a day has few organizations,
    so small days are counted exactly; large days have about 1.6% relative
    standard error at ``lg_config_k = 12``.  Daily sketches can be merged with
    ``hll_union_agg`` for any longer period.
    """
    paid = staged.where((F.col("invoice_status") == "paid") & F.col("organization_id").isNotNull())
    return paid.groupBy(utc_day("created_at_utc").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("organization_id", lg_config_k)).alias("approx_organizations"),
        F.count(F.lit(1)).alias("paid_rows"),
    )


def approx_amount_quantiles_by_currency(staged: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median and tail quantiles of invoice amounts per currency (rank error within 1/10000)."""
    rows = staged.where(F.col("invoice_amount").isNotNull())
    agg = rows.groupBy("invoice_currency").agg(
        F.percentile_approx(F.col("invoice_amount").cast("double"), list(qs), QUANTILE_ACCURACY).alias("values"),
        F.count(F.lit(1)).alias("rows"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("value"))
    return agg.select("invoice_currency", F.inline(pairs), "rows").select(
        "invoice_currency", "q", "value", "rows"
    )


def month_end_balances(fact: DataFrame, last_month=None) -> DataFrame:
    """Each organization's latest balance at every month end from its first active month.

    Months with activity take the balance of the month's last row; months
    without carry the previous value forward up to ``last_month`` (by default
    the last month of the fact), by stretching each active month over the
    months until the organization's next active month.
    """
    rows = fact.where(
        F.col("organization_id").isNotNull() & F.col("balance_date").isNotNull() & F.col("balance_usd").isNotNull()
    )
    per_month = rows.groupBy("organization_id", month_start("balance_date").alias("month")).agg(
        F.max_by("balance_usd", "balance_date").alias("balance_usd")
    )
    if last_month is None:
        # the last month and the result then share one pass over the fact
        ensure_checkpoint_dir(fact.sparkSession)
        per_month = per_month.checkpoint()
        last = per_month.agg(F.max("month").alias("m")).first()["m"]
    else:
        last = last_month
    end = F.lit(str(last)).cast("date")
    w = Window.partitionBy("organization_id").orderBy("month")
    stretched = per_month.select(
        "organization_id",
        "month",
        "balance_usd",
        F.coalesce(F.add_months(F.lead("month").over(w), -1), end).alias("until"),
    ).where(F.col("month") <= end)
    return stretched.select(
        "organization_id",
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"),
        "balance_usd",
    )


def approx_balance_quantiles(fact: DataFrame, qs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Quantiles of organizations' latest balances at each month end."""
    pop = month_end_balances(fact)
    agg = pop.groupBy("month").agg(
        F.percentile_approx(F.col("balance_usd").cast("double"), list(qs), QUANTILE_ACCURACY).alias("values"),
        F.count(F.lit(1)).alias("organizations"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("values").alias("value"))
    return agg.select("month", F.inline(pairs), "organizations").select("month", "q", "value", "organizations")


def heavy_hitter_organizations(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Organizations holding at least ``share`` of all invoice rows.

    One pass over the invoices counts rows per organization (a partial
    aggregate: each task ships one count per organization it saw), so the
    reported counts have zero error, inside any bound.  The counts, one row
    per organization, are checkpointed and the total is summed from them.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    rows = staged.where(F.col("organization_id").isNotNull())
    counts = rows.groupBy("organization_id").agg(F.count(F.lit(1)).alias("approx_rows")).checkpoint()
    n = counts.agg(F.sum("approx_rows").alias("n")).first()["n"] or 0
    return counts.where(F.col("approx_rows") >= F.lit(share * n)).select(
        "organization_id", "approx_rows", (F.col("approx_rows") / F.lit(float(n or 1))).alias("share")
    )
