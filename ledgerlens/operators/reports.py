"""Reports over the balance fact, the dimension and the staged invoices.

Patterns used throughout, because they hold at any scale:

* aggregate before a window or a join, so a hot organization arrives as at
  most one row per day (or month) instead of all its invoices;
* combine independent per-key aggregates with a union and one ``groupBy``
  instead of full outer joins, which costs one shuffle and handles null keys;
* read a "last row" with ``max_by`` over an ordering struct, which is a
  partial aggregate and never buffers a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import month_start, signed_usd_amount, utc_day
from ledgerlens.operators.balances import (
    DAILY_BALANCES_SQL,
    LATEST_BALANCE_SQL,
    SIGNED_USD_SQL,
    latest_balance_per_organization,
)
from ledgerlens.operators.dimensions import (
    ONE_ROW_PER_ORGANIZATION_SQL,
    ORGANIZATION_DIMENSION_SQL,
    one_row_per_organization,
)
from ledgerlens.operators.staging import STAGED_INVOICES_SQL, STAGED_ORGANIZATIONS_SQL
from ledgerlens.schemas import USD, WIDE_USD

MONEY_SUM = T.DecimalType(38, 4)


def _last(value: str | Column, order: str = "balance_date") -> Column:
    """The value on the last date; a null date counts as the earliest, so it serves only where no other is."""
    v = F.col(value) if isinstance(value, str) else value
    return F.max_by(v, F.coalesce(F.col(order), F.lit("0001-01-01").cast("date")))


# -- star joins with the dimension -------------------------------------------

def balances_with_organization(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every fact row with its organization's country and portfolio bucket.

    The dimension is first reduced to one row per organization, so the left
    join never multiplies fact rows.  Both sides are keyed by organization;
    adaptive execution broadcasts the reduced dimension when its measured
    size allows and otherwise sort-merges.
    """
    attrs = one_row_per_organization(dim).select(
        "organization_id", "legal_entity_country_code", "contract_portfolio_size"
    )
    return fact.select(
        "organization_id",
        "balance_date",
        "balance_usd",
        "balance_change_percentage",
        "daily_balance_change_usd",
        "daily_invoices_count",
    ).join(attrs, "organization_id", "left")


def balance_by_portfolio_size(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily net change and invoice activity per contract portfolio bucket.

    Fact rows are unique per (organization, day), so counting non-null ids
    counts distinct organizations without a distinct aggregate.
    """
    rows = balances_with_organization(fact, dim)
    return rows.groupBy("balance_date", "contract_portfolio_size").agg(
        F.count("organization_id").alias("organizations"),
        F.sum("daily_balance_change_usd").cast(WIDE_USD).alias("net_change_usd"),
        F.sum("daily_invoices_count").cast("long").alias("invoices"),
    )


def balance_by_country(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Month-end balance and monthly net change summed per legal entity country."""
    rows = balances_with_organization(fact, dim).withColumn("month", month_start("balance_date"))
    per_org = rows.groupBy("legal_entity_country_code", "organization_id", "month").agg(
        _last("balance_usd").alias("end_balance"),
        F.sum("daily_balance_change_usd").alias("net"),
    )
    return per_org.groupBy("legal_entity_country_code", "month").agg(
        F.count("organization_id").alias("organizations"),
        F.sum("end_balance").cast(WIDE_USD).alias("end_balance_usd"),
        F.sum("net").cast(WIDE_USD).alias("net_change_usd"),
    )


# -- per organization and month ------------------------------------------------

def monthly_organization_summary(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Per organization and UTC month: USD paid in, refunded, invoice count, month-end balance.

    Paid and refunded sums come from the staged rows, the month-end balance
    from the fact's last row of the month; both are reduced to one row per
    (organization, month) and combined with a union and one aggregate.
    """
    signed = signed_usd_amount()
    status = F.col("invoice_status")
    inv = staged.groupBy("organization_id", month_start("created_at_utc").alias("month")).agg(
        F.sum(F.when((status == "paid") & (signed > 0), signed)).alias("paid"),
        F.sum(F.when(status == "refunded", F.abs(signed))).alias("refunded"),
        F.count("invoice_id").alias("invoices"),
    )
    bal = fact.groupBy("organization_id", month_start("balance_date").alias("month")).agg(
        _last("balance_usd").alias("end_balance")
    )
    both = inv.select(
        "organization_id", "month", "paid", "refunded", "invoices",
        F.lit(None).cast(USD).alias("end_balance"), F.lit(True).alias("has_rows"),
    ).unionByName(
        bal.select(
            "organization_id", "month",
            F.lit(None).cast(WIDE_USD).alias("paid"), F.lit(None).cast(WIDE_USD).alias("refunded"),
            F.lit(None).cast("long").alias("invoices"), "end_balance", F.lit(False).alias("has_rows"),
        )
    )
    return (
        both.groupBy("organization_id", "month")
        .agg(
            F.max("has_rows").alias("has_rows"),
            F.coalesce(F.sum("paid"), F.lit(0)).cast(WIDE_USD).alias("paid_usd"),
            F.coalesce(F.sum("refunded"), F.lit(0)).cast(WIDE_USD).alias("refunded_usd"),
            F.coalesce(F.sum("invoices"), F.lit(0)).cast("long").alias("invoices"),
            F.max("end_balance").alias("end_balance_usd"),
        )
        .where("has_rows")
        .drop("has_rows")
    )


def fx_gain_loss_by_organization(staged: DataFrame) -> DataFrame:
    """USD difference from the payment rate differing from the invoice rate, per organization and month."""
    amt, pr, ir = F.col("payment_amount"), F.col("payment_fx_rate"), F.col("invoice_fx_rate")
    paid = staged.where(
        (F.col("invoice_status") == "paid") & amt.isNotNull() & pr.isNotNull() & ir.isNotNull()
    )
    gain = (amt * pr).cast(USD) - (amt * ir).cast(USD)
    gap = F.when(ir != 0, F.abs(pr.cast("double") / ir.cast("double") - F.lit(1.0)))
    return paid.groupBy("organization_id", month_start("created_at_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(gain).cast(WIDE_USD).alias("fx_gain_usd"),
        F.max(gap).alias("max_rate_gap"),
    )


def refund_ratio_by_organization(staged: DataFrame) -> DataFrame:
    """How much of what each organization paid was refunded, by count and by USD."""
    status = F.col("invoice_status")
    signed = signed_usd_amount()
    rows = staged.where(F.col("organization_id").isNotNull() & status.isin("paid", "refunded"))
    agg = rows.groupBy("organization_id").agg(
        F.count_if(status == "paid").alias("paid_count"),
        F.count_if(status == "refunded").alias("refunded_count"),
        F.coalesce(F.sum(F.when(status == "paid", signed)), F.lit(0)).cast(WIDE_USD).alias("paid_usd"),
        F.coalesce(F.sum(F.when(status == "refunded", F.abs(signed))), F.lit(0)).cast(WIDE_USD).alias(
            "refunded_usd"
        ),
    )
    ratio = F.round(F.try_divide(F.col("refunded_usd").cast("double"), F.col("paid_usd").cast("double")), 6)
    return agg.select("*", F.when(F.col("paid_usd") != 0, ratio).alias("refund_ratio"))


# -- per day ----------------------------------------------------------------------

def currency_exposure_daily(staged: DataFrame) -> DataFrame:
    """Money received and refunded per UTC day and payment currency, native and USD."""
    status = F.col("invoice_status")
    amt = F.col("payment_amount")
    rows = staged.where(status.isin("paid", "refunded") & amt.isNotNull())
    paid, refunded = status == "paid", status == "refunded"
    return rows.groupBy(utc_day("created_at_utc").alias("day"), "payment_currency").agg(
        F.coalesce(F.sum(F.when(paid, amt)), F.lit(0)).cast(MONEY_SUM).alias("paid_native"),
        F.coalesce(F.sum(F.when(refunded, amt)), F.lit(0)).cast(MONEY_SUM).alias("refunded_native"),
        F.sum(F.when(paid, amt * F.col("payment_fx_rate"))).cast(WIDE_USD).alias("paid_usd"),
        F.sum(F.when(refunded, amt * F.col("invoice_fx_rate"))).cast(WIDE_USD).alias("refunded_usd"),
    )


def status_mix_daily(staged: DataFrame) -> DataFrame:
    """Invoice rows per UTC day and staged status, with each status's share of the day."""
    counts = staged.groupBy(utc_day("created_at_utc").alias("day"), "invoice_status").agg(
        F.count(F.lit(1)).alias("rows")
    )
    day_total = F.sum("rows").over(Window.partitionBy("day"))
    return counts.select("*", F.round(F.col("rows") / day_total, 6).alias("share"))


def payment_method_mix_monthly(staged: DataFrame) -> DataFrame:
    """Paid invoice count and USD collected per UTC month and payment method."""
    paid = staged.where(F.col("invoice_status") == "paid")
    return paid.groupBy(month_start("created_at_utc").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum(F.col("payment_amount") * F.col("payment_fx_rate")).cast(WIDE_USD).alias("usd"),
    )


def daily_control_totals(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Per UTC day: invoice count and net USD from staged rows beside the fact's sums."""
    inv = staged.groupBy(utc_day("created_at_utc").alias("balance_date")).agg(
        F.count("invoice_id").alias("staged_invoices"),
        F.sum(signed_usd_amount()).alias("staged_net_usd"),
    )
    fct = fact.groupBy("balance_date").agg(
        F.sum("daily_invoices_count").alias("fact_invoices"),
        F.sum("daily_balance_change_usd").alias("fact_net_usd"),
    )
    nl, nd = F.lit(None).cast("long"), F.lit(None).cast(WIDE_USD)
    both = inv.select(
        "balance_date", "staged_invoices", F.col("staged_net_usd").cast(WIDE_USD), nl.alias("fact_invoices"),
        nd.alias("fact_net_usd"),
    ).unionByName(
        fct.select(
            "balance_date", nl.alias("staged_invoices"), nd.alias("staged_net_usd"),
            F.col("fact_invoices").cast("long"), F.col("fact_net_usd").cast(WIDE_USD),
        )
    )
    return both.groupBy("balance_date").agg(
        F.coalesce(F.sum("staged_invoices"), F.lit(0)).cast("long").alias("staged_invoices"),
        F.sum("staged_net_usd").cast(USD).alias("staged_net_usd"),
        F.coalesce(F.sum("fact_invoices"), F.lit(0)).cast("long").alias("fact_invoices"),
        F.sum("fact_net_usd").cast(USD).alias("fact_net_usd"),
    )


def balance_reconciliation(staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Per organization: the fact's final balance against the direct sum of its signed amounts.

    The final balance is the one on the organization's last row in balance
    order, where a row without a date comes last; that row's running sum
    covers every change, so the two totals match on every row.
    """
    direct = staged.groupBy("organization_id").agg(F.sum(signed_usd_amount()).alias("direct"))
    last_in_order = F.struct(F.col("balance_date").isNull(), F.col("balance_date"))
    final = fact.groupBy("organization_id").agg(F.max_by("balance_usd", last_in_order).alias("fact_balance"))
    both = final.select(
        "organization_id", "fact_balance", F.lit(None).cast(WIDE_USD).alias("direct"), F.lit(True).alias("in_fact"),
    ).unionByName(
        direct.select(
            "organization_id", F.lit(None).cast(USD).alias("fact_balance"), F.col("direct").cast(WIDE_USD),
            F.lit(False).alias("in_fact"),
        )
    )
    out = both.groupBy("organization_id").agg(
        F.max("in_fact").alias("in_fact"),
        F.max("fact_balance").alias("fact_balance"),
        F.max("direct").cast(USD).alias("direct_sum"),
    )
    return out.where("in_fact").select(
        "organization_id",
        "fact_balance",
        "direct_sum",
        F.col("fact_balance").eqNullSafe(F.col("direct_sum")).alias("matches"),
    )


# -- over fact rows in order ------------------------------------------------------

def negative_balance_streaks(fact: DataFrame) -> DataFrame:
    """Maximal runs of consecutive fact rows with a balance below zero (null ends a run)."""
    rows = fact.where(F.col("organization_id").isNotNull() & F.col("balance_date").isNotNull())
    w = Window.partitionBy("organization_id").orderBy("balance_date")
    negative = F.coalesce(F.col("balance_usd") < 0, F.lit(False))
    runs = rows.select(
        "organization_id",
        "balance_date",
        "balance_usd",
        negative.alias("negative"),
        F.sum(F.when(negative, 0).otherwise(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    return (
        runs.where("negative")
        .groupBy("organization_id", "run")
        .agg(
            F.min("balance_date").alias("start_date"),
            F.max("balance_date").alias("end_date"),
            F.count(F.lit(1)).alias("rows"),
            F.min("balance_usd").alias("min_balance_usd"),
        )
        .drop("run")
    )


def rolling_30_day_net_flow(fact: DataFrame) -> DataFrame:
    """Net USD change over the trailing 30 calendar days at each fact row."""
    rows = fact.where(F.col("organization_id").isNotNull() & F.col("balance_date").isNotNull())
    day_number = F.datediff(F.col("balance_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("organization_id").orderBy(day_number).rangeBetween(-29, 0)
    return rows.select(
        "organization_id",
        "balance_date",
        F.sum("daily_balance_change_usd").over(w).cast(WIDE_USD).alias("net_30d_usd"),
        F.count(F.lit(1)).over(w).alias("active_days_30d"),
    )


def balance_change_zscore(fact: DataFrame, window_rows: int = 30, min_rows: int = 5, limit: float = 3.0) -> DataFrame:
    """Daily changes scored against the organization's own previous ``window_rows`` changes."""
    rows = fact.where(
        F.col("organization_id").isNotNull()
        & F.col("balance_date").isNotNull()
        & F.col("daily_balance_change_usd").isNotNull()
    )
    w = Window.partitionBy("organization_id").orderBy("balance_date").rowsBetween(-window_rows, -1)
    x = F.col("daily_balance_change_usd").cast("double")
    stats = rows.select(
        "organization_id",
        "balance_date",
        x.alias("x"),
        F.avg(x).over(w).alias("mean"),
        F.stddev_pop(x).over(w).alias("sd"),
        F.count(x).over(w).alias("n"),
    )
    z = (F.col("x") - F.col("mean")) / F.col("sd")
    return stats.where((F.col("n") >= min_rows) & (F.col("sd") > 0)).select(
        "organization_id", "balance_date", z.alias("zscore"), (F.abs(z) > limit).alias("flagged")
    )


def top_organizations_by_balance(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` organizations with the largest latest balance, ranked."""
    latest = latest_balance_per_organization(fact).where(
        F.col("organization_id").isNotNull() & F.col("balance_usd").isNotNull()
    )
    order = [F.col("balance_usd").desc(), F.col("organization_id").asc()]
    top = latest.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "organization_id",
        "balance_usd",
        "balance_date",
    )


def dormant_organizations(dim: DataFrame, fact: DataFrame, days: int = 90) -> DataFrame:
    """Organizations with no recorded payment for more than ``days`` days, with their latest balance."""
    d = F.col("days_since_last_payment")
    per_org = dim.groupBy("organization_id").agg(
        F.max(d).alias("most"),
        F.min(F.when(d.isNotNull(), F.struct(d.alias("days"), F.col("contract_portfolio_size").alias("size")))).alias(
            "least"
        ),
    )
    dormant = per_org.where(F.col("most") > days).select(
        "organization_id",
        F.col("least.days").alias("days_since_last_payment"),
        F.col("least.size").alias("contract_portfolio_size"),
    )
    latest = latest_balance_per_organization(fact).select(
        "organization_id", F.col("balance_usd").alias("latest_balance_usd")
    )
    return dormant.join(latest, "organization_id", "left")


def organization_cohort_activity(stg_orgs: DataFrame, staged: DataFrame) -> DataFrame:
    """Retention matrix: organizations by creation month, active in each month they paid."""
    cohorts = (
        stg_orgs.where(F.col("created_at_utc").isNotNull())
        .groupBy("organization_id")
        .agg(month_start(F.min("created_at_utc")).alias("cohort"))
    )
    active = (
        staged.where((F.col("invoice_status") == "paid") & F.col("organization_id").isNotNull())
        .select("organization_id", month_start("created_at_utc").alias("activity_month"))
        .where(F.col("activity_month").isNotNull())
        .distinct()
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    matrix = (
        active.join(cohorts, "organization_id")
        .groupBy("cohort", "activity_month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    months = F.months_between("activity_month", "cohort").cast("int")
    return matrix.join(sizes, "cohort").select(
        "cohort", "activity_month", months.alias("months_since"), "active", "cohort_size"
    )


def organization_activity_summary(dim: DataFrame, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """One wide row per organization: dimension attributes, invoice activity, latest balance.

    The three sources are reduced per organization and combined by a union
    and one aggregate, so organizations present on only one side still get a
    row and nothing is joined twice.
    """
    status = F.col("invoice_status")
    attrs = F.struct(F.col("created_at_utc"), -F.col("legal_entity_country_code"))
    d = dim.where(F.col("organization_id").isNotNull()).groupBy("organization_id").agg(
        F.max_by(F.struct("legal_entity_country_code", "contract_portfolio_size"), attrs).alias("attrs")
    )
    i = staged.where(F.col("organization_id").isNotNull()).groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(status == "paid").alias("paid"),
        F.count_if(status == "refunded").alias("refunded"),
        F.min("created_at_utc").alias("first_invoice_at"),
        F.max("created_at_utc").alias("last_invoice_at"),
    )
    b = latest_balance_per_organization(fact).where(F.col("organization_id").isNotNull()).select(
        "organization_id", F.col("balance_usd").alias("latest_balance_usd")
    )
    attr_type = d.schema["attrs"].dataType
    nts = F.lit(None).cast("timestamp_ntz")
    nl = F.lit(None).cast("long")
    parts = [
        d.select("organization_id", "attrs", nl.alias("invoices"), nl.alias("paid"), nl.alias("refunded"),
                 nts.alias("first_invoice_at"), nts.alias("last_invoice_at"), F.lit(None).cast(USD).alias("latest_balance_usd")),
        i.select("organization_id", F.lit(None).cast(attr_type).alias("attrs"), "invoices", "paid", "refunded",
                 "first_invoice_at", "last_invoice_at", F.lit(None).cast(USD).alias("latest_balance_usd")),
        b.select("organization_id", F.lit(None).cast(attr_type).alias("attrs"), nl.alias("invoices"), nl.alias("paid"),
                 nl.alias("refunded"), nts.alias("first_invoice_at"), nts.alias("last_invoice_at"), "latest_balance_usd"),
    ]
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return both.groupBy("organization_id").agg(
        F.max("attrs").alias("attrs"),
        F.coalesce(F.sum("invoices"), F.lit(0)).cast("long").alias("invoices"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("long").alias("paid"),
        F.coalesce(F.sum("refunded"), F.lit(0)).cast("long").alias("refunded"),
        F.min("first_invoice_at").alias("first_invoice_at"),
        F.max("last_invoice_at").alias("last_invoice_at"),
        F.max("latest_balance_usd").alias("latest_balance_usd"),
    ).select(
        "organization_id",
        F.col("attrs.legal_entity_country_code").alias("country"),
        F.col("attrs.contract_portfolio_size").alias("portfolio"),
        "invoices", "paid", "refunded", "first_invoice_at", "last_invoice_at", "latest_balance_usd",
    )


# -- invoice lines ------------------------------------------------------------------

def currency_mismatch_invoices(staged: DataFrame) -> DataFrame:
    """Paid or refunded invoices whose payment currency differs from the invoice currency."""
    ic, pc = F.col("invoice_currency"), F.col("payment_currency")
    rows = staged.where(F.col("invoice_status").isin("paid", "refunded") & ic.isNotNull() & pc.isNotNull() & (ic != pc))
    return rows.select(
        "invoice_id",
        "organization_id",
        "invoice_currency",
        "payment_currency",
        (F.col("invoice_amount") * F.col("invoice_fx_rate")).cast(WIDE_USD).alias("invoice_usd"),
        (F.col("payment_amount") * F.col("payment_fx_rate")).cast(WIDE_USD).alias("payment_usd"),
    )


def amount_bucket(amount: str | Column = "invoice_amount") -> Column:
    """Power-of-ten bucket of a decimal amount, computed exactly on its digits.

    ``null``, ``negative``, ``zero``, else ``e<k>`` with k = floor(log10(amount)):
    the number of integer digits minus one for amounts of at least 1, and minus
    one more than the count of leading fraction zeros below 1.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    text = a.cast("string")
    integer = F.split(text, r"\.").getItem(0)
    fraction = F.coalesce(F.split(text, r"\.").getItem(1), F.lit(""))
    k = F.when(a >= 1, F.length(integer) - 1).otherwise(-(F.length(F.regexp_extract(fraction, "^(0*)", 1)) + 1))
    return (
        F.when(a.isNull(), F.lit("null"))
        .when(a < 0, F.lit("negative"))
        .when(a == 0, F.lit("zero"))
        .otherwise(F.concat(F.lit("e"), k.cast("string")))
    )


def invoice_amount_histogram(staged: DataFrame) -> DataFrame:
    """Invoice amounts per currency in power-of-ten buckets, exposing zero, negative and absurd amounts."""
    return staged.groupBy("invoice_currency", amount_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("invoice_amount").cast(MONEY_SUM).alias("total"),
    )


def daily_fx_rate_reference(staged: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Per currency and UTC day: median and range of invoice rates, and rows far from the median.

    The exact median is found in two steps, so that no currency's busy day meets
    in one task.  Rates are counted in narrow buckets, of which there are at
    most some 250,000 however many rows there are; only the one or two buckets
    that hold the middle are then looked at rate by rate.
    """
    rate = F.col("invoice_fx_rate")
    group = ["invoice_currency", "day"]
    rows = staged.where(rate.isNotNull() & (rate > 0) & F.col("invoice_currency").isNotNull())
    per_rate = rows.groupBy(
        "invoice_currency", utc_day("created_at_utc").alias("day"), rate.alias("rate"),
        F.floor(F.log2(rate.cast("double")) * F.lit(4096)).alias("bucket"),
    ).agg(F.count(F.lit(1)).alias("cnt"))

    total = Window.partitionBy(*group)
    upto = lambda w: F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0))
    buckets = per_rate.groupBy(*group, "bucket").agg(F.sum("cnt").alias("cnt"))
    buckets = buckets.select("*", upto(total.orderBy("bucket")).alias("upto"), F.sum("cnt").over(total).alias("n"))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = buckets.where((F.col("upto") >= low) & (F.col("upto") - F.col("cnt") < high)).select(
        F.col("invoice_currency").alias("c"), F.col("day").alias("d"), F.col("bucket").alias("b"),
        (F.col("upto") - F.col("cnt")).alias("before"), low.alias("low"), high.alias("high"),
    )
    same_day = (F.col("invoice_currency") == F.col("c")) & F.col("day").eqNullSafe(F.col("d"))
    near = per_rate.join(middle, same_day & (F.col("bucket") == F.col("b")))
    near = near.withColumn("upto", F.col("before") + upto(Window.partitionBy(*group, "bucket").orderBy("rate")))
    at = lambda place: F.min(F.when(F.col("upto") >= F.col(place), F.col("rate").cast("double")))
    medians = near.groupBy(F.col("invoice_currency").alias("c"), F.col("day").alias("d")).agg(
        ((at("low") + at("high")) / 2).alias("median_rate")
    )

    far = F.abs(F.col("rate").cast("double") - F.col("median_rate")) > F.lit(tolerance) * F.col("median_rate")
    return per_rate.join(medians, same_day).groupBy(*group).agg(
        F.sum("cnt").alias("rows"),
        F.first("median_rate").alias("median_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
        F.coalesce(F.sum(F.when(far, F.col("cnt"))), F.lit(0)).cast("long").alias("outliers"),
    )


# -- monitors over the fact -------------------------------------------------------------

def rises_after(fact: DataFrame, start_date, threshold: float = 50.0) -> DataFrame:
    """Fact rows after ``start_date`` whose balance rose strictly more than ``threshold`` percent."""
    pct = F.col("balance_change_percentage")
    return fact.where((F.col("balance_date") > F.lit(str(start_date)).cast("date")) & (pct > threshold))


def top_breaches_per_day(fact: DataFrame, start_date="2024-01-01", threshold: float = 50.0, k: int = 5) -> DataFrame:
    """Per day after ``start_date``: the ``k`` largest rises above ``threshold`` percent, ranked."""
    w = Window.partitionBy("balance_date").orderBy(
        F.col("balance_change_percentage").desc(), F.col("organization_id").asc()
    )
    ranked = rises_after(fact, start_date, threshold).select(
        "balance_date", F.row_number().over(w).alias("rank"), "organization_id", "balance_change_percentage"
    )
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def calendar_day_alerts(fact: DataFrame, start_date="2024-01-01", threshold: float = 50.0) -> DataFrame:
    """Rises above ``threshold`` percent whose previous row is exactly the preceding day."""
    return (
        rises_after(fact, start_date, threshold)
        .where(F.col("days_since_last_balance_change") == 1)
        .select(
            F.col("organization_id").alias("id"),
            "balance_date",
            F.col("balance_change_percentage").alias("value"),
            (F.col("balance_change_percentage") - F.lit(threshold)).alias("difference"),
        )
    )


def threshold_test(fact: DataFrame, start_date="2024-01-01", threshold: float = 50.0) -> DataFrame:
    """The balance monitor as a data test: one row with the failures and whether it passed."""
    failures = rises_after(fact, start_date, threshold).agg(F.count(F.lit(1)).alias("failures"))
    return failures.select("failures", (F.col("failures") == 0).alias("passed"))


def monitor_threshold_sweep(fact: DataFrame, thresholds, start_date="2024-01-01") -> DataFrame:
    """Breaches and breaching organizations of the balance monitor at each threshold.

    Each qualifying row is paired with the (fixed, short) threshold list and
    the counts are one grouped aggregate; thresholds nobody exceeds still get
    a row of zeros.
    """
    spark = fact.sparkSession
    levels = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    pct = F.col("balance_change_percentage")
    rows = fact.where((F.col("balance_date") > F.lit(str(start_date)).cast("date")) & pct.isNotNull()).select(
        "organization_id", pct.alias("pct")
    )
    hits = (
        rows.select("*", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
        .where(F.col("pct") > F.col("threshold"))
        .groupBy("threshold")
        .agg(F.count(F.lit(1)).alias("breaches"), F.count_distinct("organization_id").alias("organizations"))
    )
    return F.broadcast(levels).join(hits, "threshold", "left").select(
        "threshold",
        F.coalesce("breaches", F.lit(0)).cast("long").alias("breaches"),
        F.coalesce("organizations", F.lit(0)).cast("long").alias("organizations"),
    )


# -- reference SQL (DuckDB dialect, over views named after the landing tables) ----------------

_STG = STAGED_INVOICES_SQL
_FACT = DAILY_BALANCES_SQL
_DIM1 = ONE_ROW_PER_ORGANIZATION_SQL
_LATEST = LATEST_BALANCE_SQL
_SIGNED = SIGNED_USD_SQL

# Fact rows with their organization's country and portfolio bucket.
BALANCES_WITH_ORGANIZATION_SQL = f"""
select f.organization_id, f.balance_date, f.balance_usd, f.balance_change_percentage,
       d.legal_entity_country_code, d.contract_portfolio_size
from ({_FACT}) f left join ({_DIM1}) d on f.organization_id = d.organization_id
"""

# Daily net change and invoices per portfolio bucket.
BALANCE_BY_PORTFOLIO_SIZE_SQL = f"""
select f.balance_date, d.contract_portfolio_size, count(distinct f.organization_id) as organizations,
       cast(sum(f.daily_balance_change_usd) as decimal(38,14)) as net_change_usd,
       cast(sum(f.daily_invoices_count) as bigint) as invoices
from ({_FACT}) f left join ({_DIM1}) d on f.organization_id = d.organization_id
group by 1, 2
"""

# Month-end balance and monthly net change per country.
BALANCE_BY_COUNTRY_SQL = f"""
with r as (
  select f.*, d.legal_entity_country_code, cast(date_trunc('month', f.balance_date) as date) as month
  from ({_FACT}) f left join ({_DIM1}) d on f.organization_id = d.organization_id
),
per_org as (
  select legal_entity_country_code, organization_id, month,
         arg_max_null(balance_usd, coalesce(balance_date, date '0001-01-01')) as end_balance, sum(daily_balance_change_usd) as net
  from r group by 1, 2, 3
)
select legal_entity_country_code, month, count(distinct organization_id) as organizations,
       cast(sum(end_balance) as decimal(38,14)) as end_balance_usd, cast(sum(net) as decimal(38,14)) as net_change_usd
from per_org group by 1, 2
"""

# USD paid, refunded, invoice count and month-end balance per organization and month.
MONTHLY_ORGANIZATION_SUMMARY_SQL = f"""
with s as (select *, {_SIGNED} as signed, cast(date_trunc('month', created_at_utc) as date) as month from ({_STG}) x),
inv as (
  select organization_id, month,
         cast(coalesce(sum(case when invoice_status = 'paid' and signed > 0 then signed end), 0) as decimal(38,14)) as paid_usd,
         cast(coalesce(sum(case when invoice_status = 'refunded' then abs(signed) end), 0) as decimal(38,14)) as refunded_usd,
         count(invoice_id) as invoices
  from s group by 1, 2
),
bal as (
  select organization_id, cast(date_trunc('month', balance_date) as date) as month,
         arg_max_null(balance_usd, coalesce(balance_date, date '0001-01-01')) as end_balance_usd
  from ({_FACT}) f group by 1, 2
)
select inv.organization_id, inv.month, inv.paid_usd, inv.refunded_usd, inv.invoices, bal.end_balance_usd
from inv left join bal
  on inv.organization_id is not distinct from bal.organization_id and inv.month is not distinct from bal.month
"""

# Money received and refunded per day and payment currency.
CURRENCY_EXPOSURE_DAILY_SQL = f"""
select cast(created_at_utc as date) as day, payment_currency,
       cast(coalesce(sum(case when invoice_status = 'paid' then payment_amount end), 0) as decimal(38,4)) as paid_native,
       cast(coalesce(sum(case when invoice_status = 'refunded' then payment_amount end), 0) as decimal(38,4)) as refunded_native,
       cast(sum(case when invoice_status = 'paid' then payment_amount * payment_fx_rate end) as decimal(38,14)) as paid_usd,
       cast(sum(case when invoice_status = 'refunded' then payment_amount * invoice_fx_rate end) as decimal(38,14)) as refunded_usd
from ({_STG}) s
where invoice_status in ('paid', 'refunded') and payment_amount is not null
group by 1, 2
"""

# FX gain or loss on paid invoices per organization and month.
FX_GAIN_LOSS_BY_ORGANIZATION_SQL = f"""
select organization_id, cast(date_trunc('month', created_at_utc) as date) as month, count(*) as invoices,
       cast(sum(cast(payment_amount * payment_fx_rate as decimal(36,14)) - cast(payment_amount * invoice_fx_rate as decimal(36,14)))
            as decimal(38,14)) as fx_gain_usd,
       max(case when invoice_fx_rate <> 0
                then abs(cast(payment_fx_rate as double) / cast(invoice_fx_rate as double) - 1) end) as max_rate_gap
from ({_STG}) s
where invoice_status = 'paid' and payment_amount is not null and invoice_fx_rate is not null and payment_fx_rate is not null
group by 1, 2
"""

# Refunded share of what each organization paid.
REFUND_RATIO_BY_ORGANIZATION_SQL = f"""
with a as (
  select organization_id,
         count(*) filter (where invoice_status = 'paid') as paid_count,
         count(*) filter (where invoice_status = 'refunded') as refunded_count,
         cast(coalesce(sum(case when invoice_status = 'paid' then {_SIGNED} end), 0) as decimal(38,14)) as paid_usd,
         cast(coalesce(sum(case when invoice_status = 'refunded' then abs({_SIGNED}) end), 0) as decimal(38,14)) as refunded_usd
  from ({_STG}) s
  where organization_id is not null and invoice_status in ('paid', 'refunded')
  group by 1
)
select *, case when paid_usd <> 0 then round(cast(refunded_usd as double) / cast(paid_usd as double), 6) end as refund_ratio
from a
"""

# Invoice rows per day and staged status, with shares of the day.
STATUS_MIX_DAILY_SQL = f"""
with c as (select cast(created_at_utc as date) as day, invoice_status, count(*) as rows from ({_STG}) s group by 1, 2)
select day, invoice_status, rows, round(rows / sum(rows) over (partition by day), 6) as share from c
"""

# Paid invoices and USD collected per month and payment method.
PAYMENT_METHOD_MIX_MONTHLY_SQL = f"""
select cast(date_trunc('month', created_at_utc) as date) as month, payment_method, count(*) as invoices,
       cast(sum(payment_amount * payment_fx_rate) as decimal(38,14)) as usd
from ({_STG}) s where invoice_status = 'paid' group by 1, 2
"""

# Daily control totals: staged rows beside the fact.
DAILY_CONTROL_TOTALS_SQL = f"""
with a as (
  select cast(created_at_utc as date) as balance_date, count(invoice_id) as staged_invoices,
         cast(sum({_SIGNED}) as decimal(36,14)) as staged_net_usd
  from ({_STG}) s group by 1
),
b as (
  select balance_date, cast(sum(daily_invoices_count) as bigint) as fact_invoices,
         cast(sum(daily_balance_change_usd) as decimal(36,14)) as fact_net_usd
  from ({_FACT}) f group by 1
)
select coalesce(a.balance_date, b.balance_date) as balance_date, coalesce(a.staged_invoices, 0) as staged_invoices,
       a.staged_net_usd, coalesce(b.fact_invoices, 0) as fact_invoices, b.fact_net_usd
from a full outer join b on a.balance_date is not distinct from b.balance_date
"""

# Final fact balance (last row in balance order, a null date last) against the direct sum.
BALANCE_RECONCILIATION_SQL = f"""
with l as (
  select organization_id, balance_usd from (
    select *, row_number() over (partition by organization_id order by balance_date desc nulls first) as rn
    from ({_FACT}) f
  ) where rn = 1
),
d as (select organization_id, cast(sum({_SIGNED}) as decimal(36,14)) as direct_sum from ({_STG}) s group by 1)
select l.organization_id, l.balance_usd as fact_balance, d.direct_sum,
       (l.balance_usd is not distinct from d.direct_sum) as matches
from l left join d on l.organization_id is not distinct from d.organization_id
"""

# Runs of consecutive fact rows below zero.
NEGATIVE_BALANCE_STREAKS_SQL = f"""
with f as (
  select organization_id, balance_date, balance_usd, coalesce(balance_usd < 0, false) as neg
  from ({_FACT}) x where organization_id is not null and balance_date is not null
),
r as (
  select *, sum(case when neg then 0 else 1 end) over (partition by organization_id order by balance_date
                                                         rows between unbounded preceding and current row) as run
  from f
)
select organization_id, min(balance_date) as start_date, max(balance_date) as end_date, count(*) as rows,
       min(balance_usd) as min_balance_usd
from r where neg group by organization_id, run
"""

# Net change over the trailing 30 days at each fact row.
ROLLING_30_DAY_NET_FLOW_SQL = f"""
select organization_id, balance_date,
       cast(sum(daily_balance_change_usd) over w as decimal(38,14)) as net_30d_usd,
       count(*) over w as active_days_30d
from ({_FACT}) f
where organization_id is not null and balance_date is not null
window w as (partition by organization_id order by balance_date range between interval 29 days preceding and current row)
"""

# Daily changes against the previous 30 changes of the same organization.
BALANCE_CHANGE_ZSCORE_SQL = f"""
with f as (
  select organization_id, balance_date, cast(daily_balance_change_usd as double) as x
  from ({_FACT}) y
  where organization_id is not null and balance_date is not null and daily_balance_change_usd is not null
),
s as (
  select *, avg(x) over w as mean, stddev_pop(x) over w as sd, count(x) over w as n from f
  window w as (partition by organization_id order by balance_date rows between 30 preceding and 1 preceding)
)
select organization_id, balance_date, (x - mean) / sd as zscore, abs((x - mean) / sd) > 3 as flagged
from s where n >= 5 and sd > 0
"""

# The ten organizations with the largest latest balance.
TOP_ORGANIZATIONS_BY_BALANCE_SQL = f"""
select cast(row_number() over (order by balance_usd desc, organization_id) as integer) as rank,
       organization_id, balance_usd, balance_date
from ({_LATEST}) l
where organization_id is not null and balance_usd is not null
order by balance_usd desc, organization_id limit 10
"""

# Organizations without a payment for more than 90 days.
DORMANT_ORGANIZATIONS_SQL = f"""
with d as (select * from ({ORGANIZATION_DIMENSION_SQL}) x),
per as (select organization_id, max(days_since_last_payment) as most, min(days_since_last_payment) as least_days
        from d group by 1),
pick as (
  select d.organization_id, min(d.contract_portfolio_size) as size
  from d join per on d.organization_id = per.organization_id and d.days_since_last_payment = per.least_days
  group by 1
)
select per.organization_id, per.least_days as days_since_last_payment, pick.size as contract_portfolio_size,
       l.balance_usd as latest_balance_usd
from per left join pick on per.organization_id = pick.organization_id
         left join ({_LATEST}) l on per.organization_id = l.organization_id
where per.most > 90
"""

# Cohort retention matrix.
ORGANIZATION_COHORT_ACTIVITY_SQL = f"""
with c as (
  select organization_id, cast(date_trunc('month', min(created_at_utc)) as date) as cohort
  from ({STAGED_ORGANIZATIONS_SQL}) o where created_at_utc is not null group by 1
),
a as (
  select distinct organization_id, cast(date_trunc('month', created_at_utc) as date) as activity_month
  from ({_STG}) s where invoice_status = 'paid' and organization_id is not null and created_at_utc is not null
),
sizes as (select cohort, count(*) as cohort_size from c group by 1)
select c.cohort, a.activity_month, cast(datediff('month', c.cohort, a.activity_month) as integer) as months_since,
       count(*) as active, sizes.cohort_size
from a join c on a.organization_id = c.organization_id join sizes on sizes.cohort = c.cohort
group by c.cohort, a.activity_month, sizes.cohort_size
"""

# One wide row per organization.
ORGANIZATION_ACTIVITY_SUMMARY_SQL = f"""
with d as (
  select organization_id, legal_entity_country_code as country, contract_portfolio_size as portfolio,
         row_number() over (partition by organization_id
                            order by created_at_utc desc nulls last, legal_entity_country_code asc nulls last) as rn
  from ({ORGANIZATION_DIMENSION_SQL}) x where organization_id is not null
),
i as (
  select organization_id, count(*) as invoices, count(*) filter (where invoice_status = 'paid') as paid,
         count(*) filter (where invoice_status = 'refunded') as refunded,
         min(created_at_utc) as first_invoice_at, max(created_at_utc) as last_invoice_at
  from ({_STG}) s where organization_id is not null group by 1
),
ids as (select organization_id from d union select organization_id from i)
select ids.organization_id, d.country, d.portfolio, coalesce(i.invoices, 0) as invoices, coalesce(i.paid, 0) as paid,
       coalesce(i.refunded, 0) as refunded, i.first_invoice_at, i.last_invoice_at, l.balance_usd as latest_balance_usd
from ids left join (select * from d where rn = 1) d on ids.organization_id = d.organization_id
         left join i on ids.organization_id = i.organization_id
         left join ({_LATEST}) l on ids.organization_id = l.organization_id
"""

# Paid or refunded invoices settled in another currency.
CURRENCY_MISMATCH_INVOICES_SQL = f"""
select invoice_id, organization_id, invoice_currency, payment_currency,
       cast(invoice_amount * invoice_fx_rate as decimal(38,14)) as invoice_usd,
       cast(payment_amount * payment_fx_rate as decimal(38,14)) as payment_usd
from ({_STG}) s
where invoice_status in ('paid', 'refunded') and invoice_currency is not null and payment_currency is not null
  and invoice_currency <> payment_currency
"""

# Invoice amounts per currency in power-of-ten buckets.
INVOICE_AMOUNT_HISTOGRAM_SQL = f"""
with t as (select *, cast(invoice_amount as varchar) as txt from ({_STG}) s)
select invoice_currency,
       case when invoice_amount is null then 'null'
            when invoice_amount < 0 then 'negative'
            when invoice_amount = 0 then 'zero'
            when invoice_amount >= 1 then 'e' || cast(length(split_part(txt, '.', 1)) - 1 as varchar)
            else 'e' || cast(-(length(split_part(txt, '.', 2)) - length(ltrim(split_part(txt, '.', 2), '0')) + 1) as varchar)
       end as bucket,
       count(*) as rows, cast(sum(invoice_amount) as decimal(38,4)) as total
from t group by 1, 2
"""

# Median and range of invoice rates per currency and day, with outliers.
DAILY_FX_RATE_REFERENCE_SQL = f"""
with r as (
  select invoice_currency, cast(created_at_utc as date) as day, invoice_fx_rate as rate
  from ({_STG}) s where invoice_fx_rate is not null and invoice_fx_rate > 0 and invoice_currency is not null
),
m as (
  select invoice_currency, day, count(*) as rows, median(cast(rate as double)) as median_rate,
         min(rate) as min_rate, max(rate) as max_rate
  from r group by 1, 2
)
select m.invoice_currency, m.day, m.rows, m.median_rate, m.min_rate, m.max_rate,
       count(r.rate) filter (where abs(cast(r.rate as double) - m.median_rate) > 0.1 * m.median_rate) as outliers
from m join r on r.invoice_currency = m.invoice_currency and r.day is not distinct from m.day
group by all
"""

# Rises above 50% after 2024-01-01 whose previous row is the preceding day.
CALENDAR_DAY_ALERTS_SQL = f"""
select organization_id as id, balance_date, balance_change_percentage as value, balance_change_percentage - 50 as difference
from ({_FACT}) f
where days_since_last_balance_change = 1 and balance_date > date '2024-01-01' and balance_change_percentage > 50
"""

# The balance monitor as a data test.
BALANCE_THRESHOLD_TEST_SQL = f"""
select count(*) as failures, count(*) = 0 as passed
from ({_FACT}) f where balance_date > date '2024-01-01' and balance_change_percentage > 50
"""

# Breaches and breaching organizations per threshold.
MONITOR_THRESHOLD_SWEEP_SQL = f"""
with t as (select cast(unnest([10, 25, 50, 100, 200, 500, 1000]) as double) as threshold)
select t.threshold, count(f.balance_change_percentage) as breaches, count(distinct f.organization_id) as organizations
from t left join ({_FACT}) f
  on f.balance_date > date '2024-01-01' and f.balance_change_percentage > t.threshold
group by 1
"""

# Five largest rises per day after 2024-01-01.
TOP_BREACHES_PER_DAY_SQL = f"""
select * from (
  select balance_date,
         cast(row_number() over (partition by balance_date order by balance_change_percentage desc, organization_id) as integer) as rank,
         organization_id, balance_change_percentage
  from ({_FACT}) f where balance_date > date '2024-01-01' and balance_change_percentage > 50
) where rank <= 5
"""
