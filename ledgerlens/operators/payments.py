"""Money movements: balances by payment date, matching with invoices, and what is still owed.

The payment provider reports every movement of money; rows delivered twice
identically count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import abs_key, day_gap, lower_label, to_utc_wallclock, utc_day
from ledgerlens.operators.staging import STAGED_INVOICES_SQL
from ledgerlens.schemas import USD
from ledgerlens.session import dealt_out

UNPAID_STATUSES = ("open", "pending", "awaiting_payment", "processing")


def movements(payments: DataFrame) -> DataFrame:
    """Distinct payment rows with unsigned invoice ids, lower-cased kinds and UTC days."""
    return dealt_out(payments, *payments.columns).distinct().select(
        abs_key("invoice_id").alias("invoice_id"),
        lower_label("kind").alias("kind"),
        "amount",
        "fx_rate",
        utc_day(to_utc_wallclock("moved_at")).alias("balance_date"),
    )


def payment_dated_balances(payments: DataFrame, staged: DataFrame) -> DataFrame:
    """Daily organization balances dated by when money moved.

    A payment belongs to the smallest organization id on its invoice's rows.
    Payments without a known organization, and those without a date, form
    groups of their own.  Only one row per organization and day reaches the
    window, however many payments an organization has.
    """
    organizations = staged.groupBy("invoice_id").agg(F.min("organization_id").alias("organization_id"))
    usd = (F.col("amount") * F.col("fx_rate")).cast(USD)
    paid, refunded = F.col("kind") == "payment", F.col("kind") == "refund"
    daily = (
        movements(payments)
        .where(paid | refunded)
        .join(organizations, "invoice_id", "left")
        .groupBy("organization_id", "balance_date")
        .agg(
            F.count_if(paid).alias("payments"),
            F.count_if(refunded).alias("refunds"),
            F.sum(F.when(paid, usd).otherwise(-usd)).cast(USD).alias("change_usd"),
        )
    )
    upto = Window.partitionBy("organization_id").orderBy(F.col("balance_date").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("balance_usd", F.sum("change_usd").over(upto).cast(USD))


def invoice_payment_matching(payments: DataFrame, staged: DataFrame) -> DataFrame:
    """What every invoice should have brought in beside what it did.

    Invoices whose rows disagree on status or amount, and paid ones without
    an amount, have no expected value and are ``unclear``.  Payments without
    an invoice id are summed in one row with a null id.
    """
    # one shuffle by invoice id serves both the distinct versions and their reduction
    rows = staged.where(F.col("invoice_id").isNotNull()).select("invoice_id", "invoice_status", "invoice_amount")
    versions = dealt_out(rows, "invoice_id").distinct()
    paid = F.coalesce(F.col("invoice_status") == "paid", F.lit(False))
    due = F.when(paid, F.col("invoice_amount")).otherwise(F.lit(0).cast("decimal(19,4)"))
    invoices = versions.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("versions"), F.max(due).alias("due"))
    nothing, total = F.lit(0).cast("decimal(38,4)"), T.DecimalType(38, 4)
    moved = movements(payments).groupBy("invoice_id").agg(
        F.sum(F.when(F.col("kind") == "payment", F.col("amount"))).cast(total).alias("received"),
        F.sum(F.when(F.col("kind") == "refund", F.col("amount"))).cast(total).alias("returned"),
    )
    both = invoices.join(moved, "invoice_id", "full").select(
        "invoice_id",
        "versions",
        F.when(F.col("versions") == 1, F.col("due")).alias("expected"),
        F.coalesce("received", nothing).alias("received"),
        F.coalesce("returned", nothing).alias("returned"),
    )
    kept, expected = F.col("received") - F.col("returned"), F.col("expected")
    outcome = (
        F.when(F.col("versions").isNull(), "no_invoice")
        .when(expected.isNull(), "unclear")
        .when(kept == expected, "matched")
        .when(kept < expected, "short")
        .otherwise("over")
    )
    return both.select("invoice_id", "expected", "received", "returned", outcome.alias("outcome"))


def receivables_aging(staged: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Unpaid invoices and their value per organization and age on ``as_of``.

    An invoice is unpaid while all of its rows say so.  It counts once, with
    its latest date and greatest value; invoices dated later are left out.
    """
    day = F.lit(str(as_of)).cast("date")
    unpaid = F.coalesce(F.col("invoice_status").isin(*UNPAID_STATUSES), F.lit(False))
    invoices = staged.groupBy("invoice_id").agg(
        F.bool_and(unpaid).alias("unpaid"),
        F.min("organization_id").alias("organization_id"),
        F.max(utc_day("created_at_utc")).alias("dated"),
        F.max(F.col("invoice_amount") * F.col("invoice_fx_rate")).alias("usd"),
    )
    age = day_gap(day, "dated")
    bucket = (
        F.when(age.isNull(), "undated")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("over_90")
    )
    owed = invoices.where(F.col("unpaid") & (F.col("dated").isNull() | (F.col("dated") <= day)))
    return owed.groupBy("organization_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("usd").cast("decimal(38,14)").alias("unpaid_usd")
    )


# -- reference SQL (DuckDB dialect, over views named after the landing tables) ----------------

# Daily balances by the day on which money moved.
PAYMENT_DATED_BALANCES_SQL = """
with o as (select abs(invoice_id) as invoice_id, min(abs(organization_id)) as organization_id from invoices group by 1),
p as (
  select abs(invoice_id) as invoice_id, lower(kind) as kind, cast(timezone('UTC', moved_at) as date) as balance_date,
         cast(amount * fx_rate as decimal(36,14)) as usd
  from (select distinct * from payments) d where lower(kind) in ('payment', 'refund')
),
a as (
  select organization_id, balance_date, count(*) filter (where kind = 'payment') as payments,
         count(*) filter (where kind = 'refund') as refunds,
         cast(sum(case when kind = 'payment' then usd else -usd end) as decimal(36,14)) as change_usd
  from p left join o on p.invoice_id = o.invoice_id group by 1, 2
)
select *, cast(sum(change_usd) over (partition by organization_id order by balance_date asc nulls last
                 rows between unbounded preceding and current row) as decimal(36,14)) as balance_usd
from a
"""

# Every invoice with the money that moved for it.
INVOICE_PAYMENT_MATCHING_SQL = f"""
with v as (select distinct invoice_id, invoice_status, invoice_amount from ({STAGED_INVOICES_SQL}) s),
i as (
  select invoice_id, case when count(*) > 1 then null when bool_or(coalesce(invoice_status = 'paid', false)) then any_value(invoice_amount) else 0 end as expected
  from v group by 1
),
p as (
  select abs(invoice_id) as invoice_id, coalesce(sum(amount) filter (where lower(kind) = 'payment'), 0) as received,
         coalesce(sum(amount) filter (where lower(kind) = 'refund'), 0) as returned
  from (select distinct * from payments) d group by 1
)
select coalesce(i.invoice_id, p.invoice_id) as invoice_id, expected, coalesce(received, 0) as received, coalesce(returned, 0) as returned,
       case when i.invoice_id is null then 'no_invoice' when expected is null then 'unclear'
            when coalesce(received, 0) - coalesce(returned, 0) = expected then 'matched'
            when coalesce(received, 0) - coalesce(returned, 0) < expected then 'short' else 'over' end as outcome
from i full outer join p on i.invoice_id = p.invoice_id
"""

# Unpaid invoices by organization and age on 2025-01-01.
RECEIVABLES_AGING_SQL = f"""
with i as (
  select invoice_id, min(organization_id) as organization_id, max(cast(created_at_utc as date)) as dated,
         max(invoice_amount * invoice_fx_rate) as usd
  from ({STAGED_INVOICES_SQL}) s group by 1
  having bool_and(coalesce(invoice_status in ('open', 'pending', 'awaiting_payment', 'processing'), false))
)
select organization_id,
       case when dated is null then 'undated' when date '2025-01-01' - dated <= 30 then '0-30'
            when date '2025-01-01' - dated <= 60 then '31-60' when date '2025-01-01' - dated <= 90 then '61-90' else 'over_90' end as bucket,
       count(*) as invoices, sum(usd) as unpaid_usd
from i where dated is null or dated <= date '2025-01-01' group by 1, 2
"""
