"""Settling open invoices with credits, and payments that were probably made twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import abs_key, lower_label
from ledgerlens.operators.payments import UNPAID_STATUSES, invoice_payment_matching
from ledgerlens.operators.staging import STAGED_INVOICES_SQL
from ledgerlens.schemas import STAGED_INVOICE_COLUMNS
from ledgerlens.session import dealt_out

TOTAL = "decimal(38,4)"
REPEAT_HOURS = 168


def open_amounts(payments: DataFrame, staged: DataFrame) -> DataFrame:
    """Each invoice's current row with ``credit``: money that moved beyond what was due, negative if some is missing.

    Of an invoice's rows the latest one counts, and of equally late ones the greatest.
    """
    latest = F.max(F.struct("created_at_utc", F.struct(*STAGED_INVOICE_COLUMNS).alias("row"))).alias("latest")
    current = dealt_out(staged.where(F.col("invoice_id").isNotNull()), "invoice_id").groupBy("invoice_id").agg(latest).select("latest.row.*")
    moved = invoice_payment_matching(payments, staged).select("invoice_id", (F.col("received") - F.col("returned")).alias("moved"))
    counts = F.coalesce(F.col("invoice_status").isin("paid", *UNPAID_STATUSES), F.lit(False))
    due = F.when(counts, F.col("invoice_amount")).otherwise(F.lit(0).cast("decimal(19,4)"))
    return current.join(moved, "invoice_id").select(
        "invoice_id", "organization_id", F.col("invoice_currency").alias("currency"), "created_at_utc", (F.col("moved") - due).cast(TOTAL).alias("credit")
    ).where("credit <> 0")


def payment_allocation(payments: DataFrame, staged: DataFrame) -> DataFrame:
    """Settle open invoices, oldest first, with money that the same organization paid too much.

    Within an organization and currency, credits and open amounts are laid end
    to end on two lines.  Between two neighbouring ends on either line lies one
    credit and one open invoice, so a pass over the ends in order finds all
    pairs; nothing is joined.  What reaches beyond the other line stays
    unsettled, as do invoices without an organization or a currency.
    """
    invoices = open_amounts(payments, staged)
    alone = F.col("organization_id").isNull() | F.col("currency").isNull()
    is_credit, amount = F.col("credit") > 0, F.abs("credit").cast(TOTAL)
    credit_id, open_id = F.when(is_credit, F.col("invoice_id")), F.when(~is_credit, F.col("invoice_id"))
    columns = ("organization_id", "currency", "credit_invoice_id", "open_invoice_id", "amount")

    line = Window.partitionBy("organization_id", "currency", is_credit).orderBy(F.col("created_at_utc").asc_nulls_last(), "invoice_id")
    ends = dealt_out(invoices.where(~alone), "organization_id", "currency").select(
        "organization_id", "currency", credit_id.alias("credit_id"), open_id.alias("open_id"), F.sum(amount).over(line).cast(TOTAL).alias("end")
    )
    # From the far end back, the last id seen on each line is the one that covers the stretch before an end.
    back = Window.partitionBy("organization_id", "currency").orderBy(F.desc("end"), F.col("credit_id").desc_nulls_last())
    covering = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.coalesce(F.lead("end").over(back), F.lit(0).cast(TOTAL))
    settled = ends.select(
        "organization_id", "currency",
        F.last("credit_id", ignorenulls=True).over(covering).alias("credit_invoice_id"),
        F.last("open_id", ignorenulls=True).over(covering).alias("open_invoice_id"),
        (F.col("end") - before).cast(TOTAL).alias("amount"),
    ).where("amount > 0")
    unsettled = invoices.where(alone).select("organization_id", "currency", credit_id.alias("credit_invoice_id"), open_id.alias("open_invoice_id"), amount.alias("amount"))
    return settled.select(*columns).unionByName(unsettled)


def _within_hours(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) <= REPEAT_HOURS * 3_600_000_000


def suspected_double_payments(payments: DataFrame, staged: DataFrame) -> DataFrame:
    """Payments that repeat an earlier one of the same organization, currency and amount within a week.

    The invoice doesn't matter.  Each points to the latest such payment before
    it; at the same instant the smaller id is the earlier one.
    """
    organizations = staged.groupBy("invoice_id").agg(F.min("organization_id").alias("organization_id")).where("organization_id IS NOT NULL")
    paid = payments.where((lower_label("kind") == "payment") & (F.col("amount") > 0) & F.col("moved_at").isNotNull() & F.col("currency").isNotNull())
    rows = paid.select("payment_id", abs_key("invoice_id").alias("invoice_id"), lower_label("currency").alias("currency"), "amount", "moved_at")
    rows = rows.join(organizations, "invoice_id").select("payment_id", "organization_id", "currency", "amount", "moved_at").distinct()
    order = Window.partitionBy("organization_id", "currency", "amount").orderBy("moved_at", "payment_id")
    # A payment may be reported at several times; the row before the first of them is another payment.
    other = F.when(F.lag("payment_id").over(order) != F.col("payment_id"), F.struct(F.lag("payment_id").over(order).alias("id"), F.lag("moved_at").over(order).alias("at")))
    rows = rows.withColumn("other", other).withColumn("other", F.last("other", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return rows.where(_within_hours(F.col("moved_at"), F.col("other.at"))).select(
        "payment_id", "organization_id", "currency", "amount", "moved_at", F.col("other.id").alias("earlier_payment_id")
    )


# -- reference SQL (DuckDB dialect, over views named after the landing tables) ----------------

# Credits and open amounts as intervals that overlap.
PAYMENT_ALLOCATION_SQL = f"""
with s as ({STAGED_INVOICES_SQL}),
i as (
  select * from s where invoice_id is not null
  qualify row_number() over (partition by invoice_id order by created_at_utc desc nulls last,
    {", ".join(f"{c} desc nulls last" for c in STAGED_INVOICE_COLUMNS)}) = 1
),
p as (
  select abs(invoice_id) as invoice_id, sum(case lower(kind) when 'payment' then amount when 'refund' then -amount end) as moved
  from (select distinct * from payments) d group by 1
),
c as (
  select i.invoice_id, organization_id, invoice_currency as currency, created_at_utc,
         coalesce(moved, 0) - case when invoice_status in ('paid', 'open', 'pending', 'awaiting_payment', 'processing') then invoice_amount else 0 end as credit
  from i left join p on i.invoice_id = p.invoice_id
),
e as (
  select *, abs(credit) as amount, credit > 0 as is_credit, organization_id is null or currency is null as alone,
         sum(abs(credit)) over (partition by organization_id, currency, credit > 0 order by created_at_utc asc nulls last, invoice_id rows unbounded preceding) as till
  from c where credit <> 0
),
o as (select * from e where not is_credit and not alone),
k as (select * from e where is_credit and not alone),
met as (
  select k.organization_id, k.currency, k.invoice_id as credit_invoice_id, o.invoice_id as open_invoice_id,
         least(k.till, o.till) - greatest(k.till - k.amount, o.till - o.amount) as amount
  from k join o on k.organization_id = o.organization_id and k.currency = o.currency and k.till - k.amount < o.till and o.till - o.amount < k.till
),
used as (
  select credit_invoice_id as id, sum(amount) as amount from met group by 1 union all select open_invoice_id, sum(amount) from met group by 1
)
select * from met
union all
select organization_id, currency, case when is_credit then invoice_id end, case when not is_credit then invoice_id end, e.amount - coalesce(used.amount, 0)
from e left join used on e.invoice_id = used.id where e.amount > coalesce(used.amount, 0)
"""

# Each payment with the latest equal one of the week before.
SUSPECTED_DOUBLE_PAYMENTS_SQL = """
with o as (select abs(invoice_id) as invoice_id, min(abs(organization_id)) as organization_id from invoices group by 1),
p as (
  select distinct payment_id, organization_id, lower(currency) as currency, amount, moved_at
  from payments join o on abs(payments.invoice_id) = o.invoice_id
  where lower(kind) = 'payment' and amount > 0 and currency is not null and moved_at is not null and organization_id is not null
)
select a.payment_id, a.organization_id, a.currency, a.amount, a.moved_at, b.payment_id as earlier_payment_id
from p a join p b on a.organization_id = b.organization_id and a.currency = b.currency and a.amount = b.amount and a.payment_id <> b.payment_id
  and (b.moved_at, b.payment_id) < (a.moved_at, a.payment_id) and epoch_us(a.moved_at) - epoch_us(b.moved_at) <= 604800000000
qualify row_number() over (partition by a.payment_id, a.organization_id, a.currency, a.amount, a.moved_at order by b.moved_at desc, b.payment_id desc) = 1
"""
