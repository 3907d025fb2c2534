"""The daily balance fact and the ledger views derived from it.

The fact is built in two shuffles: a partial/final hash aggregate by
(organization, day), then one sort by organization feeding the running sum
and the lags.  Aggregating first means that even an organization holding a
large share of all invoices reaches the window as at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import day_gap, percent_change, signed_usd_amount, utc_day
from ledgerlens.operators.staging import STAGED_INVOICES_SQL
from ledgerlens.schemas import FACT_COLUMNS, USD
from ledgerlens.session import dealt_out


def _org_window(*per: str):
    return Window.partitionBy("organization_id", *per).orderBy(F.col("balance_date").asc_nulls_last())


def invoice_ledger(staged: DataFrame, refund_rate: str = "invoice_fx_rate") -> DataFrame:
    """Every staged invoice with its balance day and signed USD effect."""
    return staged.select(
        "invoice_id",
        "organization_id",
        utc_day("created_at_utc").alias("balance_date"),
        "invoice_status",
        signed_usd_amount(refund_rate=refund_rate).alias("signed_usd"),
    )


def daily_activity(staged: DataFrame, refund_rate: str = "invoice_fx_rate") -> DataFrame:
    """Per organization and UTC day: net USD change and invoice counts.

    Null organization and null day form their own groups; a day whose signed
    amounts are all null has a null change, while one other status in the
    same day makes it 0.  ``daily_amounts_count`` is the number of signed
    amounts that aren't null.
    """
    status = F.col("invoice_status")
    signed = signed_usd_amount(refund_rate=refund_rate)
    return staged.groupBy(
        F.col("organization_id"), utc_day("created_at_utc").alias("balance_date")
    ).agg(
        F.sum(signed).cast(USD).alias("daily_balance_change_usd"),
        F.count("invoice_id").alias("daily_invoices_count"),
        F.count(F.when(status == "paid", F.col("invoice_id"))).alias("daily_invoices_paid_count"),
        F.count(F.when(status == "refunded", F.col("invoice_id"))).alias("daily_invoices_refunded_count"),
        F.count(signed).alias("daily_amounts_count"),
    )


def balances_from_activity(daily: DataFrame, *extra: str, per: tuple[str, ...] = (), dealt: bool = False) -> DataFrame:
    """Running balance, previous row and change percentage over daily rows.

    "Previous" is the organization's preceding row, not the preceding
    calendar day.  The running sum skips null days and stays null until the
    first non-null one.  The previous balance is the same running sum over
    the frame that ends one row earlier, which equals the preceding row's
    balance (null on the first row, and while all earlier changes are null),
    so all three columns come from one window operator over one sort.  Columns
    of ``daily`` named in ``extra`` follow the fact's own; those in ``per``
    keep several facts apart.  Rows with ``per`` must come dealt out by
    organization, and others may, as ``dealt`` says.
    """
    w = _org_window(*per)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("daily_balance_change_usd")
    with_previous = (daily if per or dealt else dealt_out(daily, "organization_id")).select(
        "*",
        F.sum(change).over(upto).cast(USD).alias("balance_usd"),
        F.sum(change).over(before).cast(USD).alias("previous_balance_usd"),
        F.lag("balance_date").over(w).alias("previous_balance_date"),
    )
    return with_previous.select(
        *FACT_COLUMNS[:9],
        day_gap("balance_date", "previous_balance_date").alias("days_since_last_balance_change"),
        percent_change("balance_usd", "previous_balance_usd").alias("balance_change_percentage"),
        *extra,
    )


def daily_balances(staged: DataFrame, refund_rate: str = "invoice_fx_rate") -> DataFrame:
    """The daily balance fact (11 columns) from staged invoices.

    ``refund_rate`` names the rate that converts refunds; the model uses the
    invoice rate.
    """
    return balances_from_activity(daily_activity(staged, refund_rate))


def _latest_row(fact: DataFrame, cols) -> Column:
    """The struct of ``cols`` on the row with the greatest date; a null date loses."""
    order = F.struct(F.col("balance_date").isNotNull(), F.col("balance_date"))
    return F.max_by(F.struct(*cols), order)


def latest_balance_per_organization(fact: DataFrame) -> DataFrame:
    """Each organization's last fact row (a null date only if it is the only row)."""
    rest = [c for c in FACT_COLUMNS if c != "organization_id"]
    return (
        fact.groupBy("organization_id")
        .agg(_latest_row(fact, rest).alias("r"))
        .select("organization_id", *[F.col(f"r.{c}").alias(c) for c in rest])
    )


def balance_as_of(fact: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Every organization's balance at the end of the UTC day ``as_of``."""
    day = F.lit(str(as_of)).cast("date")
    return (
        fact.where(F.col("organization_id").isNotNull() & (F.col("balance_date") <= day))
        .groupBy("organization_id")
        .agg(F.max_by(F.struct("balance_usd", "balance_date"), F.col("balance_date")).alias("r"))
        .select(
            "organization_id",
            F.col("r.balance_usd").alias("balance_usd"),
            F.col("r.balance_date").alias("last_activity_date"),
            day_gap(day, F.col("r.balance_date")).alias("days_since_activity"),
        )
    )


def calendar_daily_balances(fact: DataFrame, end_date: dt.date | str) -> DataFrame:
    """Dense calendar: every organization on every day from its first activity to ``end_date``.

    Each fact row is stretched over the days until the organization's next
    row (or the end date) with one ``lead`` and a ``sequence`` explode, so no
    calendar-to-fact join is needed.  Days without a fact row carry the last
    balance and a change of 0.
    """
    end = F.lit(str(end_date)).cast("date")
    w = Window.partitionBy("organization_id").orderBy("balance_date")
    rows = fact.where(
        F.col("organization_id").isNotNull()
        & F.col("balance_date").isNotNull()
        & (F.col("balance_date") <= end)
    ).select(
        "organization_id",
        "balance_date",
        "balance_usd",
        "daily_balance_change_usd",
        F.lag("balance_usd").over(w).alias("prior_balance"),
        F.lag("balance_date").over(w).isNull().alias("is_first"),
        F.coalesce(F.date_sub(F.lead("balance_date").over(w), 1), end).alias("last_day"),
    )
    days = rows.select(
        "*", F.explode(F.sequence(F.col("balance_date"), F.col("last_day"))).alias("day")
    )
    on_row = F.col("day") == F.col("balance_date")
    previous = F.when(on_row, F.col("prior_balance")).otherwise(F.col("balance_usd"))
    return days.select(
        "organization_id",
        "day",
        F.col("balance_usd"),
        F.when(on_row, F.col("daily_balance_change_usd")).otherwise(F.lit(0).cast(USD)).alias("change_usd"),
        F.when(on_row & F.col("is_first"), F.lit(None).cast(USD)).otherwise(previous).alias(
            "previous_day_balance_usd"
        ),
    ).withColumn(
        "day_change_percentage", percent_change("balance_usd", "previous_day_balance_usd")
    )


# Signed USD amount per staged invoice row, in SQL (DuckDB dialect).
SIGNED_USD_SQL = """cast(case when invoice_status = 'paid' then payment_amount * payment_fx_rate
     when invoice_status = 'refunded' then -(payment_amount * invoice_fx_rate)
     else 0 end as decimal(36,14))"""


def daily_balances_sql(staged_sql: str) -> str:
    """The daily balance fact in SQL over a staged-invoice query (DuckDB dialect)."""
    return f"""
with stg as ({staged_sql}),
agg as (
  select organization_id, cast(created_at_utc as date) as balance_date,
         cast(sum({SIGNED_USD_SQL}) as decimal(36,14)) as daily_balance_change_usd,
         count(invoice_id) as daily_invoices_count,
         count(case when invoice_status = 'paid' then invoice_id end) as daily_invoices_paid_count,
         count(case when invoice_status = 'refunded' then invoice_id end) as daily_invoices_refunded_count
  from stg group by 1, 2
),
bal as (
  select *, cast(sum(daily_balance_change_usd) over (partition by organization_id
              order by balance_date asc nulls last rows between unbounded preceding and current row)
              as decimal(36,14)) as balance_usd
  from agg
),
prev as (
  select *, lag(balance_usd) over (partition by organization_id order by balance_date asc nulls last) as previous_balance_usd,
            lag(balance_date) over (partition by organization_id order by balance_date asc nulls last) as previous_balance_date
  from bal
)
select organization_id, balance_date, daily_balance_change_usd, daily_invoices_count,
       daily_invoices_paid_count, daily_invoices_refunded_count, balance_usd, previous_balance_usd,
       previous_balance_date, cast(balance_date - previous_balance_date as bigint) as days_since_last_balance_change,
       round(cast(balance_usd - previous_balance_usd as double) / nullif(abs(cast(previous_balance_usd as double)), 0) * 100, 6)
         as balance_change_percentage
from prev
"""


# The staged invoices and the daily balance fact as SQL over a view ``invoices``.

DAILY_BALANCES_SQL = daily_balances_sql(STAGED_INVOICES_SQL)

# Every staged invoice with its signed USD amount and balance day.
INVOICE_LEDGER_USD_SQL = f"""
select invoice_id, organization_id, cast(created_at_utc as date) as balance_date, invoice_status,
       {SIGNED_USD_SQL} as signed_usd
from ({STAGED_INVOICES_SQL}) s
"""

# Each organization's last fact row (a null date only when it is the only row).
LATEST_BALANCE_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by organization_id order by balance_date desc nulls last) as rn
  from ({DAILY_BALANCES_SQL}) f
) where rn = 1
"""

# Balances of every organization at the end of 2024-06-30.
BALANCE_AS_OF_SQL = f"""
select organization_id, balance_usd, balance_date as last_activity_date,
       cast(date '2024-06-30' - balance_date as bigint) as days_since_activity
from (
  select *, row_number() over (partition by organization_id order by balance_date desc) as rn
  from ({DAILY_BALANCES_SQL}) f
  where organization_id is not null and balance_date <= date '2024-06-30'
) where rn = 1
"""

# Dense daily balances up to 2024-12-31.
CALENDAR_DAILY_BALANCES_SQL = f"""
with f as (select * from ({DAILY_BALANCES_SQL}) x where organization_id is not null and balance_date is not null),
firsts as (select organization_id, min(balance_date) as first_day from f group by 1),
days as (
  select organization_id, cast(d as date) as day
  from firsts, generate_series(first_day, date '2024-12-31', interval 1 day) as g(d)
  where first_day <= date '2024-12-31'
),
joined as (
  select days.organization_id, days.day, f.balance_date, f.balance_usd as row_balance,
         f.daily_balance_change_usd
  from days left join f on f.organization_id = days.organization_id and f.balance_date = days.day
),
filled as (
  select *, last_value(case when balance_date is not null then {{'b': row_balance}} end ignore nulls)
              over (partition by organization_id order by day rows between unbounded preceding and current row) as carried
  from joined
),
valued as (
  select organization_id, day, carried.b as balance_usd,
         case when balance_date is null then cast(0 as decimal(36,14)) else daily_balance_change_usd end as change_usd
  from filled
),
prev as (
  select *, lag(balance_usd) over (partition by organization_id order by day) as previous_day_balance_usd from valued
)
select organization_id, day, balance_usd, change_usd, previous_day_balance_usd,
       round(cast(balance_usd - previous_day_balance_usd as double) / nullif(abs(cast(previous_day_balance_usd as double)), 0) * 100, 6)
         as day_change_percentage
from prev
"""
