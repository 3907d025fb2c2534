"""Reported balances that later load batches changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import signed_usd_amount, utc_day
from ledgerlens.operators.balances import daily_balances_sql
from ledgerlens.operators.snapshot import with_load_columns
from ledgerlens.operators.staging import STAGED_INVOICES_SQL
from ledgerlens.schemas import USD


def balance_restatements(staged: DataFrame, feed_staged: DataFrame, reported_batch: int) -> DataFrame:
    """Balances as reported after ``reported_batch`` that differ from those after all batches.

    One sort of each invoice's versions finds both the version that was
    current at the report and the one that is current now.  Their amounts are
    summed side by side per organization and day, so one running window gives
    both balances of every reported day.
    """
    rows = with_load_columns(staged).unionByName(with_load_columns(feed_staged)).where(F.col("invoice_id").isNotNull())
    versions = rows.select(
        "invoice_id",
        "organization_id",
        "created_at_utc",
        "loaded_at",
        signed_usd_amount().alias("usd"),
        F.coalesce(F.col("batch_id") <= reported_batch, F.col("loaded_at").isNull()).alias("in_report"),
    )
    newest = Window.partitionBy("invoice_id").orderBy(
        F.col("created_at_utc").desc_nulls_last(),
        F.col("loaded_at").desc_nulls_last(),
        F.col("usd").desc_nulls_last(),
        F.col("organization_id").asc_nulls_last(),
    )
    so_far = newest.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    current = versions.select(
        "organization_id",
        utc_day("created_at_utc").alias("balance_date"),
        "usd",
        (F.row_number().over(newest) == 1).alias("restated"),
        (F.col("in_report") & (F.count_if("in_report").over(so_far) == 1)).alias("reported"),
    ).where("(restated or reported) and organization_id is not null and balance_date is not null")
    daily = current.groupBy("organization_id", "balance_date").agg(
        F.sum(F.when(F.col("reported"), F.col("usd"))).cast(USD).alias("reported_change"),
        F.sum(F.when(F.col("restated"), F.col("usd"))).cast(USD).alias("restated_change"),
        F.bool_or("reported").alias("was_reported"),
    )
    upto = Window.partitionBy("organization_id").orderBy("balance_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balances = daily.select(
        "organization_id",
        "balance_date",
        "was_reported",
        F.sum("reported_change").over(upto).cast(USD).alias("reported_usd"),
        F.sum("restated_change").over(upto).cast(USD).alias("restated_usd"),
    )
    reported, restated = F.col("reported_usd"), F.col("restated_usd")
    return balances.where(F.col("was_reported") & ~reported.eqNullSafe(restated)).select(
        "organization_id", "balance_date", reported, restated, (restated - reported).cast(USD).alias("difference_usd")
    )


# -- reference SQL (DuckDB dialect, over views named after the landing tables) ----------------


def _snapshot_sql(batches: str) -> str:
    """The invoice snapshot after the feed rows that ``batches`` selects."""
    feed = STAGED_INVOICES_SQL.replace("from invoices", f"from invoice_updates where {batches}")
    feed = feed.replace("select ", "select loaded_at, ", 1)
    landing = STAGED_INVOICES_SQL.replace("select ", "select null::timestamptz as loaded_at, ", 1)
    usd = """case when invoice_status = 'paid' then payment_amount * payment_fx_rate
                  when invoice_status = 'refunded' then -(payment_amount * invoice_fx_rate) else 0 end"""
    return f"""
select * exclude (n, loaded_at) from (
  select *, row_number() over (partition by invoice_id order by created_at_utc desc nulls last, loaded_at desc nulls last,
                               {usd} desc nulls last, organization_id asc nulls last) as n
  from ({landing} union all {feed}) u where invoice_id is not null
) where n = 1"""


# Balances reported after batch 45 that differ from those after all batches.
BALANCE_RESTATEMENTS_SQL = f"""
with a as (select * from ({daily_balances_sql(_snapshot_sql("batch_id <= 45"))}) x where organization_id is not null and balance_date is not null),
b as (select * from ({daily_balances_sql(_snapshot_sql("true"))}) y where organization_id is not null and balance_date is not null),
j as (
  select a.organization_id, a.balance_date, a.balance_usd as reported_usd, b.balance_usd as restated_usd
  from a asof left join b on a.organization_id = b.organization_id and a.balance_date >= b.balance_date
)
select *, restated_usd - reported_usd as difference_usd from j where reported_usd is distinct from restated_usd
"""
