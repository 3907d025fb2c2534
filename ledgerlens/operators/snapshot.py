"""Current invoice snapshots, change-feed merges and status history.

Invoices are current-state records: a later event for the same invoice
replaces the earlier one.  The winner per invoice id is the row with the
latest ``created_at_utc`` (null loses), then the latest ``loaded_at`` (landing
rows, with a null ``loaded_at``, count as loaded before any feed batch).
The choice is a commutative, idempotent merge, so applying feed batches one at
a time, in any grouping, or twice, gives the same snapshot as applying them at
once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import ntz_micros
from ledgerlens.operators.staging import STAGED_INVOICES_SQL
from ledgerlens.schemas import STAGED_INVOICE_COLUMNS
from ledgerlens.session import dealt_out

SNAPSHOT_COLUMNS = STAGED_INVOICE_COLUMNS + ("loaded_at", "batch_id")


def with_load_columns(staged: DataFrame) -> DataFrame:
    """Staged invoices with ``loaded_at`` and ``batch_id`` (null for landing rows)."""
    cols = [F.col(c) for c in STAGED_INVOICE_COLUMNS]
    loaded = F.col("loaded_at") if "loaded_at" in staged.columns else F.lit(None).cast(T.TimestampType())
    batch = F.col("batch_id") if "batch_id" in staged.columns else F.lit(None).cast(T.LongType())
    return staged.select(*cols, loaded.alias("loaded_at"), batch.alias("batch_id"))


def newest_first(columns: Iterable[str]) -> list[Column]:
    """Sort keys that put the latest version of an invoice first, by event time, then load time.

    A hash of all ``columns`` breaks exact ties the same way each time.
    """
    times = [c for c in ("created_at_utc", "loaded_at") if c in columns]
    return [*[F.col(c).desc_nulls_last() for c in times], F.xxhash64(*sorted(columns))]


def latest_version_per_invoice(rows: DataFrame) -> DataFrame:
    """One row per non-null invoice id: the latest version by event time, then load time.

    Rows are dealt out by invoice id and sorted once; the first of each id stays.
    """
    order = Window.partitionBy("invoice_id").orderBy(*newest_first(rows.columns))
    return (
        dealt_out(rows.where(F.col("invoice_id").isNotNull()), "invoice_id")
        .withColumn("version_rank", F.row_number().over(order))
        .where("version_rank = 1")
        .drop("version_rank")
    )


def invoice_current_snapshot(staged: DataFrame) -> DataFrame:
    """One current row (14 staged columns) per invoice id of the staged invoices."""
    return latest_version_per_invoice(staged.select(*STAGED_INVOICE_COLUMNS)).select(*STAGED_INVOICE_COLUMNS)


def merge_feed(snapshot: DataFrame, feed_staged: DataFrame, through_batch: int | None = None) -> DataFrame:
    """Upsert staged feed rows into a snapshot (both with load columns).

    Only feed rows with ``batch_id <= through_batch`` are applied when it is
    given.  A late row whose event time is older than the snapshot's row does
    not overwrite it; exact repeats change nothing.
    """
    feed = with_load_columns(feed_staged)
    if through_batch is not None:
        feed = feed.where(F.col("batch_id") <= F.lit(through_batch))
    merged = with_load_columns(snapshot).unionByName(feed)
    return latest_version_per_invoice(merged).select(*SNAPSHOT_COLUMNS)


def status_events(*staged: DataFrame) -> DataFrame:
    """Distinct (invoice, event time, status) events of staged invoice sources.

    Events are hash-partitioned by invoice id once; that partitioning serves
    both the de-duplication and every later per-invoice window, so the
    history costs one shuffle.
    """
    rows = None
    for df in staged:
        part = df.select("invoice_id", "created_at_utc", "invoice_status")
        rows = part if rows is None else rows.unionByName(part)
    valid = rows.where(F.col("invoice_id").isNotNull() & F.col("created_at_utc").isNotNull())
    return dealt_out(valid, "invoice_id").distinct()


def invoice_status_history(*staged: DataFrame) -> DataFrame:
    """Slowly changing status history with validity intervals.

    ``valid_to`` is the invoice's next greater event time (a range frame over
    the event time in microseconds), so statuses sharing a time share it;
    the latest time is current.
    """
    events = status_events(*staged)
    micros = ntz_micros("created_at_utc")
    later = Window.partitionBy("invoice_id").orderBy(micros).rangeBetween(1, Window.unboundedFollowing)
    nxt = F.min(F.col("created_at_utc")).over(later)
    return events.select(
        "invoice_id",
        F.col("created_at_utc").alias("valid_from"),
        "invoice_status",
        nxt.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def status_transition_counts(history: DataFrame) -> DataFrame:
    """How invoices move between statuses: each row pairs with the rows starting when it ends."""
    src = history.where(F.col("valid_to").isNotNull()).select(
        "invoice_id", F.col("valid_to").alias("t"), F.col("invoice_status").alias("from_status")
    )
    dst = history.select("invoice_id", F.col("valid_from").alias("t"), F.col("invoice_status").alias("to_status"))
    pairs = src.join(dst, ["invoice_id", "t"])
    return pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("invoice_id").alias("invoices")
    )


def time_to_payment(history: DataFrame) -> DataFrame:
    """Hours from an invoice's first event to its first paid event, for invoices first seen unpaid."""
    paid = F.col("invoice_status") == "paid"
    first = F.min(F.struct("valid_from", F.col("invoice_status").isNull(), "invoice_status"))
    per_invoice = history.groupBy("invoice_id").agg(
        first.alias("first"), F.min(F.when(paid, F.col("valid_from"))).alias("tp")
    )
    return per_invoice.where(F.col("tp") > F.col("first.valid_from")).select(
        "invoice_id",
        F.col("first.invoice_status").alias("first_status"),
        ((ntz_micros("tp") - ntz_micros("first.valid_from")) / F.lit(3_600_000_000.0)).alias("hours"),
    )


def late_update_report(feed: DataFrame, feed_start: str = "2025-01-01") -> DataFrame:
    """Per load batch: how late feed events arrive relative to their event time (in hours)."""
    created = F.col("created_at")
    lateness = (F.unix_micros("loaded_at") - F.unix_micros(created)) / F.lit(3_600_000_000.0)
    start = dt.datetime.fromisoformat(feed_start).replace(tzinfo=dt.timezone.utc)
    start_micros = F.lit(int(start.timestamp()) * 1_000_000)
    return feed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(created.isNull()).alias("no_event_time"),
        F.count_if(lateness > 24).alias("late_24h"),
        F.count_if(lateness > 168).alias("late_7d"),
        F.max(lateness).alias("max_lateness_hours"),
        F.count_if(F.unix_micros(created) < start_micros).alias("before_feed"),
    )


# -- reference SQL (DuckDB dialect, over views named after the landing tables) ----------------

_STAGED_FEED_SQL = STAGED_INVOICES_SQL.replace("from invoices", "from invoice_updates")

# Status history with validity intervals from the landing copy and the change feed.
INVOICE_STATUS_HISTORY_SQL = f"""
with ev as (
  select distinct invoice_id, created_at_utc, invoice_status
  from (select invoice_id, created_at_utc, invoice_status from ({STAGED_INVOICES_SQL}) a
        union all select invoice_id, created_at_utc, invoice_status from ({_STAGED_FEED_SQL}) b) u
  where invoice_id is not null and created_at_utc is not null
),
t as (select distinct invoice_id, created_at_utc from ev),
nx as (select invoice_id, created_at_utc, lead(created_at_utc) over (partition by invoice_id order by created_at_utc) as valid_to from t)
select ev.invoice_id, ev.created_at_utc as valid_from, ev.invoice_status, nx.valid_to, nx.valid_to is null as is_current
from ev join nx on ev.invoice_id = nx.invoice_id and ev.created_at_utc = nx.created_at_utc
"""

# Status transitions between consecutive events.
STATUS_TRANSITION_COUNTS_SQL = f"""
with h as ({INVOICE_STATUS_HISTORY_SQL})
select a.invoice_status as from_status, b.invoice_status as to_status, count(*) as transitions,
       count(distinct a.invoice_id) as invoices
from h a join h b on a.invoice_id = b.invoice_id and a.valid_to = b.valid_from
group by 1, 2
"""

# Hours from the first event to the first paid event.
TIME_TO_PAYMENT_SQL = f"""
with h as ({INVOICE_STATUS_HISTORY_SQL}),
g as (
  select invoice_id, min(valid_from) as t0, min(case when invoice_status = 'paid' then valid_from end) as tp
  from h group by 1
),
s as (
  select g.invoice_id, g.t0, g.tp, min(h.invoice_status) as first_status,
         bool_or(h.invoice_status = 'paid') as paid_at_start
  from g join h on h.invoice_id = g.invoice_id and h.valid_from = g.t0
  group by 1, 2, 3
)
select invoice_id, first_status, (epoch_us(tp) - epoch_us(t0)) / 3600000000.0 as hours
from s where tp is not null and not coalesce(paid_at_start, false)
"""

# Lateness of feed events per load batch.
LATE_UPDATE_REPORT_SQL = """
with u as (select *, (epoch_us(loaded_at) - epoch_us(created_at)) / 3600000000.0 as lateness from invoice_updates)
select batch_id, count(*) as rows, count(*) filter (where created_at is null) as no_event_time,
       count(*) filter (where lateness > 24) as late_24h, count(*) filter (where lateness > 168) as late_7d,
       max(lateness) as max_lateness_hours,
       count(*) filter (where created_at < timestamptz '2025-01-01 00:00:00+00') as before_feed
from u group by 1
"""
