"""Invoices marked paid for which no money arrives within a week, kept current from two streams.

Invoices and payments are read as file streams and grouped by invoice in one
stateful aggregation, whose state is two times per invoice: when it was first
marked paid, and when money first moved.  Both are minima, so late, repeated
and reordered rows need no special care, and no watermark drops any.

Each micro-batch stores the new times of the invoices it changed as a version
named by its epoch.  A repeated epoch after a stop finds its version there and
writes nothing.  The alerts are read from all versions, so one that was
given too early changes or disappears when the money turns up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import abs_key, lower_label
from ledgerlens.schemas import INVOICES_LANDING, PAYMENTS_LANDING
from ledgerlens.session import input_key
from ledgerlens.sources.store import TableStore
from ledgerlens.streaming.feed import job_checkpoint, read_file_stream, version_name

GRACE_HOURS = 168
COMPACT_EVERY = 16


def payment_times(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """When each invoice was first marked paid, and when money for it first moved; works on streams and tables."""
    never = F.lit(None).cast("timestamp")
    paid = invoices.where(lower_label("status") == "paid").select(
        abs_key("invoice_id").alias("invoice_id"), F.col("created_at").alias("paid_at"), never.alias("money_at")
    )
    money = payments.where(lower_label("kind") == "payment").select(
        abs_key("invoice_id").alias("invoice_id"), never.alias("paid_at"), F.col("moved_at").alias("money_at")
    )
    times = paid.unionByName(money).where("invoice_id is not null and (paid_at is not null or money_at is not null)")
    return _earliest(times)


def _earliest(times: DataFrame) -> DataFrame:
    return times.groupBy("invoice_id").agg(F.min("paid_at").alias("paid_at"), F.min("money_at").alias("money_at"))


def _missing(now: dt.datetime | None) -> Column:
    due = F.col("paid_at") + F.make_dt_interval(hours=F.lit(GRACE_HOURS))
    late = F.col("paid_at").isNotNull() & (F.col("money_at").isNull() | (F.col("money_at") > due))
    return late if now is None else late & (due < F.lit(now))


def missing_payments(store: TableStore, table: str, now: dt.datetime | None = None) -> DataFrame:
    """The current alerts: ``invoice_id, paid_at, money_at`` (null while no money has come).

    With ``now``, only invoices whose week is over by then; otherwise every
    week counts as over.
    """
    return _earliest(_stored(store, table)).where(_missing(now))


def _stored(store: TableStore, table: str) -> DataFrame:
    """The newest merged version and all later changes."""
    changes, merged = store.versions(table), store.versions(f"{table}_merged")
    newest = max(merged, default="")
    paths = [store.version_path(table, v) for v in changes if v > newest]
    if newest:
        paths.append(store.version_path(f"{table}_merged", newest))
    if not paths:
        return store.spark.createDataFrame([], "invoice_id long, paid_at timestamp, money_at timestamp")
    return store.spark.read.parquet(*paths)


def maintain_missing_payments(
    spark: SparkSession, invoices_path: str, payments_path: str, store: TableStore, max_files_per_trigger: int | None = None
) -> str:
    """Run (or resume) the job until all present files are read; returns the name of its table.

    Each path is a folder that receives files, or a single file.
    """
    key = input_key(store.root, invoices_path, payments_path, "missing_payments")
    table = f"stream_{key}_payment_times"

    def keep(changed: DataFrame, epoch: int) -> None:
        version = version_name(epoch + 1)
        # An invoice without a paid row can't be missing money; its state keeps the time of the money.
        store.publish(changed.where("paid_at is not null"), table, version=version)
        if (epoch + 1) % COMPACT_EVERY == 0:
            store.publish(_earliest(_stored(store, table)), f"{table}_merged", version=version)

    times = payment_times(
        read_file_stream(spark, invoices_path, INVOICES_LANDING, max_files_per_trigger),
        read_file_stream(spark, payments_path, PAYMENTS_LANDING, max_files_per_trigger),
    )
    writer = times.writeStream.outputMode("update").foreachBatch(keep)
    writer = writer.option("checkpointLocation", job_checkpoint(spark, "missing_payments", key))
    writer.trigger(availableNow=True).start().awaitTermination()
    return table


# Paid invoices without money up to a week later (DuckDB dialect).
MISSING_PAYMENTS_SQL = """
with i as (select abs(invoice_id) as invoice_id, min(created_at) as paid_at from invoices where lower(status) = 'paid' group by 1),
p as (select abs(invoice_id) as invoice_id, min(moved_at) as money_at from payments where lower(kind) = 'payment' group by 1)
select i.invoice_id, paid_at, money_at from i left join p on i.invoice_id = p.invoice_id
where paid_at is not null and (money_at is null or money_at > paid_at + interval 168 hours)
"""
