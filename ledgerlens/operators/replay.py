"""The models as they stood on past days, and what the monitors would have found.

A day's models are built from all landing invoices and the change-feed rows
loaded by then.  Instead of building them again for every day, each row is
given the days on which it held: ``from_day`` to the day before ``until_day``
(null: to the end).  A monitor then reads each row once, however many days are
replayed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import day_gap, signed_usd_amount, to_utc_wallclock, utc_day
from ledgerlens.operators.balances import balances_from_activity
from ledgerlens.operators.dimensions import organization_dimension
from ledgerlens.operators.monitor import ConfiguredMonitor, _breach
from ledgerlens.operators.snapshot import with_load_columns
from ledgerlens.schemas import DIM_ORGANIZATIONS, FCT_BALANCES, STAGED_INVOICE_COLUMNS, STG_INVOICES, STG_ORGANIZATIONS
from ledgerlens.session import dealt_out

DAY = dt.timedelta(days=1)


def invoice_versions(staged: DataFrame, feed_staged: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The invoice rows that were current on some day from ``first`` to ``last``, with those days.

    Of an invoice's rows loaded by a day, the one with the latest event time
    is current, then the one loaded last, then the one with the greatest
    staged columns.  One sort per invoice serves all days: a row holds from the day it was
    loaded until any better one was.
    """
    rows = with_load_columns(staged).unionByName(with_load_columns(feed_staged).where("loaded_at is not null"))
    loaded = F.greatest(F.lit(first), utc_day(to_utc_wallclock("loaded_at")))
    rows = rows.where("invoice_id is not null").withColumn("from_day", loaded).where(F.col("from_day") <= F.lit(last))
    order = [F.col(c).desc_nulls_last() for c in ("created_at_utc", "loaded_at", *STAGED_INVOICE_COLUMNS)]
    better = Window.partitionBy("invoice_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    held = dealt_out(rows, "invoice_id").withColumn("until_day", F.min("from_day").over(better))
    return held.where("until_day is null or from_day < until_day").select(*STAGED_INVOICE_COLUMNS, "from_day", "until_day")


def invoices_known_on(staged: DataFrame, feed_staged: DataFrame, day: dt.date) -> DataFrame:
    """One row per invoice, as it was known at the end of ``day``."""
    return invoice_versions(staged, feed_staged, day, day).select(*STAGED_INVOICE_COLUMNS)


def balance_versions(versions: DataFrame) -> DataFrame:
    """The daily balance fact of every replayed day, from :func:`invoice_versions`.

    An organization's rows are repeated only for the days on which one of its
    invoices changed.  Invoices are summed per organization and day before
    anything is repeated, so a large organization costs its days, not its
    invoices.
    """
    usd, status = signed_usd_amount(), F.col("invoice_status")
    edges = versions.select(
        "organization_id",
        utc_day("created_at_utc").alias("balance_date"),
        usd.alias("usd"),
        (status == "paid").cast("long").alias("paid"),
        (status == "refunded").cast("long").alias("refunded"),
        F.explode(F.array(
            F.struct(F.col("from_day").alias("day"), F.lit(1).cast("long").alias("sign")),
            F.struct(F.col("until_day").alias("day"), F.lit(-1).cast("long").alias("sign")),
        )).alias("edge"),
    ).where("edge.day is not null")
    sign, counted = F.col("edge.sign"), ("invoices", "paid", "refunded", "amounts")
    changes = edges.groupBy("organization_id", "balance_date", F.col("edge.day").alias("day")).agg(
        F.sum(F.when(sign > 0, F.col("usd")).otherwise(-F.col("usd"))).alias("usd"),
        F.sum(sign).alias("invoices"),
        F.sum(sign * F.col("paid")).alias("paid"),
        F.sum(sign * F.col("refunded")).alias("refunded"),
        F.sum(F.when(F.col("usd").isNotNull(), sign)).alias("amounts"),
    )
    # An organization's days bound what is dealt to one task, however many invoices it has.
    changes = dealt_out(changes, "organization_id")
    touched = F.array_sort(F.collect_set("day").over(Window.partitionBy("organization_id")))
    per_date = Window.partitionBy("organization_id", "balance_date").orderBy("day")
    upto = per_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.sum(c).over(upto).alias(c) for c in ("usd", *counted)}
    sums = changes.select("organization_id", "balance_date", "day", *totals.values(), F.lead("day").over(per_date).alias("next_day"), touched.alias("touched"))
    spans = F.transform("touched", lambda d, i: F.struct(d.alias("from_day"), F.get("touched", i + 1).alias("until_day")))
    spans = F.filter(spans, lambda s: (s["from_day"] >= F.col("day")) & (F.col("next_day").isNull() | (s["from_day"] < F.col("next_day"))))
    states = sums.where("invoices > 0").withColumn("span", F.explode(spans)).select(
        "organization_id", "balance_date", "span.from_day", "span.until_day", "usd", *[F.coalesce(c, F.lit(0)).alias(c) for c in counted]
    )
    daily = states.select(
        "organization_id",
        "balance_date",
        F.when(F.col("amounts") > 0, F.col("usd")).alias("daily_balance_change_usd"),
        F.col("invoices").alias("daily_invoices_count"),
        F.col("paid").alias("daily_invoices_paid_count"),
        F.col("refunded").alias("daily_invoices_refunded_count"),
        "from_day",
        "until_day",
    )
    return balances_from_activity(daily, "from_day", "until_day", per=("from_day",))


def model_versions(staged: DataFrame, feed_staged: DataFrame, staged_orgs: DataFrame, first: dt.date, last: dt.date) -> dict[str, DataFrame]:
    """The four models of every day from ``first`` to ``last``, keyed by model name."""
    invoices = invoice_versions(staged, feed_staged, first, last)
    always = {"from_day": F.lit(first), "until_day": F.lit(None).cast("date")}
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    dimension = organization_dimension(staged_orgs, first).withColumn("from_day", days).withColumns(
        {"until_day": F.date_add("from_day", 1), "days_since_last_payment": day_gap("from_day", "last_payment_date")}
    )
    return {
        STG_INVOICES: invoices,
        STG_ORGANIZATIONS: staged_orgs.withColumns(always),
        DIM_ORGANIZATIONS: dimension,
        FCT_BALANCES: balance_versions(invoices),
    }


def _breach_counts(model: DataFrame, monitors: list[ConfiguredMonitor], first: dt.date, last: dt.date) -> dict:
    """Breaches by monitor id and day; null where a monitor fails on a row.

    If the shared scan fails, the monitors run one by one, and a failing one
    on ever shorter spans, so only the days with the bad row are lost.
    """
    days = [first + i * DAY for i in range((last - first).days + 1)]
    live = model.where((F.col("from_day") <= F.lit(last)) & (F.col("until_day").isNull() | (F.col("until_day") > F.lit(first))))
    breached = [(_breach(model, m)[0], m.monitor_id) for m in monitors]
    hits = live.where(reduce(or_, [hit for hit, _ in breached])).select(
        F.explode(F.array_compact(F.array(*[F.when(hit, F.lit(i).cast("long")) for hit, i in breached]))).alias("monitor_id"),
        F.greatest("from_day", F.lit(first)).alias("from_day"),
        "until_day",
    )
    # A breach adds one on its first day and takes it away after its last.
    steps = hits.groupBy("monitor_id", "from_day", "until_day").count()
    try:
        found = steps.collect()  # bounded by monitors and pairs of days
    except PySparkException:
        if len(monitors) > 1:
            return {k: v for m in monitors for k, v in _breach_counts(model, [m], first, last).items()}
        if first == last:
            return {(monitors[0].monitor_id, first): None}
        middle = days[(len(days) - 1) // 2]
        return _breach_counts(model, monitors, first, middle) | _breach_counts(model, monitors, middle + DAY, last)
    counts = {(m.monitor_id, day): 0 for m in monitors for day in days}
    for row in found:
        for day in days[(row["from_day"] - first).days : row["until_day"] and (row["until_day"] - first).days]:
            counts[row["monitor_id"], day] += row["count"]
    return counts


def monitor_history(models: dict[str, DataFrame], monitors: list[ConfiguredMonitor], first: dt.date, last: dt.date) -> DataFrame:
    """Each monitor's breach count on every day, and its change since the day before.

    ``models`` come from :func:`model_versions`.  Monitors of one table share a
    scan.  The count is null where the monitor has an error, such as an
    unknown table or column.
    """
    spark = next(iter(models.values())).sparkSession
    groups: dict[str, list[ConfiguredMonitor]] = {}
    for monitor in monitors:
        model = models.get(monitor.monitor.table_name)
        try:
            if model is not None:
                model.drop("from_day", "until_day").select(_breach(model.drop("from_day", "until_day"), monitor)[1])
                groups.setdefault(monitor.monitor.table_name, []).append(monitor)
        except PySparkException:
            continue  # its counts stay null
    counts: dict = {}
    for table, group in groups.items():
        counts |= _breach_counts(models[table], group, first, last)
    rows = []
    for monitor in monitors:
        before = None
        for i in range((last - first).days + 1):
            day = first + i * DAY
            count = counts.get((monitor.monitor_id, day))
            rows.append((monitor.monitor_id, day, count, None if count is None or before is None else count - before))
            before = count
    return spark.createDataFrame(rows, "monitor_id long, run_date date, breach_count long, change long")
