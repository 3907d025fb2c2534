"""Building, publishing and checking the four models.

``refresh_models`` is the daily full rebuild: stage both landing tables into
views, rebuild the fact and dimension as tables, then run the data tests on
what was published.  Failures are reported and never undo or block the
tables.  ``daily_scheduled_run`` adds the monitors and the alert sink and is
safe to restart: every step replaces its outputs whole, and alerts replace
the run date's partition.
"""

from __future__ import annotations

import datetime as dt
import logging
import warnings
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.balances import daily_balances
from ledgerlens.operators.dimensions import organization_dimension
from ledgerlens.operators.monitor import ConfiguredMonitor, run_monitors
from ledgerlens.operators.quality import Rule, quality_report
from ledgerlens.operators.staging import stage_invoices, stage_organizations
from ledgerlens.schemas import DIM_ORGANIZATIONS, FCT_BALANCES, STG_INVOICES, STG_ORGANIZATIONS
from ledgerlens.session import input_key
from ledgerlens.sources.store import TableStore

log = logging.getLogger(__name__)

Notifier = Callable[[str, str], None]


def build_models(invoices: DataFrame, organizations: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The four models as lazy DataFrames, keyed by model name."""
    stg_inv = stage_invoices(invoices)
    stg_org = stage_organizations(organizations)
    return {
        STG_INVOICES: stg_inv,
        STG_ORGANIZATIONS: stg_org,
        DIM_ORGANIZATIONS: organization_dimension(stg_org, as_of),
        FCT_BALANCES: daily_balances(stg_inv),
    }


@dataclass
class RefreshResult:
    models: dict[str, DataFrame]
    report: DataFrame
    summary: DataFrame


def refresh_models(
    invoices: DataFrame,
    organizations: DataFrame,
    rules: list[Rule],
    store: TableStore,
    as_of=None,
    version: str | None = None,
) -> RefreshResult:
    """Rebuild and publish the models, then run the data tests on them.

    The staged models become temporary views ``stg__invoices`` and
    ``stg__organizations``; the fact and dimension are published to
    ``store`` as new versions (atomically replaced); the quality report is
    published as ``quality_report``.  ``version`` names the published
    versions, so a rerun with the same version rewrites nothing.  Returns the
    published models, the report and a summary with one row per relation:
    ``relation, row_count, failed_rules``.
    """
    built = build_models(invoices, organizations, as_of)
    built[STG_INVOICES].createOrReplaceTempView(STG_INVOICES)
    built[STG_ORGANIZATIONS].createOrReplaceTempView(STG_ORGANIZATIONS)
    published = {
        STG_INVOICES: built[STG_INVOICES],
        STG_ORGANIZATIONS: built[STG_ORGANIZATIONS],
        FCT_BALANCES: store.publish(built[FCT_BALANCES], FCT_BALANCES, version=version),
        DIM_ORGANIZATIONS: store.publish(built[DIM_ORGANIZATIONS], DIM_ORGANIZATIONS, version=version),
    }
    report = store.publish(quality_report(published, rules), "quality_report", version=version)
    counts = None
    for name, df in published.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    failed = report.groupBy(F.col("model_name").alias("relation")).agg(
        F.count_if(~F.col("passed")).alias("failed_rules")
    )
    summary = counts.join(F.broadcast(failed), "relation", "left").select(
        "relation", "row_count", F.coalesce("failed_rules", F.lit(0)).cast("long").alias("failed_rules")
    )
    return RefreshResult(published, report, summary)


ALERTS_TABLE = "alerts"


def log_notifier(channel: str, message: str) -> None:
    """A notifier that writes the digest to the log; stands in for a chat client."""
    log.info("alert for %s:\n%s", channel, message)


def publish_alerts(
    digests: DataFrame,
    monitors: list[ConfiguredMonitor],
    run_date,
    store: TableStore,
    notify: Notifier | None = log_notifier,
) -> DataFrame:
    """Append one alert row per monitor digest for ``run_date`` and deliver it.

    Delivery is tried only when the monitor has a channel and a notifier is
    given; a monitor that failed has no message and counts as not delivered;
    a delivery error is recorded as ``delivered = false`` with a
    warning and never fails the job, and no channel gives ``delivered =
    null``.  The digests are one row per configured monitor, so handing their
    messages to the notifier on the driver moves only those few rows.  The
    alerts table (a few rows per monitor and day) is published as a new
    version holding the other dates' rows and this run's rows, so rerunning a
    date replaces its rows atomically and never duplicates them.
    """
    spark = digests.sparkSession
    channels = {cm.monitor_id: cm.channel for cm in monitors}
    delivered: dict[int, bool | None] = {}
    for row in digests.select("monitor_id", "message", "error").collect():
        channel = channels.get(row["monitor_id"])
        if not channel or notify is None:
            delivered[row["monitor_id"]] = None
            continue
        if row["message"] is None:
            warnings.warn(f"Monitor {row['monitor_id']} failed and has nothing to send: {row['error']}", stacklevel=2)
            delivered[row["monitor_id"]] = False
            continue
        try:
            notify(channel, row["message"])
            delivered[row["monitor_id"]] = True
        except Exception as exc:
            warnings.warn(f"Failed to send results to {channel}: {exc}", stacklevel=2)
            delivered[row["monitor_id"]] = False
    meta = spark.createDataFrame(
        [(mid, channels.get(mid), ok) for mid, ok in delivered.items()],
        T.StructType(
            [
                T.StructField("monitor_id", T.LongType()),
                T.StructField("channel", T.StringType()),
                T.StructField("delivered", T.BooleanType()),
            ]
        ),
    )
    day = dt.date.fromisoformat(str(run_date))
    rows = digests.join(F.broadcast(meta), "monitor_id", "left").select(
        F.col("monitor_id").cast("long").alias("monitor_id"),
        F.lit(str(day)).cast("date").alias("run_date"),
        F.col("channel"),
        F.col("breach_count").cast("long").alias("breach_count"),
        F.col("message"),
        F.col("delivered"),
    )
    if store.exists(ALERTS_TABLE):
        kept = store.read(ALERTS_TABLE).where(F.col("run_date") != F.lit(str(day)).cast("date"))
        rows = kept.unionByName(rows)
    store.publish(rows, ALERTS_TABLE)
    return read_alerts(store, day)


def read_alerts(store: TableStore, run_date=None) -> DataFrame:
    """The alerts table, or one run date's rows of it."""
    alerts = store.read(ALERTS_TABLE)
    if run_date is not None:
        alerts = alerts.where(F.col("run_date") == F.lit(str(run_date)).cast("date"))
    return alerts.select("monitor_id", "run_date", "channel", "breach_count", "message", "delivered")


def content_key(table: DataFrame) -> str:
    """Changes whenever a file of ``table`` is added, removed or written again."""
    file = F.col("_metadata")
    files = table.select(F.xxhash64(file["file_path"], file["file_size"], file["file_modification_time"]).alias("file")).distinct()
    return str(files.agg(F.count("*"), F.bit_xor("file")).first())


def _version_to_publish(store: TableStore, tables: tuple[str, ...], name: str) -> str:
    """The version ``name``, or a numbered one if another version has replaced it in some table.

    Publishing an older version again would change nothing, and readers would go on with the live one.
    """
    versions, candidate, times = [store.versions(t) for t in tables], name, 0
    while any(f"v{candidate}" in v[:-1] for v in versions):
        times += 1
        candidate = f"{name}-again{times}"
    return candidate


def daily_scheduled_run(
    invoices: DataFrame,
    organizations: DataFrame,
    rules: list[Rule],
    monitors: list[ConfiguredMonitor],
    store: TableStore,
    run_date,
    notify: Notifier | None = log_notifier,
) -> DataFrame:
    """The daily job: refresh models, store the test report, run monitors, publish alerts.

    Test failures do not stop monitoring.  Every output version is named by
    the run date and the input files, so starting again after a stop at any
    step rewrites nothing that was already committed and ends with the same
    tables as one uninterrupted run, while a run with changed files, rules or
    monitors never reuses them.  If they change back, the tables are published
    anew, so that the latest run's are live.  Returns one row per step with the rows it wrote.
    """
    version = f"run-{run_date}-{input_key(content_key(invoices), content_key(organizations), repr(rules), repr(monitors))}"
    version = _version_to_publish(store, (FCT_BALANCES, "quality_report", "monitor_digests"), version)
    refreshed = refresh_models(invoices, organizations, rules, store, as_of=run_date, version=version)
    digests = store.publish(run_monitors(refreshed.models, monitors), "monitor_digests", version=version)
    alerts = publish_alerts(digests, monitors, run_date, store, notify)
    model_rows = refreshed.summary.agg(F.sum("row_count").alias("rows"))
    steps = [
        model_rows.select(F.lit("refresh").alias("step"), F.col("rows").cast("long")),
        refreshed.report.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("quality").alias("step"), "rows"),
        digests.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("monitors").alias("step"), "rows"),
        alerts.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("alerts").alias("step"), "rows"),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out
