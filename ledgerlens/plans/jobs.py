"""Runnable jobs over a folder of landing tables.

Each job takes a Spark session and the folder holding the landing tables
(``invoices.parquet``, ``organizations.parquet``, ``invoice_updates.parquet``,
``monitors.parquet``, ``quality_rules.parquet``) and returns a lazy
DataFrame.  Jobs that publish tables write them to the session's
:func:`~ledgerlens.sources.store.default_store` and return what was
published.  Parameters that a scheduler would pass (as-of dates, thresholds,
batch numbers) have the defaults documented on each job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import balances as bal
from ledgerlens.operators import integrity, payments, replay, reports, settlement, sketches, snapshot
from ledgerlens.operators.difference import table_difference
from ledgerlens.operators.dimensions import organization_dimension as build_dimension
from ledgerlens.operators.monitor import Monitor, alert_digest as digest_of, alert_invoices, find_breaches, monitors_from_frame, run_monitors
from ledgerlens.operators.profile import column_profile
from ledgerlens.operators.quality import quality_report as report_of
from ledgerlens.operators.quality import quarantine_invoices, rules_from_frame, violations
from ledgerlens.operators.restatements import balance_restatements as restatements_of
from ledgerlens.operators.staging import stage_invoices as stage_inv
from ledgerlens.operators.staging import stage_organizations as stage_org
from ledgerlens.plans import models as model_plans
from ledgerlens.plans import publishing
from ledgerlens.plans.incremental import apply_feed, apply_feed_to_balances
from ledgerlens.schemas import (
    DIM_ORGANIZATIONS,
    FACT_COLUMNS,
    FCT_BALANCES,
    STAGED_INVOICE_COLUMNS,
    STG_INVOICES,
    STG_ORGANIZATIONS,
)
from ledgerlens.session import input_key
from ledgerlens.sources import default_store, read_landing, read_query
from ledgerlens.sources.catalog import name_view, quoted
from ledgerlens.sources.store import TableStore, export_csv

DIMENSION_AS_OF = "2025-01-01"  # as-of day of the dimension in the scheduled run
RUN_DATE = "2025-01-01"  # run date of the scheduled run and its alerts
REPLAYED_DAYS = dt.date(2025, 1, 1), dt.date(2025, 4, 1)  # run dates of the monitor history
COMPARED_DAYS = dt.date(2025, 2, 14), dt.date(2025, 4, 1)  # run dates of the two compared facts
MONITOR_START = "2024-01-01"  # the balance monitor watches rows after this day
MONITOR_THRESHOLD = 50.0  # percent rise that makes a balance alert
SWEEP_THRESHOLDS = (10, 25, 50, 100, 200, 500, 1000)


# -- inputs -----------------------------------------------------------------------

def _invoices(spark, data_dir) -> DataFrame:
    return read_landing(spark, data_dir, "invoices")


def _organizations(spark, data_dir) -> DataFrame:
    return read_landing(spark, data_dir, "organizations")


def _staged(spark, data_dir) -> DataFrame:
    return stage_inv(_invoices(spark, data_dir))


def _staged_orgs(spark, data_dir) -> DataFrame:
    return stage_org(_organizations(spark, data_dir))


def _fact(spark, data_dir) -> DataFrame:
    return bal.daily_balances(_staged(spark, data_dir))


def _dim(spark, data_dir, as_of=DIMENSION_AS_OF) -> DataFrame:
    return build_dimension(_staged_orgs(spark, data_dir), as_of)


def _feed_staged(spark, data_dir) -> DataFrame:
    return stage_inv(read_landing(spark, data_dir, "invoice_updates"))


def _models(spark, data_dir, as_of=DIMENSION_AS_OF) -> dict[str, DataFrame]:
    return model_plans.build_models(_invoices(spark, data_dir), _organizations(spark, data_dir), as_of)


def _published_models(spark, data_dir, as_of=DIMENSION_AS_OF) -> dict[str, DataFrame]:
    """The models with the fact and dimension published once and read back.

    Jobs that evaluate many checks or monitors over the models read the
    stored fact and dimension instead of recomputing them from the invoices
    in every branch; both are far smaller than the invoices they summarize.
    They are stored under names of their own, so a report never replaces the
    tables that others read.
    """
    models = _models(spark, data_dir, as_of)
    store = default_store(spark)
    models[FCT_BALANCES] = store.publish(models[FCT_BALANCES], f"evaluated_{FCT_BALANCES}")
    models[DIM_ORGANIZATIONS] = store.publish(models[DIM_ORGANIZATIONS], f"evaluated_{DIM_ORGANIZATIONS}")
    return models


def _rules(spark, data_dir):
    return rules_from_frame(read_landing(spark, data_dir, "quality_rules"))


def _monitors(spark, data_dir):
    return monitors_from_frame(read_landing(spark, data_dir, "monitors"))


BALANCE_MONITOR = Monitor(
    table_name=FCT_BALANCES,
    target_column="balance_change_percentage",
    id_column="organization_id",
    date_column="balance_date",
    threshold=MONITOR_THRESHOLD,
    start_date=MONITOR_START,
)

LARGE_INVOICE_MONITOR = Monitor(
    table_name=STG_INVOICES,
    target_column="invoice_amount",
    id_column="invoice_id",
    date_column="created_at_utc",
    threshold=1_000_000,
    start_date=MONITOR_START,
)


# -- models -------------------------------------------------------------------------

def stage_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged invoices, published as the temporary view ``stg__invoices``."""
    df = _staged(spark, data_dir).select(*STAGED_INVOICE_COLUMNS)
    df.createOrReplaceTempView(STG_INVOICES)
    return df


def stage_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged organizations, published as the temporary view ``stg__organizations``."""
    df = _staged_orgs(spark, data_dir)
    df.createOrReplaceTempView(STG_ORGANIZATIONS)
    return df


def daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily balance fact in full and publish it as ``fct__organizations_balance``."""
    return default_store(spark).publish(_fact(spark, data_dir), FCT_BALANCES)


def organization_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the organization dimension (as of 2025-01-01) and publish it as ``dim__organizations``."""
    return default_store(spark).publish(_dim(spark, data_dir), DIM_ORGANIZATIONS)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every configured data test against the four models."""
    return report_of(_published_models(spark, data_dir), _rules(spark, data_dir))


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily full rebuild of the models, then the data tests; one summary row per relation."""
    result = model_plans.refresh_models(
        _invoices(spark, data_dir), _organizations(spark, data_dir), _rules(spark, data_dir),
        default_store(spark), as_of=DIMENSION_AS_OF,
    )
    return result.summary


def data_test_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing row or value of every data test, published as ``data_test_violations``."""
    rows = violations(_published_models(spark, data_dir), _rules(spark, data_dir))
    return default_store(spark).publish(rows, "data_test_violations")


def quarantine_invalid_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged invoices into ``checked_invoices.clean`` and ``checked_invoices.quarantine`` with reasons.

    Every invoice is written once, in a table partitioned by validity; the two
    names read one partition each.
    """
    store, version = default_store(spark), TableStore.new_version()
    marked = quarantine_invoices(_staged(spark, data_dir)).withColumn("valid", (F.size("reasons") == 0).cast("int"))
    marked = store.publish(marked, "checked_invoices", partition_by=["valid"], version=version)
    rows = f"FROM parquet.{quoted(store.version_path('checked_invoices', version))}"
    columns = ", ".join(STAGED_INVOICE_COLUMNS)
    name_view(spark, "checked_invoices", "clean", f"SELECT {columns} {rows} WHERE valid = 1")
    name_view(spark, "checked_invoices", "quarantine", f"SELECT {columns}, reasons {rows} WHERE valid = 0")
    return marked.select("invoice_id", "created_at_utc", "reasons")


# -- monitors ------------------------------------------------------------------------

def balance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance rises above 50% after 2024-01-01, largest first."""
    return find_breaches(_fact(spark, data_dir), BALANCE_MONITOR)


def balance_alert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every balance alert with the invoices that moved the organization's balance on that day."""
    staged = _staged(spark, data_dir)
    return alert_invoices(bal.daily_balances(staged), bal.invoice_ledger(staged), MONITOR_START, MONITOR_THRESHOLD)


def balance_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance monitor's breaches as one digest row."""
    breaches = find_breaches(_fact(spark, data_dir), BALANCE_MONITOR, ordered=False)
    return digest_of(breaches, BALANCE_MONITOR.table_name, BALANCE_MONITOR.target_text).drop(
        "table_name", "target_column"
    )


def threshold_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged invoices above one million after 2024-01-01, largest first."""
    return find_breaches(_staged(spark, data_dir), LARGE_INVOICE_MONITOR)


def alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of the large-invoice monitor's breaches."""
    breaches = find_breaches(_staged(spark, data_dir), LARGE_INVOICE_MONITOR, ordered=False).select(
        F.col("id").cast("long").alias("id"), F.col("value").cast("double").alias("value"),
        F.col("difference").cast("double").alias("difference"),
    )
    return digest_of(breaches, LARGE_INVOICE_MONITOR.table_name, LARGE_INVOICE_MONITOR.target_text)


def two_sided_balance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance moves beyond 50% either way after 2024-01-01, largest first."""
    monitor = Monitor(FCT_BALANCES, F.abs(F.col("balance_change_percentage")), "organization_id",
                      "balance_date", MONITOR_THRESHOLD, MONITOR_START)
    return find_breaches(_fact(spark, data_dir), monitor)


def calendar_day_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance rises above 50% after 2024-01-01 over exactly one calendar day."""
    return reports.calendar_day_alerts(_fact(spark, data_dir), MONITOR_START, MONITOR_THRESHOLD)


def balance_threshold_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance monitor as a data test: failures and whether it passed."""
    return reports.threshold_test(_fact(spark, data_dir), MONITOR_START, MONITOR_THRESHOLD)


def monitor_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance-monitor breaches and organizations at thresholds from 10% to 1000%."""
    return reports.monitor_threshold_sweep(_fact(spark, data_dir), SWEEP_THRESHOLDS, MONITOR_START)


def top_breaches_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest balance rises above 50% on each day after 2024-01-01."""
    return reports.top_breaches_per_day(_fact(spark, data_dir), MONITOR_START, MONITOR_THRESHOLD, 5)


def run_configured_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One digest per configured monitor against the models built from landing data."""
    return run_monitors(_published_models(spark, data_dir), _monitors(spark, data_dir))


def publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured monitors and append their digests to the alerts table for 2025-01-01."""
    monitors = _monitors(spark, data_dir)
    store = default_store(spark)
    digests = store.publish(run_monitors(_published_models(spark, data_dir), monitors), "monitor_digests")
    return model_plans.publish_alerts(digests, monitors, RUN_DATE, store)


def monitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breach counts of the configured monitors on each day from 2025-01-01 to 2025-04-01, on the data known that day."""
    first, last = REPLAYED_DAYS
    models = replay.model_versions(_staged(spark, data_dir), _feed_staged(spark, data_dir), _staged_orgs(spark, data_dir), first, last)
    return replay.monitor_history(models, _monitors(spark, data_dir), first, last)


def daily_scheduled_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job for run date 2025-01-01; rows written per step."""
    return model_plans.daily_scheduled_run(
        _invoices(spark, data_dir), _organizations(spark, data_dir), _rules(spark, data_dir),
        _monitors(spark, data_dir), default_store(spark), RUN_DATE,
    )


def query_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller SQL over the registered tables: invoice rows per lower-cased status."""
    _invoices(spark, data_dir).createOrReplaceTempView("invoices")
    for name, df in _models(spark, data_dir).items():
        df.createOrReplaceTempView(name)
    sql = "SELECT lower(status) AS STATUS, count(*) AS N FROM invoices GROUP BY lower(status)"
    return read_query(spark, sql, store=default_store(spark))


# -- ledger and reconciliation ---------------------------------------------------------

def invoice_ledger_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged invoice with its signed USD effect and balance day."""
    return bal.invoice_ledger(_staged(spark, data_dir))


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final fact balance against the direct sum of signed amounts, per organization."""
    staged = _staged(spark, data_dir)
    return reports.balance_reconciliation(staged, bal.daily_balances(staged))


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: staged invoice count and net USD beside the fact's sums."""
    staged = _staged(spark, data_dir)
    return reports.daily_control_totals(staged, bal.daily_balances(staged))


def latest_balance_per_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organization's last fact row."""
    return bal.latest_balance_per_organization(_fact(spark, data_dir))


def balance_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every organization's balance at the end of 2024-06-30."""
    return bal.balance_as_of(_fact(spark, data_dir), "2024-06-30")


def calendar_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense daily balances of every organization up to 2024-12-31."""
    return bal.calendar_daily_balances(_fact(spark, data_dir), "2024-12-31")


def balances_with_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with its organization's country and portfolio bucket."""
    return reports.balances_with_organization(_fact(spark, data_dir), _dim(spark, data_dir)).select(
        "organization_id", "balance_date", "balance_usd", "balance_change_percentage",
        "legal_entity_country_code", "contract_portfolio_size",
    )


def balance_by_portfolio_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net change and invoices per contract portfolio bucket."""
    return reports.balance_by_portfolio_size(_fact(spark, data_dir), _dim(spark, data_dir))


def balance_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balance and monthly net change per legal entity country."""
    return reports.balance_by_country(_fact(spark, data_dir), _dim(spark, data_dir))


def monthly_organization_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD paid, refunded, invoice count and month-end balance per organization and month."""
    staged = _staged(spark, data_dir)
    return reports.monthly_organization_summary(staged, bal.daily_balances(staged))


def currency_exposure_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money received and refunded per day and payment currency."""
    return reports.currency_exposure_daily(_staged(spark, data_dir))


def fx_gain_loss_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """FX gain or loss on paid invoices per organization and month."""
    return reports.fx_gain_loss_by_organization(_staged(spark, data_dir))


def refund_ratio_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunded share of what each organization paid."""
    return reports.refund_ratio_by_organization(_staged(spark, data_dir))


def status_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice rows per day and status, with shares."""
    return reports.status_mix_daily(_staged(spark, data_dir))


def payment_method_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid invoices and USD per month and payment method."""
    return reports.payment_method_mix_monthly(_staged(spark, data_dir))


def negative_balance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive fact rows with a negative balance."""
    return reports.negative_balance_streaks(_fact(spark, data_dir))


def dormant_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations without a payment for more than 90 days (as of 2025-01-01), with latest balance."""
    return reports.dormant_organizations(_dim(spark, data_dir), _fact(spark, data_dir))


def organization_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention matrix of creation-month cohorts by months with paid invoices."""
    return reports.organization_cohort_activity(_staged_orgs(spark, data_dir), _staged(spark, data_dir))


def top_organizations_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten organizations with the largest latest balance."""
    return reports.top_organizations_by_balance(_fact(spark, data_dir), 10)


def rolling_30_day_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net USD change over the trailing 30 days at each fact row."""
    return reports.rolling_30_day_net_flow(_fact(spark, data_dir))


def balance_change_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily changes scored against each organization's previous 30 changes."""
    return reports.balance_change_zscore(_fact(spark, data_dir))


def invoice_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice amounts per currency in power-of-ten buckets."""
    return reports.invoice_amount_histogram(_staged(spark, data_dir))


def daily_fx_rate_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and range of invoice rates per currency and day, with outliers."""
    return reports.daily_fx_rate_reference(_staged(spark, data_dir))


def currency_mismatch_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid or refunded invoices settled in another currency than invoiced."""
    return reports.currency_mismatch_invoices(_staged(spark, data_dir))


def organization_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per organization: attributes, invoice activity, latest balance."""
    staged = _staged(spark, data_dir)
    return reports.organization_activity_summary(_dim(spark, data_dir), staged, bal.daily_balances(staged))


# -- integrity -------------------------------------------------------------------------

def duplicate_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice ids held by more than one row after sign removal."""
    return integrity.duplicate_invoice_report(_invoices(spark, data_dir))


def orphan_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices whose organization is not among the organizations."""
    return integrity.orphan_invoices(_invoices(spark, data_dir), _organizations(spark, data_dir))


def id_sign_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose positive and negative forms both occur."""
    return integrity.id_sign_collisions(_invoices(spark, data_dir), _organizations(spark, data_dir))


def organization_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organization ids on several staged rows and the columns they disagree on."""
    return integrity.organization_conflicts(_staged_orgs(spark, data_dir))


def payment_date_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded payment dates against the days of paid invoices."""
    return integrity.payment_date_reconciliation(_staged_orgs(spark, data_dir), _staged(spark, data_dir))


def landing_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, range and most frequent value of every landing column."""
    names = ("invoices", "organizations", "invoice_updates", "payments")
    return column_profile({name: read_landing(spark, data_dir, name) for name in names})


# -- payments and receivables ------------------------------------------------------------

def payment_dated_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily organization balances by the day on which money moved."""
    return payments.payment_dated_balances(read_landing(spark, data_dir, "payments"), _staged(spark, data_dir))


def invoice_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice with the money that moved for it: matched, short, over or unclear."""
    return payments.invoice_payment_matching(read_landing(spark, data_dir, "payments"), _staged(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid invoices and their value per organization and age on 2025-01-01."""
    return payments.receivables_aging(_staged(spark, data_dir), "2025-01-01")


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open invoices settled, oldest first, with money that their organization paid too much."""
    return settlement.payment_allocation(read_landing(spark, data_dir, "payments"), _staged(spark, data_dir))


def suspected_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments of the same amount by the same organization within a week."""
    return settlement.suspected_double_payments(read_landing(spark, data_dir, "payments"), _staged(spark, data_dir))


# -- snapshots and history -----------------------------------------------------------------

def invoice_current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per invoice id of the landing invoices."""
    return snapshot.invoice_current_snapshot(_staged(spark, data_dir))


def _merged(spark, data_dir, through_batch=None) -> DataFrame:
    base = snapshot.with_load_columns(_staged(spark, data_dir))
    return snapshot.merge_feed(base, _feed_staged(spark, data_dir), through_batch)


def _feed_state(spark, data_dir) -> tuple[str, str]:
    """Names of the snapshot and fact tables that follow the feed of these landing rows."""
    landing = _invoices(spark, data_dir)
    key = input_key(str(data_dir), model_plans.content_key(landing))
    return f"invoice_snapshot_{key}", f"fct__organizations_balance_{key}"


def incremental_invoice_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed batches that are new or changed since they were stored, and return the invoice snapshot."""
    snapshots, _ = _feed_state(spark, data_dir)
    return apply_feed(default_store(spark), snapshots, _staged(spark, data_dir), _feed_staged(spark, data_dir))


def invoice_snapshot_as_of_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice snapshot as it stood after feed batch 45."""
    return _merged(spark, data_dir, through_batch=45)


def incremental_balance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored balance fact brought up to the feed, redone only for organizations whose invoices changed."""
    snapshots, facts = _feed_state(spark, data_dir)
    return apply_feed_to_balances(
        default_store(spark), snapshots, facts, _staged(spark, data_dir), _feed_staged(spark, data_dir)
    )


def balance_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balances reported after feed batch 45 that later batches changed."""
    return restatements_of(_staged(spark, data_dir), _feed_staged(spark, data_dir), reported_batch=45)


def invoice_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status history with validity intervals from landing and feed; published as ``invoice_status_history``."""
    history = snapshot.invoice_status_history(_staged(spark, data_dir), _feed_staged(spark, data_dir))
    return default_store(spark).publish(history, "invoice_status_history")


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How invoices move between statuses."""
    history = snapshot.invoice_status_history(_staged(spark, data_dir), _feed_staged(spark, data_dir))
    return snapshot.status_transition_counts(history)


def time_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from first event to first paid event, for invoices first seen unpaid."""
    history = snapshot.invoice_status_history(_staged(spark, data_dir), _feed_staged(spark, data_dir))
    return snapshot.time_to_payment(history)


def invoice_root_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current invoice's chain of parents resolved to its root, with depth, broken links and cycles."""
    from ledgerlens.operators.chains import invoice_root_chain as resolve_chains

    return resolve_chains(snapshot.invoice_current_snapshot(_staged(spark, data_dir)))


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed batch: how late events arrive."""
    return snapshot.late_update_report(read_landing(spark, data_dir, "invoice_updates"))


# -- streaming over the change feed ---------------------------------------------------------

def _maintain(spark, data_dir, job, with_balances, with_alerts):
    from ledgerlens.sources.landing import landing_path
    from ledgerlens.streaming.feed import maintain_feed

    store = default_store(spark)
    tables = maintain_feed(
        spark, landing_path(data_dir, "invoices"), landing_path(data_dir, "invoice_updates"), store, job,
        with_balances=with_balances, with_alerts=with_alerts,
    )
    return store, tables


def streaming_invoice_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed into the invoice snapshot; returns the snapshot once the feed is processed."""
    from ledgerlens.streaming.feed import current_snapshot

    store, tables = _maintain(spark, data_dir, "invoice_upsert", False, False)
    return current_snapshot(store, tables)


def streaming_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the balance fact current while the change feed streams in; returns the fact."""
    store, tables = _maintain(spark, data_dir, "daily_balances", True, False)
    return store.read(tables.fact)


def streaming_balance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the current balance alerts (rises above 50% after 2024-01-01) as the feed streams in."""
    store, tables = _maintain(spark, data_dir, "balance_alerts", True, True)
    return store.read(tables.alerts)


def streaming_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact repeats and invalid rows per load batch of the streamed change feed."""
    from ledgerlens.sources.landing import landing_path
    from ledgerlens.streaming.feed import count_feed_rows

    return count_feed_rows(spark, landing_path(data_dir, "invoice_updates"), default_store(spark))


def streaming_missing_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices marked paid for which no money came within a week, from streamed invoices and payments."""
    from ledgerlens.sources.landing import landing_path
    from ledgerlens.streaming.missing_payments import maintain_missing_payments, missing_payments

    store = default_store(spark)
    paths = landing_path(data_dir, "invoices"), landing_path(data_dir, "payments")
    return missing_payments(store, maintain_missing_payments(spark, *paths, store))


# -- approximate summaries -------------------------------------------------------------------

def approx_distinct_paying_orgs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying organizations per day."""
    return sketches.approx_distinct_paying_orgs_daily(_staged(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of latest balances at each month end."""
    return sketches.approx_balance_quantiles(_fact(spark, data_dir))


def approx_heavy_hitter_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations holding at least 1% of invoice rows."""
    return sketches.heavy_hitter_organizations(_staged(spark, data_dir), 0.01)


def approx_amount_quantiles_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail quantiles of invoice amounts per currency."""
    return sketches.approx_amount_quantiles_by_currency(_staged(spark, data_dir))


# -- learned summaries ------------------------------------------------------------------------

def organization_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organizations clustered into four segments by balance, payment volume, refunds and contracts."""
    from ledgerlens.operators.learning import organization_features, organization_segments as segment

    staged = _staged(spark, data_dir)
    features = organization_features(staged, bal.daily_balances(staged), _dim(spark, data_dir))
    return segment(features, k=4)


def balance_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each organization's balance forecast for the 30 days after the end of the data."""
    from ledgerlens.operators.learning import balance_trend_forecast

    return balance_trend_forecast(_fact(spark, data_dir), horizon=30)


def learned_balance_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows scored against a robust model of each organization's changes, with a learned threshold."""
    from ledgerlens.operators.learning import learned_balance_anomalies as score

    return score(default_store(spark).publish(_fact(spark, data_dir), f"evaluated_{FCT_BALANCES}"))


# -- publishing ---------------------------------------------------------------------------------

def export_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dimension and the fact rows after 2024-01-01 as CSV folders; returns the exported fact rows."""
    store = default_store(spark)
    fact = store.publish(_fact(spark, data_dir), FCT_BALANCES)
    dim = store.publish(_dim(spark, data_dir), DIM_ORGANIZATIONS)
    recent = fact.where(F.col("balance_date") > F.lit(MONITOR_START).cast("date"))
    folder = store.new_export_dir("models")
    export_csv(dim, f"{folder}/{DIM_ORGANIZATIONS}")
    export_csv(recent, f"{folder}/{FCT_BALANCES}")
    return recent.select(*FACT_COLUMNS)


def partitioned_fact_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact partitioned by month; one row per partition."""
    from ledgerlens.functions import month_start

    store = default_store(spark)
    fact = _fact(spark, data_dir).withColumn("month", month_start("balance_date")).hint("rebalance", "month")
    published = store.publish(fact, "fct__organizations_balance_by_month", partition_by=["month"])
    return published.groupBy(F.col("month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("organization_id").alias("organizations")
    )


def published_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the published fact that differ between the runs of 2025-02-14 and 2025-04-01."""
    store, name, stored = default_store(spark), f"replayed_{FCT_BALANCES}", []
    for day in COMPARED_DAYS:
        known = replay.invoices_known_on(_staged(spark, data_dir), _feed_staged(spark, data_dir), day)
        stored.append(store.new_version())
        store.publish(bal.daily_balances(known), name, version=stored[-1])
    old, new = (store.read_version(name, version) for version in stored)
    return table_difference(old, new, ["organization_id", "balance_date"])


def publish_model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish landing tables, staged views, fact and dimension under lasting names; one row per relation."""
    return publishing.publish_model_catalog(spark, data_dir, default_store(spark), "prod", DIMENSION_AS_OF)


def gated_model_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the models on which no error-severity test fails; one row per model."""
    severities = read_landing(spark, data_dir, "rule_severities").groupBy("rule_id").agg(
        F.bool_and(F.col("severity").eqNullSafe("warn")).alias("mild")
    )
    mild = {r["rule_id"] for r in severities.where("mild").collect()}
    models = _models(spark, data_dir)
    return publishing.publish_tested_models(models, _rules(spark, data_dir), mild, default_store(spark), "tested_models")
