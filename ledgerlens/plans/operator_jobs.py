"""One job per building block, each over the landing tables.

These expose the single operators the model jobs are made of (a scan, a
projection, one aggregate column, one window column, one data-test type),
so each can be run and inspected on real data on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import (
    abs_key,
    day_gap,
    lower_label,
    percent_change,
    portfolio_bucket,
    signed_usd_amount,
    to_utc_wallclock,
)
from ledgerlens.operators import balances as bal
from ledgerlens.operators.quality import (
    ACCEPTED_VALUES,
    EXPRESSION_IS_TRUE,
    NOT_NULL,
    UNIQUE,
    UNIQUE_COMBINATION,
    default_rules,
    model_sql,
    violations,
    violations_sql,
)
from ledgerlens.operators.staging import STAGED_INVOICES_SQL
from ledgerlens.plans import jobs
from ledgerlens.sources import read_landing, read_query
from ledgerlens.sources.query import lower_case_columns



def _start():
    return F.lit(jobs.MONITOR_START).cast("date")


def _pct():
    return F.col("balance_change_percentage")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the landing invoices through the catalog by name."""
    read_landing(spark, data_dir, "invoices").createOrReplaceTempView("invoices")
    return spark.table("invoices")


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staged invoices as the view ``stg__invoices`` and read it back by name."""
    jobs.stage_invoices(spark, data_dir)
    return spark.table("stg__invoices")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact as a published table and read it back."""
    return jobs.daily_balances(spark, data_dir)


def alert_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the configured monitors' digests to the alerts table."""
    return jobs.publish_alerts(spark, data_dir)


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice keys without their sign."""
    inv = read_landing(spark, data_dir, "invoices")
    return inv.select(*[abs_key(c).alias(c) for c in ("invoice_id", "parent_invoice_id", "transaction_id", "organization_id")])


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice labels lower-cased, not trimmed."""
    inv = read_landing(spark, data_dir, "invoices")
    return inv.select(
        "invoice_id",
        lower_label("status").alias("invoice_status"),
        lower_label("currency").alias("invoice_currency"),
        lower_label("payment_currency").alias("payment_currency"),
        lower_label("payment_method").alias("payment_method"),
    )


def to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice creation instants as UTC wall-clock times."""
    inv = read_landing(spark, data_dir, "invoices")
    return inv.select("invoice_id", "created_at", to_utc_wallclock("created_at").alias("created_at_utc"))


def utc_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice balance days (UTC)."""
    inv = read_landing(spark, data_dir, "invoices")
    return inv.select("invoice_id", F.to_date(to_utc_wallclock("created_at")).alias("balance_date"))


def signed_usd_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed USD effect of each staged invoice."""
    staged = jobs._staged(spark, data_dir)
    return staged.select("invoice_id", "invoice_status", signed_usd_amount().alias("signed_usd"))


def portfolio_bucket_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract portfolio bucket of each organization row."""
    orgs = read_landing(spark, data_dir, "organizations")
    return orgs.select(
        abs_key("organization_id").alias("organization_id"),
        "count_total_contracts_active",
        portfolio_bucket().alias("contract_portfolio_size"),
    )


def days_since_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each organization's last payment to 2025-01-01."""
    orgs = jobs._staged_orgs(spark, data_dir)
    as_of = F.lit(jobs.DIMENSION_AS_OF).cast("date")
    return orgs.select("organization_id", "last_payment_date", day_gap(as_of, "last_payment_date").alias("days_since_last_payment"))


def _fact(spark, data_dir):
    return jobs._fact(spark, data_dir)


def daily_net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net USD change per organization and UTC day."""
    return bal.daily_activity(jobs._staged(spark, data_dir)).select("organization_id", "balance_date", "daily_balance_change_usd")


def daily_invoice_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices (non-null ids) per organization and UTC day."""
    return bal.daily_activity(jobs._staged(spark, data_dir)).select("organization_id", "balance_date", "daily_invoices_count")


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid and refunded invoices per organization and UTC day."""
    return bal.daily_activity(jobs._staged(spark, data_dir)).select(
        "organization_id", "balance_date", "daily_invoices_paid_count", "daily_invoices_refunded_count"
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running balance per organization and day."""
    return _fact(spark, data_dir).select("organization_id", "balance_date", "balance_usd")


def previous_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance on each organization's preceding fact row."""
    return _fact(spark, data_dir).select("organization_id", "balance_date", "previous_balance_usd")


def previous_balance_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date of each organization's preceding fact row."""
    return _fact(spark, data_dir).select("organization_id", "balance_date", "previous_balance_date")


def days_between_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between each fact row and the organization's preceding row."""
    return _fact(spark, data_dir).select("organization_id", "balance_date", "days_since_last_balance_change")


def percent_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance change over the absolute previous balance, in percent."""
    fact = _fact(spark, data_dir)
    return fact.select("organization_id", "balance_date", percent_change("balance_usd", "previous_balance_usd").alias("balance_change_percentage"))


def threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose balance rose strictly more than 50%."""
    return _fact(spark, data_dir).where(_pct() > F.lit(jobs.MONITOR_THRESHOLD))


def since_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows strictly after 2024-01-01."""
    return _fact(spark, data_dir).where(F.col("balance_date") > _start())


def excess_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row as (id, value, difference) against the 50% threshold."""
    return _fact(spark, data_dir).select(
        F.col("organization_id").alias("id"), _pct().alias("value"), (_pct() - F.lit(jobs.MONITOR_THRESHOLD)).alias("difference")
    )


def sort_by_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance breaches, largest excess first."""
    return jobs.balance_alerts(spark, data_dir)


def breach_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of balance breach rows (repeated organizations counted each time)."""
    return jobs.balance_alert_digest(spark, data_dir).select("breach_count")


def top_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest balance breaches, numbered from 1."""
    return jobs.balance_alert_digest(spark, data_dir).select(F.inline("top"))


def lowercase_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result columns of caller SQL in lower case."""
    read_landing(spark, data_dir, "invoices").createOrReplaceTempView("invoices")
    return lower_case_columns(read_query(spark, "SELECT INVOICE_ID, STATUS AS Status FROM invoices"))


def _violations_of(spark, data_dir, check: str) -> DataFrame:
    rules = [r for r in jobs._rules(spark, data_dir) if r.check_name == check]
    return violations(jobs._models(spark, data_dir), rules)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every not-null test."""
    return _violations_of(spark, data_dir, NOT_NULL)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every uniqueness test."""
    return _violations_of(spark, data_dir, UNIQUE)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every accepted-values test."""
    return _violations_of(spark, data_dir, ACCEPTED_VALUES)


def check_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every expression test."""
    return _violations_of(spark, data_dir, EXPRESSION_IS_TRUE)


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every unique-combination test."""
    return _violations_of(spark, data_dir, UNIQUE_COMBINATION)


# -- reference SQL (DuckDB dialect, over views named after the landing tables) ----------------

_FACT_SQL = bal.DAILY_BALANCES_SQL


def _fact_cols(*cols: str) -> str:
    return f"select organization_id, balance_date, {', '.join(cols)} from ({_FACT_SQL}) f"


def _violations_sql(check: str) -> str:
    rules = [r for r in default_rules() if r.check_name == check]
    return violations_sql(rules, model_sql())


# Operator-level results, each derived from the model SQL.
OPERATOR_SQL = {
    "table_scan": "select * from invoices",
    "materialize_view": STAGED_INVOICES_SQL,
    "materialize_table": _FACT_SQL,
    "normalize_keys": "select abs(invoice_id) as invoice_id, abs(parent_invoice_id) as parent_invoice_id, "
    "abs(transaction_id) as transaction_id, abs(organization_id) as organization_id from invoices",
    "normalize_labels": "select invoice_id, lower(status) as invoice_status, lower(currency) as invoice_currency, "
    "lower(payment_currency) as payment_currency, lower(payment_method) as payment_method from invoices",
    "to_utc": "select invoice_id, created_at, timezone('UTC', created_at) as created_at_utc from invoices",
    "utc_day": "select invoice_id, cast(timezone('UTC', created_at) as date) as balance_date from invoices",
    "signed_usd_amount": f"select invoice_id, invoice_status, {bal.SIGNED_USD_SQL} as signed_usd from ({STAGED_INVOICES_SQL}) s",
    "portfolio_bucket": "select abs(organization_id) as organization_id, count_total_contracts_active, "
    "case when count_total_contracts_active = 1 then 'single_contract' when count_total_contracts_active <= 5 "
    "then 'small_portfolio' when count_total_contracts_active <= 20 then 'medium_portfolio' else 'large_portfolio' end "
    "as contract_portfolio_size from organizations",
    "days_since_payment": "select abs(organization_id) as organization_id, last_payment_date, "
    "cast(date '2025-01-01' - last_payment_date as bigint) as days_since_last_payment from organizations",
    "daily_net_change": _fact_cols("daily_balance_change_usd"),
    "daily_invoice_count": _fact_cols("daily_invoices_count"),
    "daily_status_counts": _fact_cols("daily_invoices_paid_count", "daily_invoices_refunded_count"),
    "running_balance": _fact_cols("balance_usd"),
    "previous_balance": _fact_cols("previous_balance_usd"),
    "previous_balance_date": _fact_cols("previous_balance_date"),
    "days_between_rows": _fact_cols("days_since_last_balance_change"),
    "percent_change": _fact_cols("balance_change_percentage"),
    "threshold_filter": f"select * from ({_FACT_SQL}) f where balance_change_percentage > 50",
    "since_filter": f"select * from ({_FACT_SQL}) f where balance_date > date '2024-01-01'",
    "excess_projection": f"select organization_id as id, balance_change_percentage as value, "
    f"balance_change_percentage - 50 as difference from ({_FACT_SQL}) f",
    "breach_count": f"select count(*) as breach_count from ({_FACT_SQL}) f "
    "where balance_date > date '2024-01-01' and balance_change_percentage > 50",
    "top_breaches": f"select cast(row_number() over (order by balance_change_percentage desc, organization_id) as integer) as position, "
    f"organization_id as id, balance_change_percentage as value, balance_change_percentage - 50 as difference "
    f"from ({_FACT_SQL}) f where balance_date > date '2024-01-01' and balance_change_percentage > 50 "
    "order by balance_change_percentage desc, organization_id limit 5",
    "lowercase_columns": "select invoice_id, status from invoices",
    "check_not_null": _violations_sql(NOT_NULL),
    "check_unique": _violations_sql(UNIQUE),
    "check_accepted_values": _violations_sql(ACCEPTED_VALUES),
    "check_expression": _violations_sql(EXPRESSION_IS_TRUE),
    "check_unique_combination": _violations_sql(UNIQUE_COMBINATION),
}
