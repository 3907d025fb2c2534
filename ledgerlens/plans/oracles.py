"""Reference SQL (DuckDB dialect) stating what the jobs of :mod:`ledgerlens.plans.jobs` return.

Each entry is a query over views named after the landing tables
(``invoices``, ``organizations``, ``invoice_updates``); the tests run it in
DuckDB over the same Parquet files and compare it with the job's rows.  Jobs
whose result is approximate, or leaves a choice open (which of two versions
with the same time wins), have no entry and are tested by their laws.
"""

from __future__ import annotations

from ledgerlens.operators import balances, dimensions, integrity, payments, quality, reports, restatements, settlement, snapshot, staging

# Invoice rows per lower-cased status, the example caller query.
QUERY_READ_SQL = "select lower(status) as status, count(*) as n from invoices group by 1"

# Rows and organizations per month partition of the published fact.
PARTITIONED_FACT_PUBLISH_SQL = f"""
select cast(date_trunc('month', balance_date) as date) as month, count(*) as rows, count(distinct organization_id) as organizations
from ({balances.DAILY_BALANCES_SQL}) f group by 1
"""

# The fact rows after 2024-01-01, as exported.
EXPORTED_FACT_SQL = f"select * from ({balances.DAILY_BALANCES_SQL}) f where balance_date > date '2024-01-01'"

# Organizations holding at least 1% of the staged invoice rows, with exact counts.
HEAVY_HITTER_ORGANIZATIONS_SQL = f"""
with s as (select organization_id from ({staging.STAGED_INVOICES_SQL}) x where organization_id is not null),
n as (select count(*) as n from s)
select organization_id, count(*) as approx_rows, count(*) / any_value(n.n) as share
from s, n group by organization_id having count(*) >= 0.01 * any_value(n.n)
"""


def _model_counts_sql() -> str:
    parts = [
        f"select '{name}' as relation, count(*) as row_count from ({sql}) m"
        for name, sql in (
            ("stg__invoices", staging.STAGED_INVOICES_SQL),
            ("stg__organizations", staging.STAGED_ORGANIZATIONS_SQL),
            ("dim__organizations", dimensions.ORGANIZATION_DIMENSION_SQL),
            ("fct__organizations_balance", balances.DAILY_BALANCES_SQL),
        )
    ]
    return "\nunion all\n".join(parts)


# Rows per built relation and the data tests failing on it.
REFRESH_MODELS_SQL = f"""
with c as ({_model_counts_sql()}),
q as ({quality.QUALITY_REPORT_SQL})
select c.relation, c.row_count, coalesce(f.failed_rules, 0) as failed_rules
from c left join (select model_name, count(*) filter (where not passed) as failed_rules from q group by 1) f
  on c.relation = f.model_name
"""

# Rows written by each step of the daily run: models, report, digests, alerts.
DAILY_SCHEDULED_RUN_SQL = f"""
select 'refresh' as step, cast(sum(row_count) as bigint) as rows from ({_model_counts_sql()}) c
union all select 'quality', (select count(*) from quality_rules)
union all select 'monitors', (select count(*) from monitors)
union all select 'alerts', (select count(*) from monitors)
"""

# Distinct paying organizations per day; exact while a day has few organizations.
DISTINCT_PAYING_ORGS_DAILY_SQL = f"""
select cast(created_at_utc as date) as day, count(distinct organization_id) as approx_organizations, count(*) as paid_rows
from ({staging.STAGED_INVOICES_SQL}) s
where invoice_status = 'paid' and organization_id is not null
group by 1
"""


def oracle_sql() -> dict[str, str]:
    from ledgerlens.plans.operator_jobs import OPERATOR_SQL
    from ledgerlens.streaming.feed import FEED_QUALITY_SQL
    from ledgerlens.streaming.missing_payments import MISSING_PAYMENTS_SQL

    return {
        **OPERATOR_SQL,
        "seed_load": "select * from invoices",
        "streaming_feed_quality": FEED_QUALITY_SQL,
        "streaming_missing_payments": MISSING_PAYMENTS_SQL,
        "stage_invoices": staging.STAGED_INVOICES_SQL,
        "stage_organizations": staging.STAGED_ORGANIZATIONS_SQL,
        "daily_balances": balances.DAILY_BALANCES_SQL,
        "organization_dimension": dimensions.ORGANIZATION_DIMENSION_SQL,
        "quality_report": quality.QUALITY_REPORT_SQL,
        "data_test_violations": quality.DATA_TEST_VIOLATIONS_SQL,
        "quarantine_invalid_invoices": quality.QUARANTINE_INVALID_INVOICES_SQL,
        "calendar_day_alerts": reports.CALENDAR_DAY_ALERTS_SQL,
        "balance_threshold_test": reports.BALANCE_THRESHOLD_TEST_SQL,
        "monitor_threshold_sweep": reports.MONITOR_THRESHOLD_SWEEP_SQL,
        "top_breaches_per_day": reports.TOP_BREACHES_PER_DAY_SQL,
        "query_read": QUERY_READ_SQL,
        "invoice_ledger_usd": balances.INVOICE_LEDGER_USD_SQL,
        "balance_reconciliation": reports.BALANCE_RECONCILIATION_SQL,
        "daily_control_totals": reports.DAILY_CONTROL_TOTALS_SQL,
        "latest_balance_per_organization": balances.LATEST_BALANCE_SQL,
        "balance_as_of": balances.BALANCE_AS_OF_SQL,
        "calendar_daily_balances": balances.CALENDAR_DAILY_BALANCES_SQL,
        "balances_with_organization": reports.BALANCES_WITH_ORGANIZATION_SQL,
        "balance_by_portfolio_size": reports.BALANCE_BY_PORTFOLIO_SIZE_SQL,
        "balance_by_country": reports.BALANCE_BY_COUNTRY_SQL,
        "monthly_organization_summary": reports.MONTHLY_ORGANIZATION_SUMMARY_SQL,
        "currency_exposure_daily": reports.CURRENCY_EXPOSURE_DAILY_SQL,
        "fx_gain_loss_by_organization": reports.FX_GAIN_LOSS_BY_ORGANIZATION_SQL,
        "refund_ratio_by_organization": reports.REFUND_RATIO_BY_ORGANIZATION_SQL,
        "status_mix_daily": reports.STATUS_MIX_DAILY_SQL,
        "payment_method_mix_monthly": reports.PAYMENT_METHOD_MIX_MONTHLY_SQL,
        "negative_balance_streaks": reports.NEGATIVE_BALANCE_STREAKS_SQL,
        "dormant_organizations": reports.DORMANT_ORGANIZATIONS_SQL,
        "organization_cohort_activity": reports.ORGANIZATION_COHORT_ACTIVITY_SQL,
        "top_organizations_by_balance": reports.TOP_ORGANIZATIONS_BY_BALANCE_SQL,
        "rolling_30_day_net_flow": reports.ROLLING_30_DAY_NET_FLOW_SQL,
        "balance_change_zscore": reports.BALANCE_CHANGE_ZSCORE_SQL,
        "invoice_amount_histogram": reports.INVOICE_AMOUNT_HISTOGRAM_SQL,
        "daily_fx_rate_reference": reports.DAILY_FX_RATE_REFERENCE_SQL,
        "currency_mismatch_invoices": reports.CURRENCY_MISMATCH_INVOICES_SQL,
        "organization_activity_summary": reports.ORGANIZATION_ACTIVITY_SUMMARY_SQL,
        "duplicate_invoice_report": integrity.DUPLICATE_INVOICE_REPORT_SQL,
        "orphan_invoices": integrity.ORPHAN_INVOICES_SQL,
        "id_sign_collisions": integrity.ID_SIGN_COLLISIONS_SQL,
        "organization_conflicts": integrity.ORGANIZATION_CONFLICTS_SQL,
        "payment_date_reconciliation": integrity.PAYMENT_DATE_RECONCILIATION_SQL,
        "payment_dated_balances": payments.PAYMENT_DATED_BALANCES_SQL,
        "invoice_payment_matching": payments.INVOICE_PAYMENT_MATCHING_SQL,
        "payment_allocation": settlement.PAYMENT_ALLOCATION_SQL,
        "suspected_double_payments": settlement.SUSPECTED_DOUBLE_PAYMENTS_SQL,
        "receivables_aging": payments.RECEIVABLES_AGING_SQL,
        "balance_restatements": restatements.BALANCE_RESTATEMENTS_SQL,
        "invoice_status_history": snapshot.INVOICE_STATUS_HISTORY_SQL,
        "status_transition_counts": snapshot.STATUS_TRANSITION_COUNTS_SQL,
        "time_to_payment": snapshot.TIME_TO_PAYMENT_SQL,
        "late_update_report": snapshot.LATE_UPDATE_REPORT_SQL,
        "approx_heavy_hitter_organizations": HEAVY_HITTER_ORGANIZATIONS_SQL,
        "partitioned_fact_publish": PARTITIONED_FACT_PUBLISH_SQL,
        "export_model_files": EXPORTED_FACT_SQL,
        "refresh_models": REFRESH_MODELS_SQL,
        "daily_scheduled_run": DAILY_SCHEDULED_RUN_SQL,
        "approx_distinct_paying_orgs_daily": DISTINCT_PAYING_ORGS_DAILY_SQL,
    }
