"""Landing schemas, model names and the fixed value lists of the data model."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
RATE = T.DecimalType(18, 10)
USD = T.DecimalType(36, 14)
WIDE_USD = T.DecimalType(38, 14)

# Model names, as the monitors and data-test configuration refer to them.
STG_INVOICES = "stg__invoices"
STG_ORGANIZATIONS = "stg__organizations"
DIM_ORGANIZATIONS = "dim__organizations"
FCT_BALANCES = "fct__organizations_balance"
MODEL_NAMES = (STG_INVOICES, STG_ORGANIZATIONS, DIM_ORGANIZATIONS, FCT_BALANCES)

# The eleven invoice statuses the staged invoices accept, lower case.
ACCEPTED_STATUSES = (
    "awaiting_payment",
    "cancelled",
    "credited",
    "failed",
    "open",
    "paid",
    "pending",
    "processing",
    "refunded",
    "skipped",
    "unpayable",
)

# Contract portfolio buckets of the organization dimension, smallest first.
PORTFOLIO_SIZES = ("single_contract", "small_portfolio", "medium_portfolio", "large_portfolio")

INVOICES_LANDING = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("parent_invoice_id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("organization_id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("payment_currency", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("payment_amount", MONEY),
        T.StructField("fx_rate", RATE),
        T.StructField("fx_rate_payment", RATE),
        T.StructField("created_at", T.TimestampType()),
    ]
)

INVOICE_UPDATES_LANDING = T.StructType(
    INVOICES_LANDING.fields
    + [
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

ORGANIZATIONS_LANDING = T.StructType(
    [
        T.StructField("organization_id", T.LongType()),
        T.StructField("first_payment_date", T.DateType()),
        T.StructField("last_payment_date", T.DateType()),
        T.StructField("legal_entity_country_code", T.LongType()),
        T.StructField("count_total_contracts_active", T.LongType()),
        T.StructField("created_date", T.TimestampType()),
    ]
)

PAYMENTS_LANDING = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("currency", T.StringType()),
        T.StructField("fx_rate", RATE),
        T.StructField("moved_at", T.TimestampType()),
    ]
)

MONITORS = T.StructType(
    [
        T.StructField("monitor_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("target_column", T.StringType()),
        T.StructField("id_column", T.StringType()),
        T.StructField("date_column", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

QUALITY_RULES = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("column_names", T.ArrayType(T.StringType())),
        T.StructField("accepted_values", T.ArrayType(T.StringType())),
        T.StructField("expression", T.StringType()),
    ]
)

LANDING_SCHEMAS = {
    "invoices": INVOICES_LANDING,
    "invoice_updates": INVOICE_UPDATES_LANDING,
    "organizations": ORGANIZATIONS_LANDING,
    "payments": PAYMENTS_LANDING,
    "monitors": MONITORS,
    "quality_rules": QUALITY_RULES,
}

STAGED_INVOICE_COLUMNS = (
    "invoice_id",
    "parent_invoice_id",
    "transaction_id",
    "organization_id",
    "invoice_type",
    "invoice_status",
    "invoice_currency",
    "payment_currency",
    "payment_method",
    "invoice_amount",
    "payment_amount",
    "invoice_fx_rate",
    "payment_fx_rate",
    "created_at_utc",
)

STAGED_ORGANIZATION_COLUMNS = (
    "organization_id",
    "first_payment_date",
    "last_payment_date",
    "legal_entity_country_code",
    "count_total_contracts_active",
    "created_at_utc",
)

DIMENSION_COLUMNS = (
    "organization_id",
    "legal_entity_country_code",
    "count_total_contracts_active",
    "first_payment_date",
    "last_payment_date",
    "created_at_utc",
    "days_since_last_payment",
    "contract_portfolio_size",
)

FACT_COLUMNS = (
    "organization_id",
    "balance_date",
    "daily_balance_change_usd",
    "daily_invoices_count",
    "daily_invoices_paid_count",
    "daily_invoices_refunded_count",
    "balance_usd",
    "previous_balance_usd",
    "previous_balance_date",
    "days_since_last_balance_change",
    "balance_change_percentage",
)
