"""Staging: row-for-row cleanup of the landing tables.

Staging never filters or deduplicates: repeated rows stay repeated and ids
that were ``x`` and ``-x`` become the same id, to be caught by data tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import abs_key, lower_label, to_utc_wallclock


def _utc(df: DataFrame, name: str) -> Column:
    """UTC wall-clock of a time column, whatever form it arrives in.

    Instants are converted exactly; zoneless timestamps are taken as UTC
    already; text is parsed as an ISO-8601 instant (with its offset) first.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.StringType):
        c = F.to_timestamp(c)
    return to_utc_wallclock(c)


def stage_invoices(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean landing invoices into the 14 staged invoice columns.

    Ids lose their sign, status/currencies/method are lower-cased (not
    trimmed), columns are renamed and ``created_at`` becomes a zoneless UTC
    wall-clock time.  Extra landing columns (``batch_id``, ``loaded_at`` of
    the change feed) are carried after the staged ones, as are the landing
    columns named in ``keep``.
    """
    staged = [
        abs_key("invoice_id").alias("invoice_id"),
        abs_key("parent_invoice_id").alias("parent_invoice_id"),
        abs_key("transaction_id").alias("transaction_id"),
        abs_key("organization_id").alias("organization_id"),
        F.col("type").alias("invoice_type"),
        lower_label("status").alias("invoice_status"),
        lower_label("currency").alias("invoice_currency"),
        lower_label("payment_currency").alias("payment_currency"),
        lower_label("payment_method").alias("payment_method"),
        F.col("amount").alias("invoice_amount"),
        F.col("payment_amount"),
        F.col("fx_rate").alias("invoice_fx_rate"),
        F.col("fx_rate_payment").alias("payment_fx_rate"),
        _utc(landing, "created_at").alias("created_at_utc"),
    ]
    extra = [F.col(c) for c in ("loaded_at", "batch_id") if c in landing.columns]
    extra += [F.col(c).alias(f"landing_{c}") for c in keep]
    return landing.select(*staged, *extra)


def stage_organizations(landing: DataFrame) -> DataFrame:
    """Clean landing organizations into the six staged organization columns."""
    return landing.select(
        abs_key("organization_id").alias("organization_id"),
        F.col("first_payment_date"),
        F.col("last_payment_date"),
        abs_key("legal_entity_country_code").alias("legal_entity_country_code"),
        F.col("count_total_contracts_active"),
        _utc(landing, "created_date").alias("created_at_utc"),
    )


# The staged invoices in SQL over a view ``invoices`` (DuckDB dialect).
STAGED_INVOICES_SQL = """
select abs(invoice_id) as invoice_id, abs(parent_invoice_id) as parent_invoice_id,
       abs(transaction_id) as transaction_id, abs(organization_id) as organization_id,
       type as invoice_type, lower(status) as invoice_status, lower(currency) as invoice_currency,
       lower(payment_currency) as payment_currency, lower(payment_method) as payment_method,
       amount as invoice_amount, payment_amount, fx_rate as invoice_fx_rate,
       fx_rate_payment as payment_fx_rate, timezone('UTC', created_at) as created_at_utc
from invoices
"""

# The staged organizations in SQL over a view ``organizations`` (DuckDB dialect).
STAGED_ORGANIZATIONS_SQL = """
select abs(organization_id) as organization_id, first_payment_date, last_payment_date,
       abs(legal_entity_country_code) as legal_entity_country_code,
       count_total_contracts_active, timezone('UTC', created_date) as created_at_utc
from organizations
"""
