"""The organization dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import day_gap, portfolio_bucket
from ledgerlens.operators.staging import STAGED_ORGANIZATIONS_SQL
from ledgerlens.schemas import DIMENSION_COLUMNS


def organization_dimension(staged_orgs: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Staged organizations plus payment recency and contract portfolio size.

    One row per staged row, no deduplication.  ``days_since_last_payment``
    counts from the last payment to ``as_of`` (today by default), so it is
    negative for future dates and null for organizations that never paid.
    """
    day = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return staged_orgs.select(
        *DIMENSION_COLUMNS[:6],
        day_gap(day, "last_payment_date").alias("days_since_last_payment"),
        portfolio_bucket("count_total_contracts_active").alias("contract_portfolio_size"),
    )


def one_row_per_organization(dim: DataFrame) -> DataFrame:
    """Reduce the dimension to one row per non-null organization id.

    The row with the greatest ``created_at_utc`` wins, then the greatest
    ``count_total_contracts_active`` (nulls lowest).  This is a partial
    aggregate, so repeated ids are combined before the shuffle.
    """
    rest = [c for c in dim.columns if c != "organization_id"]
    order = F.struct("created_at_utc", "count_total_contracts_active")
    return (
        dim.where(F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(F.max_by(F.struct(*rest), order).alias("r"))
        .select("organization_id", *[F.col(f"r.{c}").alias(c) for c in rest])
    )


def organization_dimension_sql(staged_orgs_sql: str, as_of: str) -> str:
    """The dimension in SQL over a staged-organization query (DuckDB dialect)."""
    return f"""
select organization_id, legal_entity_country_code, count_total_contracts_active, first_payment_date,
       last_payment_date, created_at_utc,
       cast(date '{as_of}' - last_payment_date as bigint) as days_since_last_payment,
       case when count_total_contracts_active = 1 then 'single_contract'
            when count_total_contracts_active <= 5 then 'small_portfolio'
            when count_total_contracts_active <= 20 then 'medium_portfolio'
            else 'large_portfolio' end as contract_portfolio_size
from ({staged_orgs_sql}) s
"""



# The organization dimension as of 2025-01-01, as SQL over a view ``organizations``.
ORGANIZATION_DIMENSION_SQL = organization_dimension_sql(STAGED_ORGANIZATIONS_SQL, "2025-01-01")

# The dimension reduced to one row per organization (latest creation, then most contracts).
ONE_ROW_PER_ORGANIZATION_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by organization_id
            order by created_at_utc desc nulls last, count_total_contracts_active desc nulls last) as rn
  from ({ORGANIZATION_DIMENSION_SQL}) d where organization_id is not null
) where rn = 1
"""
