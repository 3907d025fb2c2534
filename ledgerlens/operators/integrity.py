"""Integrity checks on the landing data: repeated ids, sign collisions, orphans, conflicts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import utc_day
from ledgerlens.operators.staging import STAGED_INVOICES_SQL, STAGED_ORGANIZATIONS_SQL, stage_invoices
from ledgerlens.schemas import STAGED_INVOICE_COLUMNS, STAGED_ORGANIZATION_COLUMNS


def duplicate_invoice_report(invoices: DataFrame) -> DataFrame:
    """Invoice ids held by more than one row after sign removal.

    ``versions`` counts distinct staged rows (all 14 columns, nulls equal) and
    ``signs`` the distinct raw signs.  Ids are counted
    alone first, so only the rows of repeated ids are compared in full.
    """
    key = F.abs("invoice_id")
    repeated = invoices.groupBy(key.alias("repeated_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    invoices = invoices.join(repeated, key == repeated["repeated_id"], "left_semi")
    staged = stage_invoices(invoices, keep=("invoice_id",)).withColumn(
        "_sign", F.signum("landing_invoice_id").cast("int")
    )
    row = F.struct(*STAGED_INVOICE_COLUMNS)
    per_version = staged.where(F.col("invoice_id").isNotNull()).groupBy(
        "invoice_id", row.alias("row"), "_sign"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("invoice_id").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("row").alias("versions"),
        F.count_distinct("_sign").cast("int").alias("signs"),
    )
    return per_id.where(F.col("rows") > 1)


def orphan_invoices(invoices: DataFrame, organizations: DataFrame) -> DataFrame:
    """Invoice rows whose organization, sign removed, matches no organization, sign removed.

    The orphan organization ids are found first between the two distinct id
    sets (one row per organization on each side, however many invoices an
    organization has); the invoices are then semi-joined with that set,
    which adaptive execution broadcasts when it is measured small, so the
    rows of a very large organization never meet in one partition.
    """
    org_ids = organizations.select(F.abs("organization_id").alias("org")).where(F.col("org").isNotNull()).distinct()
    rows = invoices.where(F.col("organization_id").isNotNull()).select(
        F.abs("invoice_id").alias("invoice_id"), F.abs("organization_id").alias("organization_id")
    )
    used = rows.select(F.col("organization_id").alias("org")).distinct()
    orphan_ids = used.join(org_ids, "org", "left_anti")
    return rows.join(orphan_ids, rows["organization_id"] == orphan_ids["org"], "left_semi")


def id_sign_collisions(invoices: DataFrame, organizations: DataFrame) -> DataFrame:
    """Ids whose positive and negative forms both occur in the same column."""
    checked = [
        ("invoices.invoice_id", invoices, "invoice_id"),
        ("invoices.organization_id", invoices, "organization_id"),
        ("organizations.organization_id", organizations, "organization_id"),
    ]
    parts = []
    for source, df, col in checked:
        c = F.col(col)
        counts = (
            df.where(c.isNotNull() & (c != 0))
            .groupBy(F.abs(c).alias("id"))
            .agg(F.count_if(c > 0).alias("positive_rows"), F.count_if(c < 0).alias("negative_rows"))
            .where((F.col("positive_rows") > 0) & (F.col("negative_rows") > 0))
        )
        parts.append(counts.select(F.lit(source).alias("source"), "id", "positive_rows", "negative_rows"))
    return reduce(DataFrame.unionByName, parts)


def organization_conflicts(stg_orgs: DataFrame) -> DataFrame:
    """Organization ids on several staged rows, with the columns on which those rows disagree.

    A column disagrees when its smallest and largest value differ, comparing
    values wrapped in a struct so that null counts as a value.
    """
    others = sorted(c for c in STAGED_ORGANIZATION_COLUMNS if c != "organization_id")
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*STAGED_ORGANIZATION_COLUMNS)).alias("versions"),
    ]
    for c in others:
        aggs.append((F.min(F.struct(c)) != F.max(F.struct(c))).alias(f"_d_{c}"))
    grouped = stg_orgs.groupBy("organization_id").agg(*aggs).where(F.col("rows") > 1)
    names = F.array_compact(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in others]))
    return grouped.select("organization_id", "rows", "versions", names.alias("conflicting_columns"))


def payment_date_reconciliation(stg_orgs: DataFrame, staged: DataFrame) -> DataFrame:
    """Recorded first and last payment dates against the UTC days of paid invoices."""
    nd = F.lit(None).cast("date")
    recorded = stg_orgs.groupBy("organization_id").agg(
        F.min("first_payment_date").alias("recorded_first"), F.max("last_payment_date").alias("recorded_last")
    )
    paid = (
        staged.where((F.col("invoice_status") == "paid") & F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(F.min(utc_day("created_at_utc")).alias("paid_first"), F.max(utc_day("created_at_utc")).alias("paid_last"))
    )
    both = recorded.select("organization_id", "recorded_first", "recorded_last", nd.alias("paid_first"), nd.alias("paid_last")).unionByName(
        paid.select("organization_id", nd.alias("recorded_first"), nd.alias("recorded_last"), "paid_first", "paid_last")
    )
    out = both.where(F.col("organization_id").isNotNull()).groupBy("organization_id").agg(
        *[F.max(c).alias(c) for c in ("recorded_first", "recorded_last", "paid_first", "paid_last")]
    )
    rf, rl, pf, pl = (F.col(c) for c in ("recorded_first", "recorded_last", "paid_first", "paid_last"))
    recorded_none = rf.isNull() & rl.isNull()
    paid_none = pf.isNull() & pl.isNull()
    status = (
        F.when(recorded_none & paid_none, "both_null")
        .when(recorded_none, "no_record")
        .when(paid_none, "no_payments")
        .when((rf == pf) & (rl == pl), "match")
        .otherwise("mismatch")
    )
    return out.select("organization_id", "recorded_first", "recorded_last", "paid_first", "paid_last", status.alias("status"))


# -- reference SQL (DuckDB dialect, over views named after the landing tables) ----------------

# Invoice ids held by more than one row after sign removal.
DUPLICATE_INVOICE_REPORT_SQL = f"""
with r as (
  select abs(invoice_id) as invoice_id, count(*) as rows, cast(count(distinct sign(invoice_id)) as integer) as signs
  from invoices where invoice_id is not null group by 1 having count(*) > 1
),
v as (select invoice_id, count(*) as versions from (select distinct * from ({STAGED_INVOICES_SQL}) s) x group by 1)
select r.invoice_id, r.rows, v.versions, r.signs from r join v on r.invoice_id = v.invoice_id
"""

# Invoices whose organization matches no organization, signs removed.
ORPHAN_INVOICES_SQL = """
select abs(invoice_id) as invoice_id, abs(organization_id) as organization_id
from invoices
where organization_id is not null
  and abs(organization_id) not in (select abs(organization_id) from organizations where organization_id is not null)
"""

# Ids whose positive and negative forms both occur.
ID_SIGN_COLLISIONS_SQL = """
with c as (
  select 'invoices.invoice_id' as source, invoice_id as v from invoices
  union all select 'invoices.organization_id', organization_id from invoices
  union all select 'organizations.organization_id', organization_id from organizations
)
select source, abs(v) as id, count(*) filter (where v > 0) as positive_rows, count(*) filter (where v < 0) as negative_rows
from c where v is not null and v <> 0
group by 1, 2
having count(*) filter (where v > 0) > 0 and count(*) filter (where v < 0) > 0
"""

# Organization ids on several staged rows and the columns on which they disagree.
ORGANIZATION_CONFLICTS_SQL = f"""
with o as (select * from ({STAGED_ORGANIZATIONS_SQL}) x),
nd as (
  select organization_id, count(*) as rows,
         count(distinct count_total_contracts_active) + max(case when count_total_contracts_active is null then 1 else 0 end) as n1,
         count(distinct created_at_utc) + max(case when created_at_utc is null then 1 else 0 end) as n2,
         count(distinct first_payment_date) + max(case when first_payment_date is null then 1 else 0 end) as n3,
         count(distinct last_payment_date) + max(case when last_payment_date is null then 1 else 0 end) as n4,
         count(distinct legal_entity_country_code) + max(case when legal_entity_country_code is null then 1 else 0 end) as n5
  from o group by 1 having count(*) > 1
),
v as (select organization_id, count(*) as versions from (select distinct * from o) y group by 1)
select nd.organization_id, nd.rows, v.versions,
       list_sort(list_filter([
         case when n1 > 1 then 'count_total_contracts_active' end,
         case when n2 > 1 then 'created_at_utc' end,
         case when n3 > 1 then 'first_payment_date' end,
         case when n4 > 1 then 'last_payment_date' end,
         case when n5 > 1 then 'legal_entity_country_code' end], lambda x: x is not null)) as conflicting_columns
from nd join v on nd.organization_id = v.organization_id
"""

# Recorded payment dates against the UTC days of paid invoices.
PAYMENT_DATE_RECONCILIATION_SQL = f"""
with r as (
  select organization_id, min(first_payment_date) as recorded_first, max(last_payment_date) as recorded_last
  from ({STAGED_ORGANIZATIONS_SQL}) o group by 1
),
p as (
  select organization_id, min(cast(created_at_utc as date)) as paid_first, max(cast(created_at_utc as date)) as paid_last
  from ({STAGED_INVOICES_SQL}) s where invoice_status = 'paid' and organization_id is not null group by 1
),
j as (
  select coalesce(r.organization_id, p.organization_id) as organization_id, recorded_first, recorded_last, paid_first, paid_last
  from r full outer join p on r.organization_id = p.organization_id
)
select *,
  case when recorded_first is null and recorded_last is null and paid_first is null and paid_last is null then 'both_null'
       when recorded_first is null and recorded_last is null then 'no_record'
       when paid_first is null and paid_last is null then 'no_payments'
       when recorded_first = paid_first and recorded_last = paid_last then 'match'
       else 'mismatch' end as status
from j where organization_id is not null
"""
