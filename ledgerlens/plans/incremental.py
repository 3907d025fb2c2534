"""Incremental maintenance of the invoice snapshot and the balance fact.

The stored fact carries, besides its published columns, how many signed
amounts each day holds.  That makes every day a set of totals that can be
moved: a changed invoice is taken out of its old organization and day and put
into its new ones.  A refresh therefore

1. looks up the old and the new version of the changed invoices only;
2. adds the difference to the daily totals of the organizations they touch;
3. runs the balance window again over those organizations' days, and keeps
   every other organization's rows as they were.

The invoices themselves are never aggregated again, and the result equals a
full rebuild over the merged snapshot.  Organization keys are compared
null-safely, so invoices without an organization are refreshed like any other.

Beside every version of the snapshot stands a record of the batches in it, with
their row counts and content hashes.  A batch that grew or was corrected after
it was merged no longer matches its record and is merged again.

New batches don't rewrite the snapshot.  A version holds either all invoices or
only the changed ones; readers take the newest row of each invoice from the last
whole version and the changes after it.  Once the changes have grown to a share
of the whole, the next version is a whole one again.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import signed_usd_amount, utc_day
from ledgerlens.operators.balances import balances_from_activity, daily_activity
from ledgerlens.operators.snapshot import SNAPSHOT_COLUMNS, latest_version_per_invoice, newest_first, with_load_columns
from ledgerlens.schemas import FACT_COLUMNS, USD
from ledgerlens.session import dealt_out, ensure_checkpoint_dir
from ledgerlens.sources.store import TableStore

DAY = ("organization_id", "balance_date")
AMOUNTS = "daily_amounts_count"
TOTALS = (
    "daily_balance_change_usd",
    "daily_invoices_count",
    "daily_invoices_paid_count",
    "daily_invoices_refunded_count",
    AMOUNTS,
)
STORED_FACT_COLUMNS = (*FACT_COLUMNS, AMOUNTS)

#: Changes are folded into a whole version when they make up this share of its rows.
FOLD_AT = 0.25

#: Up to this many changed invoices are sent to every task, to find their other versions.
LOOKED_UP = 100_000

#: Row count and content hash of each batch; rows without a batch count as one batch, None.
Batches = dict[int | None, tuple]


def stored_fact(snapshot: DataFrame) -> DataFrame:
    """The balance fact over a snapshot, with the count that later refreshes need."""
    return balances_from_activity(daily_activity(snapshot), AMOUNTS)


def _of(df: DataFrame, orgs: DataFrame, how: str) -> DataFrame:
    keys = orgs.select(F.col("organization_id").alias("touched_org"))
    return df.join(keys, df["organization_id"].eqNullSafe(keys["touched_org"]), how).drop("touched_org")


def _versions(rows: DataFrame, old: bool, new: bool) -> DataFrame:
    """What balances need of invoice versions, and which snapshots hold these."""
    return rows.select(
        "invoice_id", "organization_id", "created_at_utc", "loaded_at", "invoice_status",
        signed_usd_amount().alias("signed_usd"), newest_first(SNAPSHOT_COLUMNS)[-1].alias("version_hash"),
        F.lit(old).alias("old"), F.lit(new).alias("new"),
    )


def daily_moves(
    before: DataFrame | None, after: DataFrame | None, both: DataFrame | None = None, changes: DataFrame | None = None
) -> DataFrame:
    """What a change of invoices adds to each organization's daily totals.

    ``before`` holds rows that only the old snapshot has, ``after`` those that
    only the new one has, and ``both`` those in either.  The newest row of an
    invoice counts in each; where it is the same, the invoice moves nothing.
    ``changes`` mention all invoices that can have changed: a few are looked
    up first, while many are found by the one shuffle and sort that all rows
    go through.  The result is checkpointed, as a refresh reads it twice.
    """
    sides = [(before, True, False), (after, False, True), (both, True, True)]
    rows = reduce(DataFrame.unionByName, [_versions(df, old, new) for df, old, new in sides if df is not None])
    if changes is not None:
        ids = changes.select("invoice_id")
        if ids.limit(LOOKED_UP + 1).count() <= LOOKED_UP:
            rows = rows.join(F.broadcast(ids), "invoice_id", "left_semi")
    latest = [F.col("created_at_utc").desc_nulls_last(), F.col("loaded_at").desc_nulls_last(), "version_hash"]
    upto = Window.partitionBy("invoice_id").orderBy(*latest).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def newest(side: str) -> Column:
        return (F.col(side) & (F.count_if(side).over(upto) == 1)).cast("int")

    moved = dealt_out(rows, "invoice_id").withColumn("sign", newest("new") - newest("old")).where("sign != 0")
    status, signed = F.col("invoice_status"), F.col("signed_usd")
    number = lambda which: F.sum(F.when(which, F.col("sign")).otherwise(0))
    moves = moved.groupBy("organization_id", utc_day("created_at_utc").alias("balance_date")).agg(
        F.sum(F.when(F.col("sign") > 0, signed).otherwise(-signed)).cast(USD).alias(TOTALS[0]),
        F.sum("sign").alias(TOTALS[1]),
        number(status == "paid").alias(TOTALS[2]),
        number(status == "refunded").alias(TOTALS[3]),
        number(signed.isNotNull()).alias(AMOUNTS),
    )
    ensure_checkpoint_dir(rows.sparkSession)
    return moves.checkpoint()


def refresh_fact(fact: DataFrame, moves: DataFrame) -> DataFrame:
    """The stored fact after its daily totals changed by ``moves``.

    A day that lost its last invoice disappears, and a day left without any
    signed amount has a null change again.
    """
    orgs = moves.select("organization_id").distinct()
    totals = (
        dealt_out(_of(fact, orgs, "left_semi").select(*DAY, *TOTALS).unionByName(moves), "organization_id")
        .groupBy(*DAY)
        .agg(*[F.sum(c).alias(c) for c in TOTALS])
        .where(F.col("daily_invoices_count") > 0)
    )
    change = F.when(F.col(AMOUNTS) > 0, F.col("daily_balance_change_usd")).cast(USD)
    redone = balances_from_activity(totals.withColumn("daily_balance_change_usd", change), AMOUNTS, dealt=True)
    return _of(fact.select(*STORED_FACT_COLUMNS), orgs, "left_anti").unionByName(redone)


def versions_of(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """The current version in ``rows`` of each invoice that ``changes`` mention."""
    ids = changes.select("invoice_id").distinct()
    return latest_version_per_invoice(rows.join(ids, "invoice_id", "left_semi")).select(*SNAPSHOT_COLUMNS)


def batch_version(batch_id: int) -> str:
    return f"v{batch_id:012d}"


def _record(table: str) -> str:
    """The table that tells which batches each version of the snapshot ``table`` holds."""
    return f"{table}_batches"


def _changes(table: str) -> str:
    """The table whose versions hold only the invoices that changed since the version before."""
    return f"{table}_changes"


def _recorded_versions(store: TableStore, table: str, snapshots: str) -> list[str]:
    """Versions of ``table`` whose batches are on record, in order; names ascend with each version."""
    return sorted(set(store.versions(table)) & set(store.versions(_record(snapshots))))


def _next_version(store: TableStore, table: str, batch_id: int) -> str:
    """A free name for a version up to ``batch_id``, above those of all versions up to that batch."""
    name = batch_version(batch_id)
    taken = sum(v.startswith(name) for t in (table, _changes(table)) for v in store.versions(t))
    return f"{name}-{taken:06d}" if taken else name


def _snapshot_parts(store: TableStore, table: str, version: str) -> tuple[str, list[str]]:
    """The last whole version up to ``version``, and the versions with changes after it."""
    whole = max(v for v in _recorded_versions(store, table, table) if v <= version)
    return whole, [v for v in _recorded_versions(store, _changes(table), table) if whole < v <= version]


def _stored_in(table: str, parts: tuple[str, list[str]]) -> list[tuple[str, str]]:
    """Table and version of each part of a snapshot."""
    whole, changes = parts
    return [(table, whole), *[(_changes(table), change) for change in changes]]


def _rows_of(store: TableStore, parts: Iterable[tuple[str, str]]) -> DataFrame | None:
    rows = [store.read_version(*part) for part in parts]
    return reduce(DataFrame.unionByName, rows) if rows else None


def read_snapshot(store: TableStore, table: str, version: str) -> DataFrame:
    """The stored snapshot ``table`` as of ``version``, one row for each invoice."""
    parts = _stored_in(table, _snapshot_parts(store, table, version))
    rows = _rows_of(store, parts)
    return latest_version_per_invoice(rows).select(*SNAPSHOT_COLUMNS) if len(parts) > 1 else rows


def latest_snapshot_version(store: TableStore, table: str) -> str | None:
    return max(_recorded_versions(store, table, table) + _recorded_versions(store, _changes(table), table), default=None)


def _batches(feed: DataFrame) -> Batches:
    # The numbers between the columns keep a value apart from the same value in the next column.
    parts = [part for i, c in enumerate(SNAPSHOT_COLUMNS) for part in (F.lit(i), F.col(c))]
    content = F.sum(F.xxhash64(*parts).cast("decimal(20,0)"))
    return {r[0]: (r[1], r[2]) for r in feed.groupBy("batch_id").agg(F.count(F.lit(1)), content).collect()}


def _recorded(store: TableStore, table: str, version: str) -> Batches:
    return {r[0]: (r[1], r[2]) for r in store.read_version(_record(table), version).collect()}


def _store_rows(store: TableStore, table: str, part: str, rows: DataFrame, batches: Batches, version: str) -> None:
    """Store rows of a snapshot, then the record: a version that a stopped run left without one is never built upon."""
    store.publish(rows.select(*SNAPSHOT_COLUMNS), part, version=version)
    record = [(batch, *content) for batch, content in batches.items()]
    schema = "batch_id long, rows long, content decimal(30,0)"
    store.publish(store.spark.createDataFrame(record, schema).coalesce(1), _record(table), version=version)


def _changed(before: Batches, after: Batches) -> set[int | None]:
    return {batch for batch, content in after.items() if before.get(batch) != content}


def _within(batches: set[int | None]) -> Column:
    numbered = F.col("batch_id").isin([b for b in batches if b is not None])
    return F.when(F.col("batch_id").isNull(), F.lit(None in batches)).otherwise(numbered)


def apply_feed(store: TableStore, table: str, landing: DataFrame, feed: DataFrame) -> DataFrame:
    """Bring the stored snapshot ``table`` up to the staged ``feed``, and return it.

    The first call stores the snapshot of the staged ``landing`` rows.  Batches
    that are stored and unchanged are skipped; the newest rows of all others are
    stored as changes in one pass, which gives the same table as one pass for
    each in ``batch_id`` order.  Where the stored row of an invoice came from a
    batch that changed since, that row may be gone, so the invoice is looked up
    again in the landing rows and the whole feed, and a whole version is stored.
    Rows without a batch look like landing rows, so a change in them looks up
    the landing invoices too.

    Batches that ``feed`` no longer holds stay merged.  Each version is named by
    the last batch it holds, and numbered if there are several.
    """
    landing, feed = with_load_columns(landing), with_load_columns(feed)
    version = latest_snapshot_version(store, table)
    if version is None:
        version = batch_version(0)
        _store_rows(store, table, table, latest_version_per_invoice(landing), {}, version)
    before = _recorded(store, table, version)
    after = before | _batches(feed)
    changed = _changed(before, after)
    if not changed:
        return read_snapshot(store, table, version)
    rows, again = feed.where(_within(changed)), changed & set(before)
    following = _next_version(store, table, max((b for b in after if b is not None), default=0))
    whole, stored = _snapshot_parts(store, table, version)
    held = sum(store.read_version(_changes(table), v).count() for v in stored) + rows.select("invoice_id").distinct().count()
    if not again and held < FOLD_AT * store.read_version(table, whole).count():
        _store_rows(store, table, _changes(table), latest_version_per_invoice(rows), after, following)
        return read_snapshot(store, table, following)
    snapshot = read_snapshot(store, table, version)
    if again:
        lost = snapshot.where(_within(again)).select("invoice_id")
        rows = rows.unionByName(landing.unionByName(feed).join(lost, "invoice_id", "left_semi"))
    merged = latest_version_per_invoice(snapshot.where(~_within(again)).unionByName(rows))
    _store_rows(store, table, table, merged, after, following)
    return read_snapshot(store, table, following)


def apply_feed_to_balances(
    store: TableStore, snapshots: str, facts: str, landing: DataFrame, feed: DataFrame
) -> DataFrame:
    """Bring the stored balance fact ``facts`` up to the staged ``feed``.

    The fact follows the snapshot table ``snapshots``: its versions bear the
    same names, so a run that stopped between the two goes on from the fact's
    own version.  An invoice can only have changed if its old or its new row
    belongs to a batch that did.  Only rows of such invoices leave the scan of
    the snapshot.  Readers see the old fact until the new one is complete.
    """
    apply_feed(store, snapshots, landing, feed)
    newest = latest_snapshot_version(store, snapshots)
    applied = max(_recorded_versions(store, facts, snapshots), default=None)
    if applied is None:
        applied = batch_version(0)
        store.publish(stored_fact(read_snapshot(store, snapshots, applied)), facts, version=applied)
    fact = store.read_version(facts, applied)
    if applied != newest:
        changed = _within(_changed(_recorded(store, snapshots, applied), _recorded(store, snapshots, newest)))
        old, new = (_stored_in(snapshots, _snapshot_parts(store, snapshots, v)) for v in (applied, newest))
        ids = _rows_of(store, {*old, *new}).where(changed)
        sides = [p for p in old if p not in new], [p for p in new if p not in old], [p for p in old if p in new]
        moves = daily_moves(*[_rows_of(store, side) for side in sides], changes=ids)
        fact = store.publish(refresh_fact(fact, moves), facts, version=newest)
    return fact.select(*FACT_COLUMNS)
