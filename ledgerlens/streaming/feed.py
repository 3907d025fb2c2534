"""Streaming jobs over the invoice change feed.

The feed (landing rows plus ``batch_id`` and ``loaded_at``) is read as a file
stream.  Each micro-batch is handled by ``foreachBatch``, which writes the
new state of every maintained table as a version numbered by the epoch:

* the stream's checkpoint (in the shared checkpoint folder) records which
  files each epoch read, so after a stop the stream resumes where it left
  off and replays an unfinished epoch with the same files;
* a replayed epoch whose versions are already committed is skipped, and an
  epoch's work always starts from the versions of the previous epoch, so a
  replay produces exactly what the first attempt would have.

The invoice snapshot is kept merge-on-read: each epoch publishes only its
own changes (reduced to one row per invoice) as a delta version, the current
snapshot is the newest base plus the later deltas reduced per invoice, and
every ``compact_every`` epochs a new base is written.  An epoch therefore
writes in proportion to its batch (plus the balance fact, which is far
smaller than the invoices), not to the whole snapshot.  The fact is refreshed
from its own daily totals and the old and new versions of the changed invoices.

Late events are simply merged: the snapshot keeps the newest event per
invoice, and every organization touched by an epoch gets all its balances
anew, so no day is ever final.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.operators.quality import invoice_row_problems
from ledgerlens.operators.snapshot import SNAPSHOT_COLUMNS, latest_version_per_invoice, with_load_columns
from ledgerlens.operators.staging import stage_invoices
from ledgerlens.plans.incremental import daily_moves, refresh_fact, stored_fact
from ledgerlens.operators.staging import STAGED_INVOICES_SQL
from ledgerlens.schemas import ACCEPTED_STATUSES, INVOICE_UPDATES_LANDING, INVOICES_LANDING
from ledgerlens.session import checkpoint_root, ensure_checkpoint_dir, input_key
from ledgerlens.sources.store import TableStore

INITIAL = 0


def version_name(number: int) -> str:
    return f"v{number:012d}"


def version_number(name: str) -> int:
    return int(name[1:13])


def _source_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A streamable folder for ``path``, and a file-name filter when ``path`` is one file."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return p.getParent().toString(), p.getName()
    return path, None


def read_file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing files as a stream, taken in order of arrival; ``path`` is a folder that receives them, or a single file."""
    folder, single = _source_location(spark, path)
    reader = spark.readStream.schema(schema)
    if single:
        reader = reader.option("pathGlobFilter", single)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed as a stream of landing rows."""
    return read_file_stream(spark, feed_path, INVOICE_UPDATES_LANDING, max_files_per_trigger)


@dataclass
class FeedTables:
    """Names of the tables one feed job maintains, scoped by its inputs."""

    key: str

    @property
    def snapshot(self) -> str:
        return f"stream_{self.key}_invoice_snapshot"

    @property
    def deltas(self) -> str:
        return f"stream_{self.key}_invoice_changes"

    @property
    def fact(self) -> str:
        return f"stream_{self.key}_balances"

    @property
    def alerts(self) -> str:
        return f"stream_{self.key}_balance_alerts"

    @property
    def feed_rows(self) -> str:
        return f"stream_{self.key}_feed_rows"

    @property
    def quality(self) -> str:
        return f"stream_{self.key}_feed_quality"


class _EpochWriter:
    """Shared epoch bookkeeping for ``foreachBatch`` handlers."""

    def __init__(self, store: TableStore):
        self.store = store

    def committed(self, table: str, number: int) -> bool:
        return version_name(number) in self.store.versions(table)

    def previous(self, table: str, number: int) -> DataFrame:
        """The table as of the latest committed version before ``number``."""
        older = [v for v in self.store.versions(table) if version_number(v) < number]
        return self.store.read_version(table, max(older, key=version_number))


def alert_rows(fact: DataFrame, start_date: str = "2024-01-01", threshold: float = 50.0) -> DataFrame:
    """Current balance alerts of a fact: rises above ``threshold`` percent after ``start_date``, date kept."""
    pct = F.col("balance_change_percentage")
    return fact.where((F.col("balance_date") > F.lit(start_date).cast("date")) & (pct > F.lit(threshold))).select(
        F.col("organization_id").alias("id"),
        "balance_date",
        pct.alias("value"),
        (pct - F.lit(threshold)).alias("difference"),
    )


class FeedMaintainer(_EpochWriter):
    """Keeps the invoice snapshot, the balance fact and the current alerts up to date.

    ``with_balances`` and ``with_alerts`` choose which tables are maintained
    besides the snapshot; ``compact_every`` sets how many epochs of changes
    accumulate before a new snapshot base is written.
    """

    def __init__(
        self,
        store: TableStore,
        tables: FeedTables,
        with_balances: bool = True,
        with_alerts: bool = True,
        compact_every: int = 16,
    ):
        super().__init__(store)
        self.tables = tables
        self.with_balances = with_balances or with_alerts
        self.with_alerts = with_alerts
        self.compact_every = compact_every

    def initialize(self, landing_invoices: DataFrame) -> None:
        """Publish the state before any feed row: the landing snapshot and its fact."""
        t, v = self.tables, version_name(INITIAL)
        snap = latest_version_per_invoice(with_load_columns(stage_invoices(landing_invoices))).select(*SNAPSHOT_COLUMNS)
        snap = self.store.publish(snap, t.snapshot, version=v)
        if self.with_balances:
            fact = self.store.publish(stored_fact(snap), t.fact, version=v)
            if self.with_alerts:
                self.store.publish(alert_rows(fact), t.alerts, version=v)

    def snapshot(self, upto: int) -> DataFrame:
        """The snapshot after epoch number ``upto``: newest base plus later deltas, reduced."""
        return current_snapshot(self.store, self.tables, upto)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        t = self.tables
        number = epoch_id + 1
        ensure_checkpoint_dir(batch.sparkSession)
        last = t.alerts if self.with_alerts else (t.fact if self.with_balances else t.deltas)
        if self.committed(last, number):
            return
        changes = latest_version_per_invoice(with_load_columns(stage_invoices(batch))).select(*SNAPSHOT_COLUMNS)
        changes = self.store.publish(changes, t.deltas, version=version_name(number))
        if self.with_balances:
            moves = daily_moves(None, changes, snapshot_rows(self.store, t, number - 1), changes)
            fact = refresh_fact(self.previous(t.fact, number), moves)
            fact = self.store.publish(fact, t.fact, version=version_name(number))
            if self.with_alerts:
                keys = moves.select(F.col("organization_id").alias("_org")).distinct()
                alerts = self.previous(t.alerts, number)
                kept = alerts.join(keys, alerts["id"].eqNullSafe(keys["_org"]), "left_anti")
                touched = fact.join(keys, fact["organization_id"].eqNullSafe(keys["_org"]), "left_semi")
                self.store.publish(kept.unionByName(alert_rows(touched)), t.alerts, version=version_name(number))
        if number % self.compact_every == 0:
            self.store.publish(self.snapshot(number), t.snapshot, version=version_name(number))


def snapshot_rows(store: TableStore, tables: FeedTables, upto: int | None = None) -> DataFrame:
    """Every stored row of the snapshot after epoch ``upto``: the newest base and later deltas, unreduced."""
    bases = [version_number(v) for v in store.versions(tables.snapshot)]
    deltas = [version_number(v) for v in store.versions(tables.deltas)]
    if upto is None:
        upto = max(bases + deltas)
    base = max(n for n in bases if n <= upto)
    rows = store.read_version(tables.snapshot, version_name(base)).select(*SNAPSHOT_COLUMNS)
    later = sorted(n for n in deltas if base < n <= upto)
    if not later:
        return rows
    paths = [store.version_path(tables.deltas, version_name(n)) for n in later]
    return rows.unionByName(store.spark.read.parquet(*paths).select(*SNAPSHOT_COLUMNS))


def current_snapshot(store: TableStore, tables: FeedTables, upto: int | None = None) -> DataFrame:
    """The merged invoice snapshot after epoch number ``upto`` (default: the latest)."""
    return latest_version_per_invoice(snapshot_rows(store, tables, upto)).select(*SNAPSHOT_COLUMNS)


def _fingerprint() -> Column:
    """128 bits that stand for a staged row; nulls count by their column."""
    nulls = [F.col(c).isNull() for c in SNAPSHOT_COLUMNS]
    return F.struct(*[F.xxhash64(F.lit(seed), *SNAPSHOT_COLUMNS, *nulls).alias(f"h{seed}") for seed in (1, 2)])


class FeedQuality(_EpochWriter):
    """Keeps a table of rows, exact repeats and invalid rows for each load batch.

    Each epoch stores a fingerprint and a count for its distinct rows, and
    publishes the quality table with new counts for the load batches it
    touched; the others' rows are carried over.
    """

    def __init__(self, store: TableStore, tables: FeedTables):
        super().__init__(store)
        self.tables = tables

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        t, version = self.tables, version_name(epoch_id + 1)
        if self.committed(t.quality, epoch_id + 1):
            return
        staged = with_load_columns(stage_invoices(batch))
        invalid = F.size(invoice_row_problems()) > 0
        counts = staged.groupBy("batch_id", _fingerprint().alias("row"), invalid.alias("invalid")).agg(
            F.count(F.lit(1)).alias("n")
        )
        counts = self.store.publish(counts, t.feed_rows, version=version)
        touched = counts.select(F.col("batch_id").alias("_batch")).distinct()
        seen = self.store.read_all(t.feed_rows)
        quality = feed_quality_from_counts(seen.join(touched, seen["batch_id"].eqNullSafe(touched["_batch"]), "left_semi"))
        if self.store.exists(t.quality):
            old = self.previous(t.quality, epoch_id + 1)
            quality = quality.unionByName(old.join(touched, old["batch_id"].eqNullSafe(touched["_batch"]), "left_anti"))
        self.store.publish(quality, t.quality, version=version)


def feed_quality_from_counts(counts: DataFrame) -> DataFrame:
    """Per load batch: rows, exact repeats within the batch and invalid rows."""
    per_row = counts.groupBy("batch_id", "row").agg(F.sum("n").alias("n"), F.max("invalid").alias("invalid"))
    return per_row.groupBy("batch_id").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeats"),
        F.coalesce(F.sum(F.when(F.col("invalid"), F.col("n"))), F.lit(0)).cast("long").alias("invalid"),
    )


def run_feed(
    spark: SparkSession,
    feed_path: str,
    handler,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the feed stream into ``handler``; with ``available_now`` wait until the files present are done."""
    writer = (
        read_feed_stream(spark, feed_path, max_files_per_trigger)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def job_checkpoint(spark: SparkSession, job: str, key: str) -> str:
    return f"{checkpoint_root(spark)}/ledgerlens/{job}-{key}"


def maintain_feed(
    spark: SparkSession,
    landing_path: str,
    feed_path: str,
    store: TableStore,
    job: str,
    with_balances: bool,
    with_alerts: bool,
    max_files_per_trigger: int | None = None,
    compact_every: int = 16,
) -> FeedTables:
    """Run (or resume) a feed job until the feed's current files are processed."""
    key = input_key(store.root, landing_path, feed_path, job)
    tables = FeedTables(key)
    maintainer = FeedMaintainer(store, tables, with_balances, with_alerts, compact_every)
    first = tables.alerts if with_alerts else (tables.fact if with_balances else tables.snapshot)
    if version_name(INITIAL) not in store.versions(first):
        maintainer.initialize(spark.read.schema(INVOICES_LANDING).parquet(landing_path))
    run_feed(spark, feed_path, maintainer, job_checkpoint(spark, job, key), max_files_per_trigger)
    return tables


def count_feed_rows(
    spark: SparkSession,
    feed_path: str,
    store: TableStore,
    job: str = "feed_quality",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run (or resume) the feed quality job and return its table, one row for each load batch."""
    key = input_key(store.root, feed_path, job)
    tables = FeedTables(key)
    run_feed(spark, feed_path, FeedQuality(store, tables), job_checkpoint(spark, job, key), max_files_per_trigger)
    return store.read(tables.quality)


# Per load batch of the feed: rows, exact repeats and invalid rows (DuckDB dialect).
FEED_QUALITY_SQL = f"""
with s as (
  select *, batch_id as b from ({STAGED_INVOICES_SQL.replace("from invoices", "from invoice_updates")
                              .replace("as created_at_utc", "as created_at_utc, loaded_at, batch_id")}) x
),
r as (select b, count(*) as rows from s group by 1),
d as (select b, count(*) as distinct_rows from (select distinct * from s) y group by 1),
i as (
  select b, count(*) filter (where
     invoice_id is null or transaction_id is null or organization_id is null or invoice_type is null
     or invoice_status is null or invoice_currency is null or invoice_amount is null or invoice_fx_rate is null
     or created_at_utc is null
     or invoice_status not in ({", ".join(repr(v) for v in ACCEPTED_STATUSES)})
     or invoice_amount < 0 or invoice_fx_rate <= 0) as invalid
  from s group by 1
)
select r.b as batch_id, r.rows, r.rows - d.distinct_rows as repeats, i.invalid
from r join d on r.b = d.b join i on r.b = i.b
"""
