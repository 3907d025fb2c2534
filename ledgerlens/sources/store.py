"""A folder of published tables, replaced atomically and never deleted in place.

Every publish of a table writes a complete new folder,
``<root>/<table>/<version>.<attempt>``.  Spark's commit protocol writes the
``_SUCCESS`` marker only after all files of a job are in place, and readers
take the most recently committed version, so a reader sees either the old
table or the new one, never a partial write.  A job that dies mid-write
leaves an unmarked folder that nobody reads; the next attempt writes a new
folder beside it instead of deleting anything.

Versions may be named by the caller (a streaming epoch, a run date) so that
publishing the same version again is a no-op, which makes restarts
idempotent.  A table can also be read as the union of all its committed
versions, for tables that grow by one version per epoch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def default_store(spark: SparkSession, namespace: str = "ledgerlens") -> "TableStore":
    """The store under the session's warehouse folder (shared storage on a cluster)."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return TableStore(spark, f"{warehouse.rstrip('/')}/{namespace}")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed(self, name: str) -> dict[str, tuple[int, str]]:
        """Committed versions: version -> (commit time, folder), first commit per version.

        One glob over the commit markers lists them all in a single call.
        """
        base = self.table_dir(name)
        fs = self._fs(base)
        markers = fs.globStatus(self._path(f"{base}/v*/_SUCCESS")) or []
        found: dict[str, tuple[int, str]] = {}
        for status in markers:
            folder = status.getPath().getParent().getName()
            version = folder.split(".", 1)[0]
            stamp = status.getModificationTime()
            if version not in found or (stamp, folder) < found[version]:
                found[version] = (stamp, folder)
        return found

    # -- versions ----------------------------------------------------------------
    def versions(self, name: str) -> list[str]:
        """Committed version names of a table, in commit order (oldest first)."""
        committed = self._committed(name)
        return [v for v, _ in sorted(committed.items(), key=lambda kv: (kv[1][0], kv[0]))]

    def version_path(self, name: str, version: str) -> str | None:
        entry = self._committed(name).get(version)
        return f"{self.table_dir(name)}/{entry[1]}" if entry else None

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return self.version_path(name, versions[-1]) if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    @staticmethod
    def new_version() -> str:
        return f"v{time.time_ns():020d}"

    def publish(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        version: str | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and return the published rows.

        With an explicit ``version`` that is already committed, nothing is
        written: publishing the same version twice is a no-op.
        """
        version = version or self.new_version()
        if not version.startswith("v"):
            version = "v" + version
        version = version.replace(".", "_")
        existing = self.version_path(name, version)
        if existing is None:
            existing = f"{self.table_dir(name)}/{version}.{uuid.uuid4().hex[:12]}"
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(existing)
        return self.spark.read.parquet(existing)

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def read_version(self, name: str, version: str) -> DataFrame:
        path = self.version_path(name, version)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version {version}")
        return self.spark.read.parquet(path)

    def read_all(self, name: str) -> DataFrame:
        """The union of every committed version (for tables kept as one version per epoch)."""
        committed = self._committed(name)
        if not committed:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        paths = [f"{self.table_dir(name)}/{folder}" for _, folder in committed.values()]
        return self.spark.read.parquet(*paths)

    # -- exports ---------------------------------------------------------------
    def new_export_dir(self, label: str) -> str:
        return f"{self.root}/exports/{label}-{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of header CSV files for sharing.

    Decimals are written in plain notation with all scale digits, dates as
    ``YYYY-MM-DD``, null as an empty field and strings exactly as they are.
    The folder must not exist yet.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from ledgerlens.functions import decimal_text

    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.DecimalType):
            c = decimal_text(c, field.dataType.scale)
        elif isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(field.name))
    (
        df.select(*cols)
        .write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
