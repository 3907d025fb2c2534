"""Landing tables: the raw copies of the source systems.

Landing tables are read with explicit, all-nullable schemas, so a file whose
columns drift fails at read time instead of silently changing types.  A
folder of landing tables holds one Parquet dataset per table, named
``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.schemas import LANDING_SCHEMAS

# Timestamps in seed CSV files: ISO-8601 with microseconds and a zone offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def landing_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one landing table of ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = LANDING_SCHEMAS.get(table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(landing_path(data_dir, table))


def register_landing(spark: SparkSession, data_dir: str, tables=("invoices", "organizations")) -> None:
    """Register landing tables as temporary views under their own names."""
    for t in tables:
        read_landing(spark, data_dir, t).createOrReplaceTempView(t)


def read_seed_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read a folder of header CSV files strictly with the declared schema.

    ``FAILFAST`` turns a field that does not parse as its type, or a row with
    the wrong number of fields, into a failed load instead of a null.  The
    header is checked against the schema's names.  Values are not trimmed,
    empty fields are null.  Quoted fields may span lines only with
    ``multi_line``, which makes every file the work of a single task.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def load_seed(
    spark: SparkSession,
    invoices_csv: str,
    organizations_csv: str,
    store=None,
) -> dict[str, DataFrame]:
    """Load seed CSV folders of invoices and organizations into landing tables.

    Rows are kept exactly as written: nothing is filtered, trimmed or
    deduplicated.  With a :class:`~ledgerlens.sources.store.TableStore` the
    two tables are published as ``invoices`` and ``organizations`` and the
    returned frames read the published copies; otherwise they read the CSVs.
    """
    frames = {
        "invoices": read_seed_csv(spark, invoices_csv, LANDING_SCHEMAS["invoices"]),
        "organizations": read_seed_csv(spark, organizations_csv, LANDING_SCHEMAS["organizations"]),
    }
    if store is None:
        return frames
    return {name: store.publish(df, name) for name, df in frames.items()}
