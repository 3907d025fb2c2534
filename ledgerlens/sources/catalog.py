"""Lasting names in Spark's catalog for data that is stored elsewhere.

A catalog table here is a name for a complete Parquet dataset.  Publishing new
contents moves the name to another folder, so readers find the old rows or the
new ones, and no file is ever changed or removed.  With a shared metastore the
names outlive the application; without one, all its sessions see them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def quoted(*parts: str) -> str:
    """A qualified name in which every part is taken literally."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def name_table(spark: SparkSession, schema: str, table: str, path: str, columns: StructType | None = None) -> str:
    """Let ``schema.table`` read the Parquet dataset at ``path``; returns the quoted name."""
    name = quoted(schema, table)
    columns = columns or spark.read.parquet(path).schema
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
    if spark.catalog.tableExists(name):
        if [(c.name, c.dataType) for c in spark.table(name).schema] == [(c.name, c.dataType) for c in columns]:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
    spark.catalog.createTable(name, path=path, source="parquet", schema=columns)
    return name


def name_view(spark: SparkSession, schema: str, view: str, sql: str) -> str:
    """Let ``schema.view`` stand for the rows of ``sql``; returns the quoted name."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(schema, view)} AS {sql}")
    return quoted(schema, view)
