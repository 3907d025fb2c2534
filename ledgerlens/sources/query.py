"""Caller-supplied SQL over registered tables, returned as a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.store import TableStore

ERROR_PREFIX = "Error running monitoring: "


class MonitoringError(RuntimeError):
    """A read or monitor failed; the message keeps the original error text."""


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every result column to lower case."""
    return df.toDF(*[c.lower() for c in df.columns])


def read_query(
    spark: SparkSession, sql: str, args: dict | None = None, store: TableStore | None = None
) -> DataFrame:
    """Run SQL text with optional named parameters (``:name``) and return its rows.

    Column names come back lower-cased.  Failures raise :class:`MonitoringError`
    with the original text after the ``Error running monitoring: `` prefix.
    Without a ``store`` the result is a lazy DataFrame, and errors that only show
    while rows are computed come from Spark as they are.  With one, the rows are
    computed at once and stored as ``query_results``, so every failure is caught.
    """
    try:
        df = lower_case_columns(spark.sql(sql, args=args) if args else spark.sql(sql))
        return store.publish(df, "query_results") if store else df
    except Exception as exc:
        raise MonitoringError(f"{ERROR_PREFIX}{exc}") from exc


def read_database_query(
    spark: SparkSession,
    url: str,
    sql: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Run ``sql`` in an external database over JDBC and return its rows, read in parallel.

    With a numeric ``partition_column`` and its bounds, Spark splits the read
    into ``num_partitions`` range queries, one per task, instead of pulling
    every row through one connection.  Column names come back lower-cased,
    and failures raise :class:`MonitoringError` like :func:`read_query`.
    """
    try:
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({sql}) q")
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower_bound)
                .option("upperBound", upper_bound)
                .option("numPartitions", num_partitions)
            )
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        return lower_case_columns(reader.load())
    except Exception as exc:
        raise MonitoringError(f"{ERROR_PREFIX}{exc}") from exc
