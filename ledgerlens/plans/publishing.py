"""Publishing the models under catalog names, with or without a gate, and monitoring any catalog table."""

from __future__ import annotations

import json
import re
import urllib.request
import warnings
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.monitor import Monitor, alert_digest, find_breaches
from ledgerlens.operators.quality import Rule, quality_report
from ledgerlens.operators.staging import STAGED_INVOICES_SQL, STAGED_ORGANIZATIONS_SQL
from ledgerlens.plans.models import Notifier, build_models
from ledgerlens.schemas import DIM_ORGANIZATIONS, FCT_BALANCES, LANDING_SCHEMAS, STG_INVOICES, STG_ORGANIZATIONS
from ledgerlens.sources.catalog import name_table, name_view, quoted
from ledgerlens.sources.landing import landing_path, read_landing
from ledgerlens.sources.query import ERROR_PREFIX, MonitoringError
from ledgerlens.sources.store import TableStore


def _in_spark_sql(sql: str, table: str) -> str:
    """A staging query in Spark's dialect, reading ``table``; times become UTC whatever the session's zone."""
    sql = re.sub(
        r"timezone\('UTC', (\w+)\)",
        r"timestampadd(MICROSECOND, unix_micros(\1), timestamp_ntz'1970-01-01 00:00:00')",
        sql,
    )
    return re.sub(r"from \w+\s*$", f"from {table}", sql)


def publish_stored(store: TableStore, df: DataFrame, table: str, schema: str) -> str:
    """Store ``df`` as a new version of ``table`` and move the catalog name ``schema.table`` to it."""
    version = store.new_version()
    store.publish(df, table, version=version)
    return name_table(store.spark, schema, table, store.version_path(table, version))


def publish_model_catalog(spark: SparkSession, data_dir: str, store: TableStore, prefix: str, as_of=None) -> DataFrame:
    """Give landing tables, staged views, the fact and the dimension lasting names.

    The schemas are ``<prefix>_landing``, ``_staging``, ``_fact_tables`` and
    ``_dimensions``.  Landing tables are read where they are, and the views show
    their current rows; the fact and the dimension are stored.  Returns one row
    per relation: ``schema_name, relation, kind, row_count, column_names``.
    """
    landing, staging = f"{prefix}_landing", f"{prefix}_staging"
    for table, view, sql in (
        ("invoices", STG_INVOICES, STAGED_INVOICES_SQL),
        ("organizations", STG_ORGANIZATIONS, STAGED_ORGANIZATIONS_SQL),
    ):
        source = name_table(spark, landing, table, landing_path(data_dir, table), LANDING_SCHEMAS[table])
        name_view(spark, staging, view, _in_spark_sql(sql, source))
    models = build_models(read_landing(spark, data_dir, "invoices"), read_landing(spark, data_dir, "organizations"), as_of)
    publish_stored(store, models[FCT_BALANCES], FCT_BALANCES, f"{prefix}_fact_tables")
    publish_stored(store, models[DIM_ORGANIZATIONS], DIM_ORGANIZATIONS, f"{prefix}_dimensions")
    relations = [
        (landing, "invoices", "table"), (landing, "organizations", "table"),
        (staging, STG_INVOICES, "view"), (staging, STG_ORGANIZATIONS, "view"),
        (f"{prefix}_fact_tables", FCT_BALANCES, "table"), (f"{prefix}_dimensions", DIM_ORGANIZATIONS, "table"),
    ]
    rows = []
    for schema, relation, kind in relations:
        found = spark.table(quoted(schema, relation))
        rows.append(
            found.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(schema).alias("schema_name"), F.lit(relation).alias("relation"), F.lit(kind).alias("kind"),
                "row_count", F.array(*map(F.lit, found.columns)).alias("column_names"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def publish_tested_models(
    models: dict[str, DataFrame], rules: list[Rule], warnings_only: set[int], store: TableStore, schema: str
) -> DataFrame:
    """Test new models where nobody reads them, then publish those without a failed error rule.

    ``warnings_only`` holds the ids of rules that never hold a model back.  The
    models are stored first; publishing one moves its catalog name in ``schema``
    to the stored rows, and a model held back keeps its earlier rows, if any.
    Returns ``relation, row_count, failed_errors, failed_warnings, published``.
    """
    version = store.new_version()
    built = {name: store.publish(df, f"candidate_{name}", version=version) for name, df in models.items()}
    report = store.publish(quality_report(built, rules), "candidate_quality_report", version=version)
    failed = {name: [0, 0] for name in models}
    for row in report.where(~F.col("passed")).select("rule_id", "model_name").collect():  # a row for each rule at most
        failed[row["model_name"]][row["rule_id"] in warnings_only] += 1
    rows = []
    for name, (errors, mild) in failed.items():
        if not errors:
            name_table(store.spark, schema, name, store.version_path(f"candidate_{name}", version))
        rows.append(
            built[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("relation"), "row_count", F.lit(errors).cast("long").alias("failed_errors"),
                F.lit(mild).cast("long").alias("failed_warnings"), F.lit(not errors).alias("published"),
            )
        )
    return reduce(DataFrame.unionByName, rows)


def chat_notifier(token: str, url: str = "https://slack.com/api/chat.postMessage") -> Notifier:
    """Deliver messages to a chat channel through its web interface."""

    def send(channel: str, message: str) -> None:
        body = json.dumps({"channel": channel, "text": message}).encode()
        headers = {"Authorization": f"Bearer {token}", "Content-Type": "application/json; charset=utf-8"}
        with urllib.request.urlopen(urllib.request.Request(url, body, headers), timeout=30) as answer:
            result = json.load(answer)
        if not result.get("ok"):
            raise RuntimeError(result.get("error", "the message was refused"))

    return send


def monitor_table(
    spark: SparkSession,
    database: str,
    schema: str,
    table: str,
    target_column: str,
    id_column: str,
    date_column: str,
    threshold: float,
    start_date: str,
    channel: str | None = None,
    token: str | None = None,
    notifier: Callable[[str], Notifier] = chat_notifier,
) -> DataFrame:
    """The digest of rows of a stored table above a threshold after a start date.

    ``database`` is a Spark catalog (``spark_catalog`` is the session's own).
    The digest is computed at once, so every failure raises
    :class:`MonitoringError`.  With a ``channel`` and a ``token`` the message is
    sent as well; a failed delivery only warns.
    """
    monitor = Monitor(table, target_column, id_column, date_column, threshold, start_date)
    try:
        breaches = find_breaches(spark.table(quoted(database, schema, table)), monitor, ordered=False)
        digest = alert_digest(breaches, table, target_column)
        row = digest.first()
    except Exception as exc:
        raise MonitoringError(f"{ERROR_PREFIX}{exc}") from exc
    if channel and token:
        try:
            notifier(token)(channel, row["message"])
        except Exception as exc:
            warnings.warn(f"Failed to send results to {channel}: {exc}", stacklevel=2)
    return spark.createDataFrame([row], digest.schema)
