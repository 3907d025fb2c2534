"""Models under catalog names, gated publishing, and monitors of any stored table."""

import os
import tempfile

import pytest

from ledgerlens.__main__ import main
from ledgerlens.operators.quality import NOT_NULL, UNIQUE, Rule
from ledgerlens.plans import jobs
from ledgerlens.plans.publishing import monitor_table, publish_tested_models
from ledgerlens.sources.catalog import name_table
from ledgerlens.sources.query import MonitoringError
from ledgerlens.sources.store import TableStore


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_published_models_are_found_by_other_sessions(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = {r["relation"]: r for r in jobs.publish_model_catalog(spark, data).collect()}
    assert len(rows) == 6
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/New_York")
    staged = other.table("prod_staging.stg__invoices")
    assert staged.schema == jobs._staged(other, data).schema and _same(staged, jobs._staged(other, data))
    assert _same(other.table("prod_staging.stg__organizations"), jobs._staged_orgs(other, data))
    fact = other.sql("SELECT * FROM prod_fact_tables.fct__organizations_balance")
    assert _same(fact, jobs._fact(other, data))
    assert rows["fct__organizations_balance"]["row_count"] == fact.count()


def test_a_failed_error_rule_keeps_the_earlier_rows(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="gated-"))
    rules = [Rule(1, "a", NOT_NULL, ("x",)), Rule(2, "a", UNIQUE, ("x",)), Rule(3, "b", NOT_NULL, ("x",))]
    frame = lambda *values: spark.createDataFrame([(v,) for v in values], "x long")
    publish = lambda a, b: {
        r["relation"]: tuple(r)[1:] for r in publish_tested_models({"a": a, "b": b}, rules, {2}, store, "gate_test").collect()
    }
    assert publish(frame(1, 1), frame(None)) == {"a": (2, 0, 1, True), "b": (1, 1, 0, False)}
    assert not spark.catalog.tableExists("gate_test.b")
    assert publish(frame(1, None, 3), frame(5)) == {"a": (3, 1, 0, False), "b": (1, 0, 0, True)}
    assert [r[0] for r in spark.table("gate_test.a").collect()] == [1, 1]
    assert [r[0] for r in spark.table("gate_test.b").collect()] == [5]


@pytest.fixture(scope="module")
def readings(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="readings-"), "rows")
    rows = [(-7, 10.5, "2024-01-02"), (8, 10.0, "2024-01-02"), (9, 99.0, "2024-01-01"), (7, None, "2024-01-03"), (-7, 12.0, None)]
    spark.createDataFrame(rows, "id long, level double, day string").selectExpr("id", "level", "date(day) as day").write.parquet(folder)
    name_table(spark, "plant", "readings", folder)
    return ("spark_catalog", "plant", "readings", "level", "id", "day", 10, "2024-01-01")


def test_any_stored_table_can_be_monitored(spark, readings, capsys):
    sent = []
    deliver = lambda token: lambda channel, message: sent.append((token, channel, message))
    row = monitor_table(spark, *readings, channel="#ops", token="made-up", notifier=deliver).first()
    assert (row["table_name"], row["breach_count"]) == ("readings", 1)
    assert [tuple(e) for e in row["top"]] == [(1, -7, 10.5, 0.5)]
    assert sent == [("made-up", "#ops", row["message"])]
    monitor_table(spark, *readings, channel="#ops", notifier=deliver)
    assert len(sent) == 1  # without a token nothing is sent
    assert main(["monitor", *map(str, readings)]) == 0
    assert row["message"] in capsys.readouterr().out


def test_failures_of_a_table_monitor(spark, readings):
    def broken(token):
        raise OSError("no connection")

    with pytest.warns(UserWarning, match="no connection"):
        assert monitor_table(spark, *readings, channel="#ops", token="made-up", notifier=broken).count() == 1
    with pytest.raises(MonitoringError, match="^Error running monitoring: .*nowhere"):
        monitor_table(spark, "spark_catalog", "plant", "nowhere", *readings[3:])
    with pytest.raises(MonitoringError, match="^Error running monitoring: .*"):
        monitor_table(spark, *readings[:3], "missing", *readings[4:])


def test_every_invoice_is_either_clean_or_in_quarantine(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    marked = jobs.quarantine_invalid_invoices(spark, data)
    clean, held = spark.table("checked_invoices.clean"), spark.table("checked_invoices.quarantine")
    assert _same(clean.unionByName(held.drop("reasons")), jobs._staged(spark, data))
    assert held.where("size(reasons) = 0").count() == 0
    assert held.count() == marked.where("size(reasons) > 0").count() > 0
