"""Plan shapes of the jobs: no cartesian products, no row-at-a-time Python, pushed filters."""

import os

import pytest

from ledgerlens import session
from ledgerlens.plans import jobs

SKIP = {"streaming_invoice_upsert", "streaming_daily_balances", "streaming_balance_alerts", "streaming_feed_quality"}
JOBS = sorted(
    n for n in dir(jobs)
    if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__ and n not in SKIP
)


@pytest.mark.parametrize("name", JOBS)
def test_no_cartesian_or_row_python(spark, name):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = getattr(jobs, name)(spark, data)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_monitor_filter_reaches_the_scan(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = jobs.threshold_monitor(spark, data)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(amount)" in plan
    assert "GreaterThan(amount,1000000" in plan


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_digest_takes_top_k_without_sorting_all_breaches(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(jobs.balance_alert_digest(spark, data))
    assert "TakeOrderedAndProject(limit=5" in plan
    assert "rangepartitioning" not in plan


def test_fact_uses_one_window_operator(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    fact = jobs._fact(spark, data)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Window [") == 1
    assert plan.count("Sort [") == 1


@pytest.mark.parametrize("job", ["invoice_payment_matching", "payment_allocation", "time_to_payment", "monthly_organization_summary", "monitor_history", "invoice_current_snapshot"])
def test_rows_are_dealt_into_the_configured_number_of_parts(spark, sf001, monkeypatch, job):
    """Adaptive execution doesn't join the parts whose rows a task sorts and hashes."""
    if job == "monitor_history":
        monkeypatch.setattr(jobs.replay, "monitor_history", lambda models, *_: models["fct__organizations_balance"])
    plan = getattr(jobs, job)(spark, sf001)._jdf.queryExecution().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_parts_grow_with_the_files_behind_them(spark, monkeypatch, tmp_path):
    path = str(tmp_path / "with space")
    spark.range(20_000).repartition(3).write.parquet(path)
    stored = spark.read.parquet(path)
    size = session.input_bytes(stored.where("id > 5").selectExpr("id + 1 as id"))
    assert size == sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path) if f.startswith("part-"))
    assert session.dealt_out(stored, "id").rdd.getNumPartitions() == 8, "as configured"
    monkeypatch.setattr(session, "PART_BYTES", size // 20)
    assert session.dealt_out(stored, "id").rdd.getNumPartitions() in (20, 21)
    assert session.dealt_out(spark.range(5), "id").rdd.getNumPartitions() == 8, "rows without files"


def test_time_to_payment_sorts_once(spark, sf001):
    plan = _plan(jobs.time_to_payment(spark, sf001)).split("== Initial Plan ==")[0]
    assert plan.count("Sort [") == 1 and "Window [" not in plan
