"""Data-test semantics on a small column with repeats, negatives and nulls."""

from pyspark.sql import functions as F

from ledgerlens.operators.quality import (
    ACCEPTED_VALUES,
    EXPRESSION_IS_TRUE,
    NOT_NULL,
    UNIQUE,
    UNIQUE_COMBINATION,
    Rule,
    default_rules,
    quality_report,
    quarantine_invoices,
    rules_from_frame,
    violations,
)
from ledgerlens.operators.staging import stage_invoices
from ledgerlens.sources import read_landing
from tests.helpers import invoice, invoices_frame

VALUES = [1, 1, 1, 2, -3, -3, None, None]
RULES = [
    Rule(1, "m", NOT_NULL, ("x",)),
    Rule(2, "m", UNIQUE, ("x",)),
    Rule(3, "m", ACCEPTED_VALUES, ("x",), ("1", "2")),
    Rule(4, "m", EXPRESSION_IS_TRUE, ("x",), None, ">= 0"),
    Rule(5, "m", UNIQUE_COMBINATION, ("x",)),
]


def test_check_failures(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x long")
    report = {r["rule_id"]: (r["failures"], r["passed"]) for r in quality_report({"m": df}, RULES).collect()}
    assert report == {1: (2, False), 2: (2, False), 3: (1, False), 4: (2, False), 5: (3, False)}


def test_violations_match_report(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x long")
    per_rule = violations({"m": df}, RULES).groupBy("rule_id").count().collect()
    assert {r["rule_id"]: r["count"] for r in per_rule} == {1: 2, 2: 2, 3: 1, 4: 2, 5: 3}
    unique_rows = violations({"m": df}, RULES[4:]).collect()
    assert sorted((r["offending"], r["occurrences"]) for r in unique_rows) == [("", 2), ("-3", 2), ("1", 3)]


def test_passing_rules(spark):
    df = spark.createDataFrame([(1,), (2,)], "x long")
    assert all(r["passed"] for r in quality_report({"m": df}, RULES[:4]).collect())


def test_configured_rules_equal_declared_rules(spark, sf001):
    assert rules_from_frame(read_landing(spark, sf001, "quality_rules")) == default_rules()


def test_quarantine_reasons(spark):
    # made-up invoices: a duplicate id, a bad status, a negative amount and a zero rate
    rows = [
        invoice(1, 10, "paid", 5, 1, 1, "2024-01-01T00:00:00Z"),
        invoice(-1, 10, "paid", 5, 1, 1, "2024-01-01T00:00:00Z"),
        invoice(2, 10, " paid", 5, 0, 1, "2024-01-01T00:00:00Z"),
        invoice(3, None, "open", -5, 1, 1, "2024-01-01T00:00:00Z", amount=-5),
        invoice(4, 10, "open", 5, 1, 1, "2024-01-01T00:00:00Z"),
    ]
    out = quarantine_invoices(stage_invoices(invoices_frame(spark, rows)))
    reasons = sorted((r["invoice_id"], tuple(r["reasons"])) for r in out.collect())
    assert reasons == [
        (1, ("duplicate_id",)),
        (1, ("duplicate_id",)),
        (2, ("bad_fx_rate", "bad_status")),
        (3, ("negative_amount", "null_organization_id")),
        (4, ()),
    ]
    assert out.where(F.size("reasons") == 0).count() + out.where(F.size("reasons") > 0).count() == len(rows)
