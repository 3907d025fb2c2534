"""Replayed days against models built for each day alone, and differences between table versions."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.balances import daily_balances
from ledgerlens.operators.difference import table_difference
from ledgerlens.operators.dimensions import organization_dimension
from ledgerlens.operators.replay import invoices_known_on, model_versions, monitor_history
from ledgerlens.operators.snapshot import merge_feed, with_load_columns
from ledgerlens.operators.staging import stage_invoices, stage_organizations
from ledgerlens.sources import read_landing

FIRST, LAST = dt.date(2025, 1, 30), dt.date(2025, 2, 2)


def test_known_invoices_are_those_merged_by_then(spark, sf001):
    staged, feed = (stage_invoices(read_landing(spark, sf001, t)) for t in ("invoices", "invoice_updates"))
    known = invoices_known_on(staged, feed, LAST).select("invoice_id", "created_at_utc")
    merged = merge_feed(with_load_columns(staged), feed.where(F.col("loaded_at") < "2025-02-03")).select(*known.columns)
    assert known.exceptAll(merged).count() == merged.exceptAll(known).count() == 0


def test_differences_between_versions(spark):
    schema = "`a.b` int, k string, x double, y array<int>"
    old = spark.createDataFrame([(1, "a", 1.0, [1]), (1, None, None, None), (2, "b", float("nan"), []), (3, "c", 1.0, None)], schema)
    new = spark.createDataFrame([(1, "a", 2.0, [2]), (1, None, None, [1]), (2, "b", float("nan"), []), (None, "c", 1.0, None)], schema)
    got = {tuple(r) if r[3] is None else (*r[:3], tuple(r[3])) for r in table_difference(old, new, ["a.b", "k"]).collect()}
    assert got == {(1, "a", "changed", ("x", "y")), (1, None, "changed", ("y",)), (3, "c", "removed", None), (None, "c", "added", None)}
    swapped = {r[2] for r in table_difference(new, old, ["a.b", "k"]).where("k = 'c' and `a.b` is null").collect()}
    assert swapped == {"removed"}
    assert table_difference(old, old, ["a.b", "k"]).count() == 0
    wider = new.withColumn("z", F.lit(1))
    assert table_difference(new, wider, ["a.b", "k"]).where("changed_columns = array('z')").count() == 4
