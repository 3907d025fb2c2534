"""Column profiles against counting by hand; the rows are made up for the test."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators.profile import column_profile
from ledgerlens.plans.jobs import landing_column_profile


def text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return format(value, "f") if isinstance(value, Decimal) else str(value)


def counted(values) -> tuple:
    counts = Counter(v for v in values if v is not None)
    if not counts:
        return len(values), len(values), 0, None, None, None, 0
    order = (lambda v: v.encode()) if isinstance(next(iter(counts)), str) else (lambda v: v)
    most = max(counts.values())
    top = min((v for v, n in counts.items() if n == most), key=order)
    ends = text(min(counts, key=order)), text(max(counts, key=order))
    return len(values), len(values) - counts.total(), len(counts), *ends, text(top), most


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_landing_columns(spark, folder, zone):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {(r[0], r[1]): tuple(r[2:]) for r in landing_column_profile(spark, data_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = {}
    for name in ("invoices", "organizations", "invoice_updates", "payments"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        want |= {(name, c): counted(table[c].to_pylist()) for c in table.column_names}
    assert got == want


def test_empty_tables_ties_and_early_times(spark):
    schema = "s string, n decimal(19,4), d date, t timestamp"
    early = dt.datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=dt.timezone.utc)
    rows = [("b", Decimal("-0.5"), dt.date(1960, 1, 2), early), ("B", Decimal("0"), None, None), (None, None, None, None)]
    frames = {"some": spark.createDataFrame(rows, schema), "none": spark.createDataFrame([], schema)}
    got = {(r[0], r[1]): tuple(r[2:]) for r in column_profile(frames).collect()}
    assert got == {
        ("some", "s"): (3, 1, 2, "B", "b", "B", 1),
        ("some", "n"): (3, 1, 2, "-0.5000", "0.0000", "-0.5000", 1),
        ("some", "d"): (3, 2, 1, "1960-01-02", "1960-01-02", "1960-01-02", 1),
        ("some", "t"): (3, 2, 1, *["1969-12-31 23:59:59.999999"] * 3, 1),
        **{("none", c): (0, 0, 0, None, None, None, 0) for c in "sndt"},
    }
