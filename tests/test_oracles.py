"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from ledgerlens.plans import jobs, oracles, operator_jobs
from tests.compare import compare_rows, duck

ORDERED = {"balance_alerts", "two_sided_balance_alerts", "threshold_monitor", "sort_by_excess"}
# the seed loader needs stand-in CSV files, which its own test writes
NAMES = sorted(n for n in oracles.oracle_sql() if n != "seed_load")


def job_for(name: str):
    for module in (jobs, operator_jobs):
        for candidate in (name, f"{name}_job"):
            fn = getattr(module, candidate, None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = job_for(name)(spark, data_dir).collect()
    con = duck(data_dir)
    want = con.execute(oracles.oracle_sql()[name]).fetchall()
    problems = compare_rows(got, want, ordered=name in ORDERED)
    assert not problems, "\n".join(problems)


ZONE_SENSITIVE = [
    "stage_invoices", "stage_organizations", "daily_balances", "threshold_monitor", "invoice_status_history",
    "time_to_payment", "late_update_report", "currency_exposure_daily", "monthly_organization_summary",
]
