"""The command-line entry runs a job and writes or shows its rows."""

import os
import tempfile

from ledgerlens.__main__ import available_jobs, main


def test_cli_lists_every_job():
    names = available_jobs()
    assert {"balance_alerts", "daily_balances", "signed_usd_amount", "check_unique"} <= set(names)


def test_cli_writes_a_job_result(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["balance_threshold_test", data, "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and set(rows[0].asDict()) == {"failures", "passed"}
