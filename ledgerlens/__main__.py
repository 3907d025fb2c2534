"""Run one job from the command line.

    spark-submit --py-files ledgerlens.zip ledgerlens/__main__.py JOB LANDING_FOLDER [--output FOLDER] [--show N]
    python -m ledgerlens JOB LANDING_FOLDER [--output FOLDER] [--show N]

``JOB`` is the name of a function in :mod:`ledgerlens.plans.jobs` or
:mod:`ledgerlens.plans.operator_jobs`.  With ``--output`` the result is
written there as Parquet (the folder must not exist yet); otherwise the
first ``--show`` rows are printed.

    python -m ledgerlens monitor DATABASE SCHEMA TABLE TARGET ID DATE THRESHOLD START [--channel NAME]

prints the digest of the rows of a stored table whose TARGET is above THRESHOLD
after START.  With ``--channel`` it is sent there too, under the token in the
environment variable ``CHAT_TOKEN``.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from ledgerlens.plans import jobs, operator_jobs
from ledgerlens.plans.publishing import monitor_table


def available_jobs() -> dict:
    out = {}
    for module in (jobs, operator_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            out[name[: -len("_job")] if name.endswith("_job") else name] = fn
    return out


def monitor(argv) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens monitor", description="Monitor a stored table.")
    for name in ("database", "schema", "table", "target_column", "id_column", "date_column"):
        parser.add_argument(name)
    parser.add_argument("threshold", type=float)
    parser.add_argument("start_date", help="only rows after this day count (YYYY-MM-DD)")
    parser.add_argument("--channel", help="chat channel that gets the message as well")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("ledgerlens-monitor").getOrCreate()
    print(monitor_table(spark, **vars(args), token=os.environ.get("CHAT_TOKEN")).first()["message"])
    return 0


def main(argv=None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["monitor"]:
        return monitor(argv[1:])
    catalog = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run a ledgerlens job over a landing folder.")
    parser.add_argument("job", choices=sorted(catalog))
    parser.add_argument("landing", help="folder holding invoices.parquet, organizations.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerlens-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.landing)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
