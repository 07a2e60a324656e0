"""Command line: run the daily jobs for one as-of date.

    python -m spendcast --tables /data/tables --warehouse /data/warehouse --as-of 2026-09-15
    python -m spendcast --tables ... --warehouse ... --job outpatient --job pharmacy

Prints the manifest (job, report, row count) and exits non-zero if a job failed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from spendcast.plans import jobs
from spendcast.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendcast", description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder with one Parquet dataset per input")
    parser.add_argument("--warehouse", required=True, help="folder for staged tables, snapshots and exports")
    parser.add_argument("--as-of", default=dt.date.today().isoformat(), help="run day, YYYY-MM-DD (default today)")
    parser.add_argument("--job", action="append", choices=sorted(jobs.JOBS), help="run only these jobs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; unset on a cluster")
    args = parser.parse_args(argv)

    as_of = dt.date.fromisoformat(args.as_of)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel("ERROR")
    failed = False
    for name in args.job or list(jobs.JOBS):
        try:
            for row in jobs.JOBS[name](spark, args.tables, args.warehouse, as_of).collect():
                print(f"{name}\t{row['report']}\t{row['row_count']}")
        except Exception as e:
            failed = True
            print(f"{name}\tFAILED\t{e}", file=sys.stderr)
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
