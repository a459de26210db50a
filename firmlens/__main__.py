"""Command line: list the jobs, or run one over a folder of tables and write its result.

    python -m firmlens list
    python -m firmlens run JOB TABLES_DIR OUT_DIR [--format parquet|csv|json] [--master local[8]]
                                                  [--log COLUMN] [--run-date DATE]

``--log`` writes to a log that keeps earlier runs: rows lie under the run's date and by COLUMN, and a repeated run replaces
its own. ``validate_startups`` writes its issue log, by rule, to the folder ``<OUT_DIR>_issues``.
"""

from __future__ import annotations

import argparse
import datetime
import sys

from firmlens.plans.catalog import JOBS
from firmlens.plans.pipelines import write_dated, write_log, write_lookup, write_table
from firmlens.session import build_session


# Jobs whose result is a small lookup that other jobs broadcast.
LOOKUP_JOBS = {"region_code_table", "name_statistics"}
# Jobs with a log as second output: the job that gives it, and the column it is split by.
LOGS = {"validate_startups": ("validation_issues", "rule")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="firmlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    run.add_argument("out_dir", help="where the result is written")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None, help="Spark master; leave unset on a cluster")
    run.add_argument("--log", metavar="COLUMN", default=None, help="write to a log by run date and COLUMN")
    run.add_argument("--run-date", type=datetime.date.fromisoformat, default=datetime.date.today(), help="date of the run in logs (default: today)")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            first_paragraph = (JOBS[name].__doc__ or "").strip().split("\n\n")[0]
            print(f"{name:28s} {' '.join(first_paragraph.split())}")
        return 0
    spark = build_session(args.master, app_name=f"firmlens-{args.job}")
    df = JOBS[args.job](spark, args.tables_dir)
    if args.format == "csv":
        from pyspark.sql import functions as F
        df = df.select([F.to_json(c).alias(c) if t.startswith(("array", "map", "struct")) else F.col(c)
                        for c, t in df.dtypes])
    if args.log:
        write_log(df, args.out_dir, args.log, args.run_date, fmt=args.format)
    elif args.job in LOOKUP_JOBS:
        write_lookup(df, args.out_dir, fmt=args.format)
    elif "snapshot_date" in df.columns and args.job != "current_startups":
        write_dated(df, args.out_dir, fmt=args.format)
    else:
        write_table(df, args.out_dir, fmt=args.format)
    if args.job in LOGS:
        log, column = LOGS[args.job]
        write_log(JOBS[log](spark, args.tables_dir), f"{args.out_dir.rstrip('/')}_issues", column, args.run_date, fmt=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
