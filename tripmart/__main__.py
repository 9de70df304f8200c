"""Command line: list the jobs, or run one over a folder of trip tables.

    python -m tripmart list
    python -m tripmart run monthly_revenue_report /data/trips [--show 20] [--master local[8]]
    python -m tripmart run refine_trips /data/trips --out /data/out/silver
"""

from __future__ import annotations

import argparse
import sys

from tripmart.jobs import JOBS, describe


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart", description="Taxi trip jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of trip tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding trip_pages, <fleet>_core and <fleet>_export Parquet tables")
    run.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    run.add_argument("--out", help="write the result as Parquet to this folder instead of printing")
    run.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(f"{name:34s} {describe(name)}")
        return 0

    from tripmart.session import build_session

    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
