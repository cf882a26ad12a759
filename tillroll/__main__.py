"""Command line: run one report over a folder of input tables.

    python -m tillroll <report> --input <folder> [--output <path>] [--master local[8]]
    python -m tillroll --list

``<report>`` is a function name from :mod:`tillroll.jobs` (for example
``total_spend`` or ``ingredient_lists``).  Without ``--output`` the first
rows are printed; with it the report is written as Parquet (overwriting).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs
from tillroll.session import build_session


def report_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "store_for")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run one report.")
    if argv is None:
        argv = sys.argv[1:]
    if argv and argv[0] == "--list":
        for name in report_names():
            print(f"{name:36s} {(inspect.getdoc(getattr(jobs, name)) or '').splitlines()[0]}")
        return 0
    parser.add_argument("report", choices=report_names())
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the report here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = getattr(jobs, args.report)(spark, args.input)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
