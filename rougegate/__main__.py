"""Run one job from the command line.

    python -m rougegate JOB TABLES_FOLDER [--out PATH] [--show N] [--master URL]

``JOB`` is a function of :mod:`rougegate.jobs` (``python -m rougegate --list``
names them).  The result is written as Parquet to ``--out`` or its first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rougegate import jobs
from rougegate.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rougegate", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder with <table>.parquet files")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.tables:
        parser.error("give a job name (see --list) and a tables folder")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
