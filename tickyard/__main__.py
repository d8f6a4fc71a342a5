"""Run one job from the command line and write its result as Parquet.

    python -m tickyard JOB TABLES_FOLDER OUTPUT_FOLDER [--master local[8]] [--show N]

JOB is any function of ``tickyard.plans.runs`` or ``tickyard.streaming.runs``.
"""

from __future__ import annotations

import argparse
import sys

from tickyard.plans import runs as batch_runs
from tickyard.session import get_session
from tickyard.streaming import runs as stream_runs


def job_names() -> list[str]:
    names = []
    for module in (batch_runs, stream_runs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickyard", description="Run one tickyard job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="folder to write the result to (Parquet, overwritten)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=0, help="also print this many result rows")
    args = parser.parse_args(argv)
    spark = get_session(app=f"tickyard-{args.job}", master=args.master)
    fn = getattr(batch_runs, args.job, None) or getattr(stream_runs, args.job)
    result = fn(spark, args.tables)
    result.write.mode("overwrite").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
