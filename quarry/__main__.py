"""Run one job from the command line.

    python -m quarry JOB FOLDER [--out PATH] [--format parquet|csv] [--show N]
                     [--master URL]

JOB is any job of ``quarry.plans`` (for example ``genre_stats`` or
``cpu_utilization_panel``); FOLDER holds the input tables as
``<table>.parquet``.  Without ``--out`` the first rows are shown.  Existing
output is never replaced.
"""

from __future__ import annotations

import argparse
import importlib
import logging
import sys

MODULES = ("movies", "text", "visits", "metrics", "operations", "archive", "streams", "digits")


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"quarry.plans.{module}")
        job = getattr(mod, name, None)
        # A job is defined in its module; names a module only imports are operators.
        if getattr(job, "__module__", None) == mod.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}; jobs live in quarry.plans.{{{','.join(MODULES)}}}")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--out")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(name)s: %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)

    from quarry.session import build_session
    from quarry.sources.csv import write_csv

    job = find_job(args.job)
    spark = build_session(f"quarry-{args.job}", master=args.master)
    result = job(spark, args.folder)
    if args.out and args.format == "csv":
        write_csv(result, args.out)
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
