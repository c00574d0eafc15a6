"""Run one job over a folder of tables.

    python -m tablekit JOB FOLDER [--out PATH] [--show N]
    python -m tablekit --list
    spark-submit tablekit/__main__.py JOB FOLDER --out PATH

JOB is a job name such as ``steady_sellers`` or ``order_totals``; FOLDER holds the input
tables as ``<table>.parquet``. With ``--out`` the result is written there as Parquet (the
folder must not exist yet); otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablekit.plans import desserts, embeddings, forecast, people, rail, records, shop, survey, words
from tablekit.session import build_session
from tablekit.streaming import jobs as stream_jobs

MODULES = (shop, desserts, survey, records, words, rail, forecast, embeddings, people,
           stream_jobs)


def job_names() -> list[str]:
    return sorted(name[:-3] for module in MODULES for name in vars(module)
                  if name.endswith("_at") and callable(getattr(module, name)))


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for module in MODULES:
        job = getattr(module, f"{name}_at", None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job {name!r}; jobs: {', '.join(job_names())}")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        print("\n".join(job_names()))
        return 0
    parser = argparse.ArgumentParser(prog="python -m tablekit", description=__doc__.splitlines()[0],
                                     epilog="python -m tablekit --list prints every job name")
    parser.add_argument("job", help="job name, e.g. steady_sellers")
    parser.add_argument("folder", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    session = spark or build_session(f"tablekit-{args.job}")
    result = job(session, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
