"""Run one job over a folder of tables and write its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files playlake.zip \
        playlake/__main__.py <job> <tables folder> <output path>
    python -m playlake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from playlake import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playlake", description="Run one lake job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = available_jobs()
    if args.list:
        for name, fn in sorted(names.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in names or not args.root or not args.output:
        parser.error("give a job name, a tables folder and an output path")
    spark = SparkSession.builder.appName(f"playlake-{args.job}").getOrCreate()
    names[args.job](spark, args.root).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
