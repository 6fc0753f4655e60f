"""Run one standard report or job from the command line.

    python -m clubpulse weekly_compliance --tables /data/club --out /data/reports
    python -m clubpulse nightly_report_refresh --tables /data/club --out /data/reports \
        --as-of 2026-02-10
    python -m clubpulse --list

The report is computed with its default parameters (``clubpulse.params``)
and written as Parquet to ``<out>/<name>``. Jobs and streams that write
their own tables put them below the session's checkpoint folder and the
returned summary is written the same way.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from clubpulse.params import AS_OF_SETTING
from clubpulse.plans import reports, runs
from clubpulse.session import configure


def available() -> dict:
    found = {}
    for module in (reports, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name != "tables":
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m clubpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("name", nargs="?", help="report or job to run")
    parser.add_argument("--tables", help="folder holding <table>.parquet for each club table")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--as-of", help="report date yyyy-MM-dd (default: the library's)")
    parser.add_argument("--list", action="store_true", help="list the reports and jobs")
    args = parser.parse_args(argv)
    jobs = available()
    if args.list or not args.name:
        print("\n".join(sorted(jobs)))
        return
    if args.name not in jobs:
        parser.error(f"unknown report {args.name!r}; see --list")
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    spark = configure(SparkSession.builder.appName(f"clubpulse-{args.name}").getOrCreate())
    if args.as_of:
        spark.conf.set(AS_OF_SETTING, args.as_of)
    result = jobs[args.name](spark, args.tables)
    result.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{args.name}")


if __name__ == "__main__":
    main()
