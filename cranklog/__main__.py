"""Run one job over a folder of landed tables and write its result.

    spark-submit -m cranklog <job> <tables root> <output folder> [--format parquet|csv|json]
    spark-submit -m cranklog convert <folder of JSON files> <output folder>
    python -m cranklog --list

``convert`` turns one account's downloaded files into tables, and writes the
component summary and the lifetime report as CSV in their order of presentation.

The session's own settings apply (master, checkpoint folder, partitions);
the job runs in UTC.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cranklog import jobs


def available() -> dict:
    return {name[: -len("_job")]: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction) if name.endswith("_job")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cranklog", description="Run a cranklog job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in (*registry, "convert") or not args.root or not args.output:
        parser.error("give a known job, a tables root and an output folder")
    spark = SparkSession.builder.appName(f"cranklog-{args.job}").getOrCreate()
    if args.job == "convert":
        summary, report = jobs.convert_folder(spark, args.root, f"{args.output}/tables")
        for name, rows in (("component_summary", summary), ("component_lifetime_analysis", report)):
            rows.coalesce(1).write.option("header", True).csv(f"{args.output}/{name}")  # one account's rows
        return
    result = registry[args.job](spark, args.root)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    else:
        getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main()
