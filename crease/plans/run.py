"""Command line: run one job over a data folder and write its result.

    python -m crease.plans.run match_results /data/cricket /data/out/report --format csv

``report_from_text_files`` makes the report straight from CSV files, each with
a header line, and writes one headed CSV file:

    python -m crease.plans.run report_from_text_files /exports/balls /data/out/report --matches /exports/matches

The other job names are the functions of ``crease.plans.jobs`` and
``crease.plans.stream_jobs``. The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from crease.plans import jobs, stream_jobs
from crease.plans.report_jobs import report_from_text_files
from crease.session import apply_cluster_settings
from crease.sources.csv_report import write_report_csv

TEXT_REPORT = report_from_text_files.__name__


def available_jobs() -> dict:
    """Job name to function of (spark, folder), from the two job modules."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(description="Run a crease job and write its result.")
    parser.add_argument("job", choices=sorted([*known, TEXT_REPORT]))
    parser.add_argument("input", help="folder holding <table>.parquet files, or the CSV files of balls")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument("--matches", help=f"CSV files of match records, for {TEXT_REPORT}")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--cluster-settings", action="store_true", help="fill in the large-cluster settings")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan first")
    args = parser.parse_args(argv)
    from_text = args.job == TEXT_REPORT
    if from_text != bool(args.matches):
        parser.error(f"--matches belongs to {TEXT_REPORT}, which needs it")

    spark = SparkSession.builder.appName(f"crease-{args.job}").getOrCreate()
    if args.cluster_settings:
        apply_cluster_settings(spark)
    result = report_from_text_files(spark, args.input, args.matches) if from_text else known[args.job](spark, args.input)
    if args.explain:
        result.explain("formatted")
    if from_text:
        write_report_csv(result, args.output)
        return
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").option("ignoreLeadingWhiteSpace", "false").option(
            "ignoreTrailingWhiteSpace", "false"
        ).csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
