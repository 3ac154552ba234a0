"""Runs one job from the command line.

    python -m topicwire reports.topic_trend_report /data/tables [--out /data/trend.parquet] [--show 20]

The job is named as ``module.function`` inside ``topicwire.plans``. Without
``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="topicwire")
    parser.add_argument("job", help="module.function inside topicwire.plans, e.g. reports.topic_trend_report")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"topicwire.plans.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
