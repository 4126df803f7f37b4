"""Command line: run the whole analysis on an article table and feedback data.

    python -m newslens --news news.csv --feedback feedback_dir --out reports/

``--news`` is an article CSV (header, text columns) or Parquet table;
``--feedback`` is a folder of '<Platform>_<Topic>.csv' files or a Parquet table.
"""

from __future__ import annotations

import argparse

from newslens.plans.reports import run_analysis
from newslens.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="newslens", description=__doc__.splitlines()[0])
    parser.add_argument("--news", required=True)
    parser.add_argument("--feedback", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    args = parser.parse_args(argv)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName("newslens").getOrCreate()
    run_analysis(spark, args.news, args.feedback, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
