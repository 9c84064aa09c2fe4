"""Run a named job from the command line.

    python -m loglens access.busiest_endpoint_per_weekday /data/logs
    spark-submit --py-files loglens.zip loglens/__main__.py words.top_words /data/corpus \
        --out /data/reports/top_words --format csv

The job is ``<module>.<function>`` of ``loglens.plans``; it receives the
session and the data folder, and its result is shown, or written to ``--out``
(Parquet by default), failing if the target exists.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from loglens.sources.sinks import write_csv, write_parquet


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> of loglens.plans, e.g. access.top_hosts")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"loglens.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"loglens {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.out, header=True)
    else:
        write_parquet(result, args.out)


if __name__ == "__main__":
    main()
