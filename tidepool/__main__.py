"""Run one job from the command line and write its result.

    spark-submit --py-files tidepool.zip tidepool/__main__.py hits.daily_visitors /data/tables /out/daily
    python -m tidepool topics.avro_decode_framed /data/tables /out/decoded --format json

The job is ``<module>.<function>`` of ``tidepool.plans``: a function of (spark, folder)
returning a DataFrame.  The result is written to the output path (Parquet by default).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidepool", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> of tidepool.plans, e.g. hits.daily_visitors")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidepool.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tidepool {args.job}").getOrCreate()
    job(spark, args.folder).write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
