"""Run a declared job: ``python -m rivulet <job.yml> [input prefix] [output prefix] [key=value ...]``.

Under ``spark-submit`` the master and resources come from the submit command;
``key=value`` arguments override the job's ``conf`` block.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from rivulet.plans.job import load_job, run_job
from rivulet.session import apply_unset, cluster_settings


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="rivulet", description="Run a declared batch or streaming job.")
    p.add_argument("job", help="job description (YAML)")
    p.add_argument("input_prefix", nargs="?", default="", help="prefix of file inputs")
    p.add_argument("output_prefix", nargs="?", default="", help="prefix of file outputs")
    p.add_argument("overrides", nargs="*", help="key=value settings that override the job's conf")
    args = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    overrides = dict(kv.split("=", 1) for kv in args.overrides)
    with open(args.job, encoding="utf-8") as fh:
        spec = load_job(fh.read())
    spark = SparkSession.builder.appName(f"rivulet {args.job}").getOrCreate()
    apply_unset(spark, cluster_settings(spark.sparkContext.defaultParallelism))
    result = run_job(spark, spec, args.input_prefix, args.output_prefix, overrides=overrides)
    for w in result.written:
        logging.info("wrote %s", w)
    result.await_streams()


if __name__ == "__main__":
    main()
