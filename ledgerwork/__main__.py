"""Run one job from the command line or spark-submit.

    python -m ledgerwork plans.ratings.rating_histogram /data/exports --show 20
    spark-submit --py-files ledgerwork.zip ledgerwork/__main__.py \\
        plans.recon.reconcile_all_dates hdfs:///recon --output hdfs:///out/recon

The job is named by its module path under ``ledgerwork`` and called as
``job(spark, data_dir, **params)``; ``--param name=value`` passes
parameters (converted to the types the job declares). The result is shown, or
written as Parquet to ``--output`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession


def _value(job, name: str, text: str):
    """``text`` as the type that the job's signature declares for parameter ``name``."""
    declared = inspect.signature(job).parameters.get(name)
    kinds = str(declared.annotation).split(" | ") if declared else []
    for word, kind in (("int", int), ("float", float)):
        if word in kinds:
            return kind(text)
    return text


def resolve(name: str):
    """``plans.ratings.rating_histogram`` -> the function ``ledgerwork.plans.ratings.rating_histogram``."""
    module, _, func = name.rpartition(".")
    if not module.startswith(("plans.", "streaming.")):
        raise SystemExit(f"job must live under plans. or streaming.: {name}")
    job = getattr(importlib.import_module(f"ledgerwork.{module}"), func, None)
    if not callable(job):
        raise SystemExit(f"no job named {name}")
    return job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerwork", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module path of the job, e.g. plans.ratings.rating_histogram")
    parser.add_argument("data_dir", help="folder holding the source tables as <table>.parquet")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"ledgerwork {args.job}").getOrCreate()
    result = job(spark, args.data_dir, **{k: _value(job, k, v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
