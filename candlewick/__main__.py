"""Run one job from the command line and write its result as Parquet.

    python -m candlewick plans.rollup_jobs:hourly_prices /data/market --out /data/out/hourly_prices
    python -m candlewick plans.maintenance:daily_maintenance /data/market --out /tmp/report \\
        --as-of "2025-05-29 00:05:00"

The job is named by its module (under ``candlewick``) and function; it must take
``(spark, data_dir)`` and may take ``as_of``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession


def resolve(spec: str):
    module, _, name = spec.partition(":")
    if not name:
        raise SystemExit("job must be given as module:function, e.g. plans.rollup_jobs:hourly_prices")
    return getattr(importlib.import_module(f"candlewick.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m candlewick", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module:function under candlewick, e.g. plans.rollup_jobs:hourly_prices")
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("--out", required=True, help="where to write the result (Parquet)")
    parser.add_argument("--as-of", help="run time for jobs that take one, UTC, e.g. '2025-05-29 00:05:00'")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    kwargs = {}
    if args.as_of:
        if "as_of" not in inspect.signature(job).parameters:
            raise SystemExit(f"{args.job} takes no as_of")
        kwargs["as_of"] = args.as_of
    spark = SparkSession.builder.appName(f"candlewick {args.job}").getOrCreate()
    job(spark, args.data_dir, **kwargs).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
