"""Run one job from the command line and write its result.

    spark-submit ledgerline/run.py shop.revenue_by_category /data/raw /data/out/revenue
    python -m ledgerline.run bank.settle_transfers /data/raw /data/out/settled --as_of "2025-06-30 23:59:59"

The job is named as ``<plans module>.<function>`` (the streams as
``streaming.events.<function>``); extra ``--name value`` pairs become keyword
parameters (``--booking_ids 4,5`` gives a list of ids).  The result is written once to the output path as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from ledgerline.sources.storage import write_once


def parse_value(text: str):
    """A parameter from the command line: an integer, a comma-separated list of
    integers (ids), or text (names, dates and times)."""
    parts = text.split(",")
    try:
        numbers = [int(p) for p in parts]
    except ValueError:
        return text
    return numbers if len(parts) > 1 or text.endswith(",") else numbers[0]


def resolve(name: str):
    """The job function for ``module.function`` under ``ledgerline.plans``."""
    module, _, function = name.rpartition(".")
    package = "ledgerline" if module.startswith("streaming.") else "ledgerline.plans"
    return getattr(importlib.import_module(f"{package}.{module}"), function)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function, e.g. shop.revenue_by_category")
    parser.add_argument("source_dir", help="folder holding the raw tables")
    parser.add_argument("output", help="where to write the result (must not exist)")
    args, extra = parser.parse_known_args(argv)
    if len(extra) % 2:
        parser.error("parameters come as --name value pairs")
    params = {extra[i].lstrip("-"): parse_value(extra[i + 1]) for i in range(0, len(extra), 2)}
    spark = SparkSession.builder.appName(f"ledgerline {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.source_dir, **params)
    if not write_once(result, args.output):
        print(f"{args.job}: {args.output} exists already; nothing was written", file=sys.stderr)
        return 1
    print(f"{args.job}: wrote {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
