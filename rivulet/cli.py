"""Run one job by name and write its result as a parquet table.

    spark-submit --py-files rivulet.zip rivulet/cli.py <job> <table_dir> <output_path>
    python -m rivulet --list

The output must not exist yet. Jobs are the public `(spark, table_dir)` functions of
`rivulet.plans.readings`, `.text`, `.streams` and `.kafka`.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.config import configure


# Building blocks with the same first parameters that return streams or pairs, not results.
_HELPERS = {"message_stream", "messages", "readings_stream", "text_tokens_stream"}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    from rivulet.plans import kafka, readings, streams, text

    found = {}
    for module in (readings, text, streams, kafka):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in _HELPERS or fn.__module__ != module.__name__:
                continue
            if "tuple" in str(inspect.signature(fn).return_annotation):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "table_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("table_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry or not args.table_dir or not args.output:
        parser.error("give a known job, a table folder and an output path")
    spark = configure(
        SparkSession.builder.appName(f"rivulet-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    )
    registry[args.job](spark, args.table_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
