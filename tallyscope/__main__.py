"""Run one query from the command line (for ``spark-submit`` or ``python -m tallyscope``).

Usage: ``python -m tallyscope MODULE.QUERY DATA_DIR [--out FOLDER] [--show N]``,
for example ``python -m tallyscope areas.growth_ranking /data/snapshots --show 20``.
``MODULE`` names a module of ``tallyscope.plans`` (or ``streaming.jobs``).  With
``--out`` the result is written there as Parquet (the folder must not exist).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, func = name.rpartition(".")
    package = "tallyscope.streaming" if module.startswith("streaming") else "tallyscope.plans"
    module = module.split(".", 1)[1] if module.startswith("streaming.") else module
    return getattr(importlib.import_module(f"{package}.{module}"), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyscope", description="Run one snapshot query on Spark.")
    parser.add_argument("query", help="MODULE.QUERY, e.g. areas.growth_ranking")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyscope {args.query}").getOrCreate()
    result = resolve(args.query)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
