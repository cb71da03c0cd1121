"""Run one query over a folder of input tables: ``python -m barvault QUERY FOLDER [--out PATH]``.

Without ``--out`` the first rows are shown; with it the result is written as
Parquet. ``--list`` prints the query names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import DataFrame, SparkSession

PLAN_MODULES = ("reads", "payloads", "side_tables", "analytics", "sweeps", "streams")


def available() -> dict:
    """Every ``(spark, folder)`` job in the plan modules, by name."""
    found = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"barvault.plans.{module_name}")
        for name, value in vars(module).items():
            if inspect.isfunction(value) and value.__module__ == module.__name__ and not name.startswith("_"):
                signature = inspect.signature(value)
                returns = signature.return_annotation
                if list(signature.parameters)[:2] == ["spark", "folder"] and returns in ("DataFrame", DataFrame):
                    found[name] = value
    return found


def main() -> None:
    jobs = available()
    parser = argparse.ArgumentParser(prog="python -m barvault", description=__doc__)
    parser.add_argument("query", nargs="?", choices=sorted(jobs))
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--list", action="store_true", help="print the query names")
    args = parser.parse_args()
    if args.list or not args.query:
        print("\n".join(sorted(jobs)))
        return
    spark = SparkSession.builder.appName(f"barvault-{args.query}").getOrCreate()
    result = jobs[args.query](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
