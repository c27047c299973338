"""Run a named job from the command line.

    python -m tillroll list
    python -m tillroll run JOB BASE_DIR [--output PATH] [--format parquet|csv|noop] [--show N]

``BASE_DIR`` is the folder holding the raw tables (``order_lines.parquet``
and so on).  Without ``--output`` the first rows are printed; with it the
whole result is written (Parquet by default, replacing what was there).
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (
    baskets,
    catalog_jobs,
    customers,
    forecast,
    history,
    listings,
    matches,
    order_reports,
    price_history,
    profiles,
    sales,
    segments,
    storage,
    transactions,
)
from tillroll.sources.csv import csv_sink

JOB_MODULES = (
    sales, transactions, listings, storage, profiles, catalog_jobs, baskets, customers, forecast, history, matches, order_reports, price_history, segments,
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the plan modules that takes (spark, base_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run a tillroll job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir")
    run.add_argument("--output", help="write the whole result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "noop"])
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.base_dir)
    if args.format == "noop":
        result.write.format("noop").mode("overwrite").save()
    elif args.output and args.format == "csv":
        csv_sink(result, args.output)
    elif args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
