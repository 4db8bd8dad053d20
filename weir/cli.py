"""Command line: list the jobs, or run one over a folder of tables.

    python -m weir list
    python -m weir run covered_days /data/tables --show 20
    python -m weir run word_count /data/tables --out /data/results/word_count
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from weir.plans import clickstream, databases, exams, logs, members, orders, promotions, sensors, text
from weir.streaming import jobs as streaming_jobs


def jobs() -> dict[str, Callable]:
    """Every job that reads a folder of tables: ``name -> function(spark, base_dir)``."""
    found: dict[str, Callable] = {}
    for module in (promotions, text, members, orders, exams, clickstream, logs, sensors, databases, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                # A job named like its transform carries a "_job" suffix in the code.
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="weir", description="Spark jobs over a folder of <table>.parquet files")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return

    from weir.session import build_session

    spark = build_session("weir-" + args.job, master=args.master)
    result = registry[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
