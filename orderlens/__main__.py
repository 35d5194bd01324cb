"""Run one job over a folder of tables.

    python -m orderlens JOB FOLDER [--out PATH] [--show N] [--master URL]

JOB is the name of a job function in ``orderlens.plans`` (for example
``country_market_share``); FOLDER holds the Parquet tables. With ``--out`` the
result is written as Parquet, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from .operators.joins import temporary_results
from .plans import approx, baskets, feeds, growth, landing, products, questions, refresh, storage, trends
from .session import build_session

JOB_MODULES = (questions, growth, trends, products, baskets, feeds, approx, storage, landing, refresh)


def jobs() -> dict:
    """Job name -> function taking (spark, folder)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m orderlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder of Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL, when not set by spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    spark = build_session(args.master)
    with temporary_results(spark):
        result = available[args.job](spark, args.folder)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
