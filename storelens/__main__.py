"""Run one job over a dataset folder from the command line.

    python -m storelens list
    python -m storelens run daily_web_kpis /data/shop [--out /data/reports/daily_web_kpis] [--show 20]

A job is any public function ``(spark, base_dir)`` of the modules in
:mod:`storelens.jobs`. Without ``--out`` the first rows are printed; with it
the whole result is written as Parquet (the job's own tables, if it writes
any, go below ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import storelens.plans
from storelens.jobs import loads, reports, streams, web

MODULES = (web, reports, loads, streams)


def _description(name: str, fn) -> str:
    """First docstring line of the job, else of the analysis of the same name."""
    doc = inspect.getdoc(fn)
    if not doc:
        for info in pkgutil.walk_packages(storelens.plans.__path__, "storelens.plans."):
            target = getattr(importlib.import_module(info.name), name, None)
            if callable(target) and inspect.getdoc(target):
                doc = inspect.getdoc(target)
                break
    return (doc or "").split("\n")[0]


def available_jobs() -> dict[str, object]:
    """Public ``(spark, base_dir, ...)`` functions of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="storelens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder with one <table>.parquet per table")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(f"{name:34} {_description(name, jobs[name])}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see `python -m storelens list`", file=sys.stderr)
        return 2

    from storelens.session import build_session

    spark = build_session()
    result = jobs[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
