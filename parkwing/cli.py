"""Command-line runner: list the jobs, or run one and write its result.

    python -m parkwing list
    python -m parkwing run violations_by_code --tables /data/parking --out /data/reports/codes
    python -m parkwing run prepare_tickets --tables /data/parking --out /tmp/t --param seed=3 --param n=500

Results are written by Spark's writer (Parquet by default); ``--show N``
prints the first N rows instead of writing.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from parkwing.plans import archive, delivery, follow_up, history, messages, publish, raw, sessions, tickets
from parkwing.streaming import archiver, flow, monitors, notifier, offenders, routing

JOB_MODULES = [tickets, raw, messages, archive, publish, sessions, delivery, follow_up, history,
               routing, archiver, notifier, flow, monitors, offenders]


def jobs() -> dict[str, Callable]:
    """Every job: a public function of a jobs module taking ``(spark, tables_dir, ...)``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="parkwing")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="error")
    run.add_argument("--show", type=int, default=0, help="print the first N rows instead of writing")
    run.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if not args.show and not args.out:
        parser.error("give --out or --show")
    from parkwing.session import build_session
    spark = build_session(args.master, app_name=f"parkwing-{args.job}")
    params = dict(p.split("=", 1) for p in args.param)
    result = registry[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode(args.mode).format(args.format).save(args.out)
    return 0
