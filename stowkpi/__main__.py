"""Run one report over a folder of extracts and write it as Parquet.

    python -m stowkpi list
    python -m stowkpi run collection_curve --tables /data/extracts --out /data/reports/curve

Reports are the functions of ``stowkpi.plans`` that take ``(spark, tables_dir)``;
their other parameters keep their defaults. Under ``spark-submit`` the session
settings (master, checkpoint folder, shuffle partitions) come from the
submission; this module only adds the library's own defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from .plans import contact, helpdesk, receivables, revenue, sales, transcripts

PLAN_MODULES = [receivables, revenue, sales, contact, helpdesk, transcripts]


def reports() -> dict[str, Callable]:
    """Report name to plan function, for every plan function of (spark, tables_dir)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_")):
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and rest_have_defaults:
                found["map_roster" if name == "map_roster_run" else name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stowkpi", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet extracts")
    run.add_argument("--out", required=True, help="where to write the report as Parquet")
    run.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    args = parser.parse_args(argv)
    available = reports()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see 'list'")
    from .session import build_session

    spark = build_session(args.master)
    available[args.report](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
