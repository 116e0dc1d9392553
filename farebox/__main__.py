"""Run one farebox job over a folder of tables from the command line.

    python -m farebox <job> <tables_dir> [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  ``python -m farebox --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from farebox.ml import history
from farebox.plans import demand, ingest, lake, raw_files, refinement, reports, scoring, tip_model, warehouse
from farebox.session import build_session

MODULES = (reports, demand, history, refinement, raw_files, warehouse, ingest, lake, tip_model, scoring)
# Readers and steps shared by the jobs, not jobs themselves.
HELPERS = frozenset({"both_services", "colour_lines", "file_lines", "raw_lines", "trips", "trips_table", "zones_table",
                     "yellow_features", "load_trip_file", "export_tip_model"})


def jobs() -> dict:
    """Every public job of the plan modules: functions taking (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox", description="Run a farebox job over a folder of tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = build_session()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
