"""Command line: run one query or job of ``mailrill.plans`` over a table folder.

    python -m mailrill status.status_changes /data/tables --out /data/out/changes
    python -m mailrill reports.email_lifecycle /data/tables --show 20

QUERY names a function of a module in ``mailrill.plans`` taking
``(spark, tables)``. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from mailrill.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m mailrill", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", help="module.function in mailrill.plans, e.g. status.status_changes")
    parser.add_argument("tables", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--out", help="write the result here as Parquet (a new folder)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--cores", type=int, default=None, help="local cores (default: all)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.query.rpartition(".")
    if not module_name:
        parser.error("QUERY must look like module.function")
    query = getattr(importlib.import_module(f"mailrill.plans.{module_name}"), function_name)
    spark = local_session(cores=args.cores)
    result = query(spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
