"""Run one job over a folder of tables and write its result.

    spark-submit --py-files tidemark.zip tidemark/cli.py account_ledger \
        --tables /data/tables --out /data/out/ledger
    python -m tidemark.cli --list

Jobs are the ``<name>_job`` functions of the plan modules. The output folder must not
exist yet; results are written as Parquet (or ``--format json``/``csv``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark.plans import brokerage, factory, inventory, payments, profiles, retail, transit

PLAN_MODULES = [payments, brokerage, profiles, inventory, factory, transit, retail]


def available_jobs() -> dict:
    """Every ``<name>_job(spark, tables)`` function of the plan modules, by name."""
    jobs = {}
    for module in PLAN_MODULES:
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fname.endswith("_job") and fn.__module__ == module.__name__:
                jobs[fname[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--out", help="output folder (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables or not args.out:
        parser.error("give a job from --list, --tables and --out")
    if spark is None:
        from tidemark.session import build_session
        spark = build_session(f"tidemark-{args.job}")
    result = jobs[args.job](spark, args.tables)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
