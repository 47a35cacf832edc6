"""Command-line runner: ``python -m tillscope JOB DATA_DIR [options]``.

Runs one job of ``tillscope.plans`` over the raw tables in ``DATA_DIR`` and
shows its first rows, or writes the whole result with ``--save``. ``--list``
prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillscope.plans import (campaigns, cleaning, customers, imports, incremental, intervals, measures, promotions,
                             quality, recommendations, retention, star_tables)

MODULES = (imports, cleaning, quality, star_tables, customers, intervals, retention, measures, campaigns, promotions,
           recommendations, incremental)


def available_jobs() -> dict:
    """Public job functions of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--out", default=None, help="folder for tables the job writes")
    parser.add_argument("--save", default=None, help="write the full result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not saving")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    from tillscope.session import build_session
    spark = build_session(args.master)
    fn = jobs[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.data_dir, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
