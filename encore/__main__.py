"""Command line: run one named job and show or store its result.

    python -m encore run_etl --data-dir /data/music
    python -m encore top_songs_by_plays --data-dir /data/music --show 10
    python -m encore daily_active_users --data-dir /data/music --output /out/dau --format parquet
    python -m encore --list

``--master`` is for local runs; under spark-submit the cluster's session is
used. ``--conf key=value`` adds session settings, ``--param name=text`` sets a
parameter of the job. With ``--join`` the job runs in the Spark application of
the process that started this one.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from encore.config import build_session, join_application

MODULES = ("star", "reports", "loading", "etl", "quality", "inspection", "incremental", "graphs", "models")


def available_jobs(wanted: str | None = None) -> dict:
    """Every public ``(spark, data_dir, ...)`` function of the job modules, by name; modules after that of ``wanted`` are not loaded."""
    jobs = {}
    for module_name in MODULES:
        module = importlib.import_module(f"encore.jobs.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
        if wanted in jobs:
            break
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m encore", description="Run a named encore job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--data-dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--join", action="store_true", help="run in the Spark application that the environment names")
    parser.add_argument("--conf", action="append", default=[], help="session setting key=value (repeatable)")
    parser.add_argument("--param", action="append", default=[], help="parameter of the job as name=text (repeatable)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format for --output")
    args = parser.parse_args(argv)
    jobs = available_jobs(None if args.list else args.job)
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data_dir:
        parser.error("--data-dir is required")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = join_application(conf) if args.join else build_session(args.master, f"encore {args.job}", conf)
    result = jobs[args.job](spark, args.data_dir, **dict(item.split("=", 1) for item in args.param))
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
