"""Command line: run one job over a folder of tables and save or show its result.

    python -m simrec list
    python -m simrec <job> <folder> [--title TEXT] [--top-n N] [--out PATH] [--show N]

``folder`` holds ``movie_catalog.parquet``, ``title_requests.parquet`` and
``movie_soups.parquet``.  Jobs write their own tables under the session's work folder
(``simrec.workspace`` or ``<spark.checkpoint.dir>/simrec``); ``--out`` also writes the
returned result as Parquet to a path that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _jobs():
    from simrec.plans import evaluate, export, jobs, refresh, releases
    from simrec.streaming import server, trending

    found = {}
    for module in (jobs, releases, refresh, evaluate, export, server, trending):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m simrec", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--title", help="the title to recommend for, in jobs that answer one title")
    parser.add_argument("--top-n", type=int, help="number of results, in jobs that take it")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:26s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see 'list'")
    options = {name: value for name, value in (("title", args.title), ("top_n", args.top_n)) if value is not None}
    unknown = options.keys() - inspect.signature(jobs[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = (SparkSession.builder.appName(f"simrec-{args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate())
    result = jobs[args.job](spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
