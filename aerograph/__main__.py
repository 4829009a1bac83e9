"""Run one job from the command line.

    python -m aerograph JOB FOLDER [--output PATH] [--show N] [--master URL]

JOB is the name of a job function in ``aerograph.plans`` (for example
``shortest_paths_from``); FOLDER holds the input tables.  With ``--output``
the result is written there as Parquet, otherwise its first rows are shown.
``python -m aerograph --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aerograph.plans import (estimate_jobs, feed_jobs, graph_jobs, history_jobs, path_jobs,
                             stream_jobs, structure_jobs, trip_jobs)

_MODULES = [graph_jobs, history_jobs, path_jobs, trip_jobs, structure_jobs, feed_jobs,
            estimate_jobs, stream_jobs]


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, folder)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aerograph", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as origin=10117; may be repeated")
    args = parser.parse_args(argv)
    catalogue = jobs()
    if args.list:
        print("\n".join(sorted(catalogue)))
        return 0
    if args.job not in catalogue or not args.folder:
        parser.error(f"give a job name ({len(catalogue)} known, see --list) and a folder")
    from aerograph.session import build_session
    spark = build_session(master=args.master)
    # Whole numbers become numbers; everything else stays text.
    given = dict(x.split("=", 1) for x in args.set)
    given = {k: int(v) if v.lstrip("-").isdigit() else v for k, v in given.items()}
    result = catalogue[args.job](spark, args.folder, **given)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
