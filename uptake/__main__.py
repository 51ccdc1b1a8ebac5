"""Run one job from the command line.

    python -m uptake JOB TABLES_DIR [--output DIR] [--master URL] [--show N]

JOB is a job name such as ``cumulative_by_industry`` or ``summary_statistics``
(``python -m uptake --list`` prints them). The result is written as a new
Parquet snapshot under ``--output`` when given, otherwise its first rows are
shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    from uptake.plans import (
        adoption_jobs,
        code_jobs,
        detection_jobs,
        estimate_jobs,
        evaluation_jobs,
        export_jobs,
        comparison_jobs,
        insight_jobs,
        report_jobs,
        stream_jobs,
    )
    found = {}
    for module in [adoption_jobs, code_jobs, detection_jobs, evaluation_jobs, export_jobs,
                   comparison_jobs, estimate_jobs, insight_jobs, report_jobs, stream_jobs]:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "tables_dir"]
                    and str(sig.return_annotation) == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m uptake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output", help="folder for the result snapshot")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit on a cluster")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.tables_dir:
        parser.error("JOB and TABLES_DIR are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from uptake.session import build_session
    spark = build_session(f"uptake-{args.job}", master=args.master)
    result = available[args.job](spark, args.tables_dir)
    if args.output:
        from uptake.sources.sinks import write_snapshot
        print(write_snapshot(result, args.output))
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
