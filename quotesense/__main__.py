"""Run one job and write its result.

    spark-submit --py-files quotesense.zip -m quotesense run JOB DATA_DIR OUTPUT [--format parquet]
    python -m quotesense list

A streaming job with ``--folder`` keeps its checkpoint there and resumes from it when
it is run again.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quotesense.jobs import available_jobs
from quotesense.session import create_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="quotesense")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the stored tables")
    run.add_argument("output", help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    run.add_argument("--folder", help="streaming jobs: folder for checkpoint and state, to resume from")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    options = {"folder": args.folder} if args.folder else {}
    if options and "folder" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} is not a streaming job and takes no --folder")
    spark = create_session(app=f"quotesense-{args.job}")
    writer = jobs[args.job](spark, args.data_dir, **options).write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
