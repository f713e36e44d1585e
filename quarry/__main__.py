"""Run one job over a folder of parquet tables and write its result as parquet.

    python -m quarry contention_summary --tables /data/tables --out /data/out/contention
    python -m quarry --list
"""

from __future__ import annotations

import argparse

from quarry.jobs import JOBS
from quarry.session import get_session, new_write


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--tables", help="folder holding <name>.parquet tables")
    parser.add_argument("--out", help="a new folder for the result (parquet)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a job option, e.g. --set subsystem=DB2A --set start='2026-10-01 00:00:00'")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}")
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    options = {}
    for item in args.set:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--set needs NAME=VALUE, got {item!r}")
        options[name] = int(value) if value.lstrip("-").isdigit() else value
    spark = get_session(app=f"quarry-{args.job}", master=args.master)
    new_write(JOBS[args.job](spark, args.tables, **options), args.out).parquet(args.out)


if __name__ == "__main__":
    main()
