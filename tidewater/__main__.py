"""Run a job by name: ``python -m tidewater <job> <data_dir> [<output>]``.

Without an output folder the first rows are printed; with one the result is
written there as Parquet.  ``python -m tidewater --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from tidewater.plans import jobs
from tidewater.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewater")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None)
    parser.add_argument("--mode", default="errorifexists", help="write mode for the output")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = build_session(f"tidewater-{args.job}", master=args.master)
    result = table[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode(args.mode).parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
