"""Run one job and write its result as Parquet.

    python -m raterlens <job> <tables folder> <output folder>
    python -m raterlens --list
"""

from __future__ import annotations

import argparse

from raterlens.plans.catalog import jobs
from raterlens.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="raterlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    catalog = jobs()
    if args.list or not args.job:
        for name, fn in catalog.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in catalog or not args.tables or not args.output:
        parser.error("give a job from --list, a tables folder and an output folder")
    spark = build_session(master=args.master)
    catalog[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
