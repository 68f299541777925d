"""Run one job from the command line and write its result as Parquet.

    python -m quarry list
    python -m quarry email_events_daily /data/raw /data/out/email_events_daily
    python -m quarry daily_mart_build /data/raw /data/warehouse

Jobs are the ``<name>_job(spark, data_dir)`` functions of ``quarry.plans``; the daily
build writes its own layers under the output folder.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys

import quarry.plans
from quarry.session import build_session


def jobs() -> dict:
    out = {}
    for mod in pkgutil.iter_modules(quarry.plans.__path__):
        module = importlib.import_module(f"quarry.plans.{mod.name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                out[attr[: -len("_job")]] = getattr(module, attr)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="output folder")
    parser.add_argument("--master", default=None, help="Spark master when no cluster session is configured")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available and args.job != "daily_mart_build":
        parser.error(f"unknown job {args.job}; try 'list'")
    if not args.data_dir or not args.output:
        parser.error("give the data folder and the output folder")
    spark = build_session(args.master) if args.master else build_session()
    if args.job == "daily_mart_build":
        from quarry.plans.mart import daily_mart_build

        daily_mart_build(spark, args.data_dir, args.output).show(truncate=False)
        return 0
    available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
