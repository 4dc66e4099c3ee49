"""Run one job over a data folder and write its result.

    python -m proxigrid detect_contacts /data/gps /data/out/contacts --checkpoint-dir hdfs:///shared/ck
    python -m proxigrid --list
"""

from __future__ import annotations

import argparse
import sys

from proxigrid.plans import analytics, archive, contacts, streams, tables, tracks, wire

MODULES = [contacts, tables, tracks, archive, wire, streams, analytics]


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for attr in sorted(dir(mod)):
            if attr.endswith("_job"):
                found[attr[: -len("_job")]] = getattr(mod, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="proxigrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--checkpoint-dir", help="shared folder for written tables (spark.checkpoint.dir)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name, fn in available.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    from proxigrid.session import build_session

    spark = build_session(f"proxigrid-{args.job}", args.checkpoint_dir or "") if args.checkpoint_dir else None
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"proxigrid-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
