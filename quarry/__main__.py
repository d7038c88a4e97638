"""Run one job by name.

    python -m quarry JOB DATA_DIR [--show N] [--write PATH] [--master local[*]]
    python -m quarry --list

Without ``--master`` the job uses the session of ``spark-submit`` or the
environment; ``--write`` saves the result as Parquet, ``--show`` prints rows.
``--out-dir``, ``--model-dir`` and ``--store`` name the folders for the tables
that a job writes, for the saved model and of an existing file store.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from quarry.jobs import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quarry", description="Run one quarry job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--write", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master, for example local[*]")
    parser.add_argument("--out-dir", help="folder for the tables that the job writes")
    parser.add_argument("--model-dir", help="folder of the saved model")
    parser.add_argument("--store", help="folder of an existing file store to serve from")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    folders = {k: getattr(args, k) for k in ("out_dir", "model_dir", "store") if getattr(args, k)}
    if unknown := folders.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    builder = SparkSession.builder.appName(f"quarry {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **folders)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
