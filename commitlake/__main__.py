"""Run one job from the command line.

    python -m commitlake commits.commit_metrics /data/commits --out /data/out/commit_metrics
    python -m commitlake pipeline.full_refresh_run /data/commits --show 10

The job is ``<module>.<function>`` of ``commitlake.plans``; it is called with the session and
the data directory. With ``--out`` the result is written as Parquet (the folder must not exist);
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"expected <module>.<job>, got {job!r}")
    module = importlib.import_module(f"commitlake.plans.{module_name}")
    try:
        return getattr(module, function_name)
    except AttributeError:
        raise SystemExit(f"no job {function_name!r} in commitlake.plans.{module_name}") from None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m commitlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<job> of commitlake.plans, e.g. commits.commit_metrics")
    parser.add_argument("data_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"commitlake {args.job}").getOrCreate()
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
