"""Run one job from the command line and write its result as Parquet.

    python -m entitrail group_jobs.group_shares /data/register /out/shares
    python -m entitrail pipeline_jobs.entity_sync_run /data/register /out/history --master local[8]

The job is ``<module>.<function>`` in ``entitrail.plans``; it receives the
session and the data folder.  The output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from entitrail.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="entitrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in entitrail.plans, e.g. group_jobs.group_shares")
    parser.add_argument("data_dir", help="folder holding the landed and stored tables as <name>.parquet")
    parser.add_argument("out", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]; the default comes from spark-submit")
    parser.add_argument("--folder", default=None, help="where a job that can resume keeps its tables, e.g. entity_sync_daily")
    args = parser.parse_args(argv)

    module, _, func = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"entitrail.plans.{module}"), func)
    spark = get_session(f"entitrail-{func}", args.master)
    resumed = {"folder": args.folder} if args.folder else {}
    job(spark, args.data_dir, **resumed).write.parquet(args.out)


if __name__ == "__main__":
    main()
