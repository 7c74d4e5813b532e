"""Command line: run one job, or the full layer refresh, under spark-submit.

    spark-submit --py-files cropflow.zip cropflow/__main__.py list
    spark-submit ... cropflow/__main__.py run yield_by_crop_region --data /data/crops --out /reports/crop_region
    spark-submit ... cropflow/__main__.py refresh --data /data/crops --root /layers \\
        --jdbc-url jdbc:postgresql://db/crops --jdbc-table gold --jdbc-user etl --jdbc-password-env GOLD_DB_PASSWORD

The session comes from spark-submit (master, memory, checkpoint folder);
nothing here overrides it.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

from cropflow import jobs


def job_names() -> list[str]:
    """Every job in :mod:`cropflow.jobs` that takes ``(spark, data_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and not name.endswith("_table"):
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cropflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=job_names())
    run.add_argument("--data", required=True, help="folder holding the observation tables")
    run.add_argument("--out", required=True, help="where to write the result (replaced)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    refresh = sub.add_parser("refresh", help="bronze, silver, gold, reports and the optional export")
    feed = refresh.add_mutually_exclusive_group(required=True)
    feed.add_argument("--data", help="folder holding the observation tables")
    feed.add_argument("--csv", help="headered CSV observation files to read instead")
    refresh.add_argument("--root", required=True, help="folder for the layers and reports")
    refresh.add_argument("--jdbc-url")
    refresh.add_argument("--jdbc-table")
    refresh.add_argument("--jdbc-user")
    refresh.add_argument("--jdbc-password-env", help="environment variable holding the password")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cropflow-{args.command}").getOrCreate()
    if args.command == "run":
        result = getattr(jobs, args.job)(spark, args.data)
        writer = result.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
        return 0

    from cropflow.plans.layers import LayerPaths
    from cropflow.plans.pipeline import JdbcTarget, full_layer_refresh
    from cropflow.schema import OBSERVATION_SCHEMA_DDL
    from cropflow.sources import csv_scan

    target = None
    if args.jdbc_url:
        password = os.environ.get(args.jdbc_password_env) if args.jdbc_password_env else None
        target = JdbcTarget(args.jdbc_url, args.jdbc_table or "gold", args.jdbc_user, password)
    raw = csv_scan(spark, args.csv, OBSERVATION_SCHEMA_DDL) if args.csv else jobs.observations_table(spark, args.data)
    full_layer_refresh(spark, raw, LayerPaths(args.root), target)
    return 0


if __name__ == "__main__":
    sys.exit(main())
