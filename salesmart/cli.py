"""Command-line entry point for the batch chains, for ``spark-submit``.

    spark-submit salesmart/cli.py nightly-refresh --tables hdfs:///in --out hdfs:///warehouse
    python -m salesmart.cli build-marts --tables /data/star --out /data/marts

``--tables`` is a folder with one Parquet table per name; ``--out`` is where the
chain writes its layers.  Settings such as ``spark.checkpoint.dir`` come from
the Spark configuration the job is submitted with.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from salesmart import jobs
from salesmart.plans import merge, refresh
from salesmart.schemas import STAGING
from salesmart.sources.tables import OUTPUT_DIR_SETTING, read_table


def _staging(spark: SparkSession, tables: str):
    return read_table(spark, tables, "sale_records", STAGING)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart")
    parser.add_argument("command", choices=["nightly-refresh", "end-to-end-refresh", "build-star", "build-marts",
                                            "merge-batch"])
    parser.add_argument("--tables", required=True, help="folder with one Parquet table per name")
    parser.add_argument("--out", required=True, help="folder the chain writes to")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName(f"salesmart {args.command}")
             .config("spark.ui.enabled", "false").getOrCreate())
    spark.conf.set(OUTPUT_DIR_SETTING, args.out)
    if args.command == "nightly-refresh":
        summary = refresh.nightly_refresh(spark, _staging(spark, args.tables), args.out)
    elif args.command == "end-to-end-refresh":
        summary = jobs.end_to_end_refresh(spark, args.tables)
    elif args.command == "build-star":
        refresh.write_star(_staging(spark, args.tables), f"{args.out}/star")
        summary = refresh.star_summary(spark, f"{args.out}/star")
    elif args.command == "build-marts":
        refresh.publish_marts(refresh.read_star(spark, args.tables), f"{args.out}/marts")
        summary = refresh.marts_summary(spark, f"{args.out}/marts")
    else:
        merge.merge_batch(spark, _staging(spark, args.tables), args.tables, f"{args.out}/star")
        summary = refresh.star_summary(spark, f"{args.out}/star")
    summary.show(truncate=False)


if __name__ == "__main__":
    main()
