"""Command line for the scheduled jobs, for ``spark-submit`` or ``python -m spendwise``.

Examples::

    spark-submit --py-files spendwise.zip -m spendwise refresh \\
        --raw s3a://bucket/raw --clean s3a://bucket/clean --marts s3a://bucket/marts
    python -m spendwise clean --raw /data/raw --clean /data/clean
    python -m spendwise clean --source files --raw /data/exports --clean /data/clean
    python -m spendwise marts --clean /data/clean --marts /data/marts --as-of 2024-01-01
    python -m spendwise incremental --raw /data/raw --table /data/clean_incremental
    python -m spendwise compact --clean /data/clean

Each command prints the job's summary table.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from spendwise.operators import cleaning
from spendwise.plans import jobs, maintenance
from spendwise.sources import tables


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    """Argument parser with one sub-command per scheduled job."""
    parser = argparse.ArgumentParser(prog="spendwise", description="Card spend analytics jobs.")
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="raw inputs -> clean tables")
    clean.add_argument("--raw", required=True)
    clean.add_argument("--clean", required=True)
    marts = sub.add_parser("marts", help="clean tables -> the five marts")
    marts.add_argument("--clean", required=True)
    marts.add_argument("--marts", required=True)
    marts.add_argument("--as-of", type=_date)
    marts.add_argument("--start-year", type=int)
    marts.add_argument("--years", type=int, default=0, help="years after the start year")
    refresh = sub.add_parser("refresh", help="clean tables, then marts if cleaning succeeds")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--clean", required=True)
    refresh.add_argument("--marts", required=True)
    refresh.add_argument("--as-of", type=_date)
    inc = sub.add_parser("incremental", help="load new purchase records, restartable")
    inc.add_argument("--raw", required=True)
    inc.add_argument("--table", required=True)
    for command in (clean, refresh):
        command.add_argument("--source", choices=["parquet", "files"], default="parquet",
                             help="files: three CSV files and the category JSON file")
    compact = sub.add_parser("compact", help="rewrite the clean transactions into fewer files")
    compact.add_argument("--clean", required=True)
    return parser


def run(spark: SparkSession, args: argparse.Namespace):
    """Run the job named by the parsed arguments and return its summary table."""
    if args.command == "clean":
        return jobs.build_clean_layer(spark, args.raw, args.clean, args.source)
    if args.command == "marts":
        if args.start_year is not None:
            return jobs.build_marts_for_period(spark, args.clean, args.marts, args.start_year,
                                               args.years, args.as_of)
        return jobs.build_marts(spark, args.clean, args.marts, args.as_of)
    if args.command == "refresh":
        return jobs.full_refresh(spark, args.raw, args.clean, args.marts, args.as_of, args.source)
    if args.command == "incremental":
        codes = cleaning.clean_mcc_codes(tables.mcc_code_documents(spark, args.raw))
        table = maintenance.incremental_clean_load(
            spark, tables.card_purchases(spark, args.raw), codes, args.table)
        return table.groupBy("year", "month").count()
    if args.command == "compact":
        return maintenance.compact_transactions(spark, args.clean)
    raise ValueError(args.command)


def main(argv: list[str] | None = None) -> None:
    """Parse ``argv``, run the job on the active Spark session and print its summary."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"spendwise-{args.command}").getOrCreate()
    run(spark, args).show(truncate=False)


if __name__ == "__main__":
    main()
