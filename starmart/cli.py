"""Command-line entry point for the publishing jobs.

    spark-submit --py-files starmart.zip starmart/cli.py load    --input '/landing/sales/*.csv' --store /warehouse/sales
    spark-submit --py-files starmart.zip starmart/cli.py model   --store /warehouse/sales
    spark-submit --py-files starmart.zip starmart/cli.py report  --store /warehouse/sales [--reports /warehouse/reports]
    spark-submit --py-files starmart.zip starmart/cli.py refresh --input '/landing/sales/*.csv' --store /warehouse/sales

(or ``python -m starmart.cli ...`` on one machine). Each job reads the previous one's written
tables from the store and prints the tables it wrote with their row counts.
The session comes from ``spark-submit`` or the environment.

A store is a folder or, written ``env:NAME``, the database whose address, user and
password are in the environment variables NAME_URL, NAME_USER and NAME_PASSWORD.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from starmart.plans.jobs import (
    MODELLED_STAR,
    build_sales_marts_job,
    load_sales_files_job,
    refresh_sales_marts_job,
)
from starmart.plans.staging import STAGING_TABLE
from starmart.plans.star import HASHED_DIMENSIONS, build_star_schema_job
from starmart.sources.csv import read_csv_text
from starmart.sources.jdbc import JdbcConnection, JdbcStore
from starmart.sources.store import FolderStore


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description="Star-schema ETL and sales marts on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)
    load = jobs.add_parser("load", help="stage raw CSV extract files into the staging table")
    load.add_argument("--input", required=True, help="CSV files or folder of the raw extract")
    load.add_argument("--store", required=True, help="folder or database (env:NAME) of the published tables")
    model = jobs.add_parser("model", help="build the star schema from the staging table")
    model.add_argument("--store", required=True)
    report = jobs.add_parser("report", help="build the six sales marts from the star schema")
    report.add_argument("--store", required=True)
    report.add_argument("--reports", help="folder or database for the marts (default: the store)")
    refresh = jobs.add_parser("refresh", help="load, model and report in order")
    refresh.add_argument("--input", required=True)
    refresh.add_argument("--store", required=True)
    return parser


def open_store(spark: SparkSession, place: str, connections: int = 16) -> FolderStore | JdbcStore:
    """The store at ``place``; a database is read and written over at most ``connections`` at a time."""
    if not place.startswith("env:"):
        return FolderStore(spark, place)
    keys = {name: key for name, (key, _) in HASHED_DIMENSIONS.items()} | {"fact_sales": "customer_key"}
    conn = JdbcConnection.from_env(place.removeprefix("env:"))
    return JdbcStore(spark, conn, num_partitions=connections, hash_keys=keys)


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Run one job and return its ``table_name``/``row_count`` report."""
    args = _parser().parse_args(argv)
    store = open_store(spark, args.store)
    if args.job == "load":
        load_sales_files_job(spark, args.input, store)
        return store.count(STAGING_TABLE)
    if args.job == "model":
        return build_star_schema_job(store)
    if args.job == "report":
        star = {role: store.read(name) for role, name in MODELLED_STAR.items()}
        target = open_store(spark, args.reports) if args.reports else store
        return build_sales_marts_job(star, target)
    return refresh_sales_marts_job(read_csv_text(spark, args.input), store)


def main(argv: list[str] | None = None) -> None:
    """Run the job named on the command line and print its row counts."""
    spark = SparkSession.builder.appName("starmart").getOrCreate()
    for row in run(spark, sys.argv[1:] if argv is None else argv).collect():
        print(f"{row['table_name']}: {row['row_count']} rows")


if __name__ == "__main__":
    main()
