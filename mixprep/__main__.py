"""Command line: run the whole preparation job.

    python -m mixprep --input /data/raw --output /data/out/fact_tables

``--input`` is the folder holding ``<table>.parquet`` for every raw table;
``--output`` receives both fact tables. ``--feeds`` names a JSON file that declares
further activity feeds, such as::

    [{"name": "print", "source": "/data/raw/print.parquet", "level": "market", "touchpoint": "print"}]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from mixprep.plans.job import build_fact_tables
from mixprep.settings import Rules, read_feeds
from mixprep.sources import TableCatalog
from mixprep.sources.sink import sink_report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mixprep", description="Build touchpoint_facts and sell_out_own.")
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet for every raw table")
    parser.add_argument("--output", required=True, help="folder that receives both fact tables")
    parser.add_argument("--format", default="parquet", help="storage format of the raw tables (parquet or csv)")
    parser.add_argument("--feeds", help="JSON file that declares further activity feeds")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("mixprep").getOrCreate()
    build_fact_tables(spark, TableCatalog.from_folder(args.input, fmt=args.format), args.output, Rules(added_feeds=read_feeds(args.feeds) if args.feeds else ()))
    for row in sink_report(spark, args.output).collect():
        print(f"{row.table_name}: {row.row_count} rows, value sum {row.value_sum}")


if __name__ == "__main__":
    main()
