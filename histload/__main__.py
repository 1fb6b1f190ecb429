"""Command line: run business dates against the lake tables.

    python -m histload run-date --feeds DIR --date 2024-04-01
    spark-submit histload/__main__.py run-date --feeds DIR --date 2024-04-01
    python -m histload catch-up --feeds DIR --through 2024-03-31

Both bring the transaction table, the type-2 account history and the account
snapshot up to a date: each runs the calendar's dates that its log lacks, in
order. ``--only`` runs one of the loads by itself.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from histload.plans import daily
from histload.plans.snapshot_load import SNAPSHOT_TABLE
from histload.sources.feeds import read_feed


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="histload", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name, date in (("run-date", "--date"), ("catch-up", "--through")):
        s = sub.add_parser(name)
        s.add_argument("--feeds", required=True, help="folder holding the four Parquet feeds")
        s.add_argument("--fact-table", default="stg_transactions")
        s.add_argument("--scd2-table", default="scd2_accounts")
        s.add_argument("--snapshot-table", default=SNAPSHOT_TABLE)
        s.add_argument("--format", default="parquet", help="format of new tables")
        s.add_argument("--location", help="folder for new tables; by default the warehouse")
        s.add_argument("--only", choices=daily.LOADS, help="run this load alone")
        s.add_argument(date, dest="date", required=True, type=dt.date.fromisoformat)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"histload {args.command}").getOrCreate()
    feeds = [read_feed(spark, args.feeds, n) for n in ("account_txns", "accounts", "account_extracts", "load_calendar")]
    loads = [args.only] if args.only else daily.LOADS
    daily.run_business_date(spark, args.date, *feeds, args.fact_table, args.scd2_table, args.snapshot_table, loads, args.format, args.location)


if __name__ == "__main__":
    main()
