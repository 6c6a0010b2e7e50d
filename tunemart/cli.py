"""Command-line interface: `python -m tunemart <command>`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tunemart.config import Config
from tunemart.operators.constraints import ConstraintViolation
from tunemart.plans import jobs
from tunemart.registry import QUERIES
from tunemart.session import build_session
from tunemart.storage.table import TableNotFound
from tunemart.storage.warehouse import Warehouse
from tunemart.streaming import jobs as streams


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{_get_doc_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tunemart").setLevel(logging.INFO)
    spark = build_session(f"tunemart {args.command}")
    try:
        report = args.run(spark, args)
    except (ConstraintViolation, TableNotFound) as error:
        print(f"aborted: {error}", file=sys.stderr)
        return 1
    if args.output:
        report.write.parquet(args.output)
    else:
        ordered_report = (
            report if args.command == "sql" else report.orderBy(*report.columns)
        )
        ordered_report.show(args.show, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tunemart", description="A music warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(name: str, summary: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=100, help="rows to print otherwise"
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_job(name: str, job_func, *options: str) -> argparse.ArgumentParser:
        def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
            config = Config.from_toml(args.config)
            config = replace(config, strict=config.strict or args.strict)
            return job_func(
                spark, config, *(getattr(args, option) for option in options)
            )

        subparser = add_command(name, _get_doc_summary(job_func), run_job)
        subparser.add_argument(
            "--config", required=True, help="a TOML file like warehouse.example.toml"
        )
        subparser.add_argument(
            "--strict", action="store_true", help="abort at an invalid row"
        )
        return subparser

    add_job("reset", jobs.reset)
    add_job("load", jobs.load, "load_id").add_argument(
        "--load-id", help="makes a retry add nothing"
    )
    add_job("load-new", jobs.load_new)
    add_job("backfill", jobs.backfill)
    add_job("insert", jobs.insert, "load_id").add_argument(
        "--load-id", help="resumes a stopped run"
    )
    add_job("rebuild", jobs.rebuild)
    add_job("refresh", jobs.refresh)
    add_job("compact", jobs.compact)
    add_job("reconcile", jobs.reconcile)
    add_job("status", jobs.status)
    add_job("unused", jobs.unused)
    add_job("close-day", jobs.close_day, "day").add_argument(
        "day", type=date.fromisoformat
    )
    follow_parser = add_job("follow", streams.follow, "interval")
    live_parser = add_job("keep-live", streams.keep_live, "tables", "interval")
    live_parser.add_argument("tables", nargs="+", choices=streams.LIVE_TABLES)
    for stream_parser in (follow_parser, live_parser):
        stream_parser.add_argument(
            "--interval", help='keep running; like "1 minute" between batches'
        )
    sql_parser = add_job("sql", _run_sql, "statement", "database")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--database", default="tunemart", help="where to register the tables"
    )

    query_parser = add_command(
        "query",
        "Run a query by name.",
        lambda spark, args: QUERIES[args.name](spark, args.data),
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="a warehouse, or a folder of exported tables"
    )
    return parser


def _get_doc_summary(func) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _run_sql(
    spark: SparkSession, config: Config, statement: str, database: str
) -> DataFrame:
    """Run a Spark SQL query over the warehouse's tables."""
    Warehouse.open(spark, config).register(database)
    spark.catalog.setCurrentDatabase(database)
    return spark.sql(statement)
