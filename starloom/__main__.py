"""Command line: load a warehouse, query it in SQL, store its report pack, or run any single job."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from pathlib import Path
from zipfile import BadZipFile

from pyspark.sql import DataFrame, SparkSession

from starloom.jobs import JOB_GROUPS, JOBS
from starloom.operators.constraints import ConstraintViolation
from starloom.plans.full_load import (
    load_archive,
    load_csv_export,
    build_load_report,
    load_warehouse,
)
from starloom.plans.scripts import run_script
from starloom.plans.warehouse import Warehouse
from starloom.reports.exports import store_report_pack
from starloom.schemas import DEFAULT_YEAR
from starloom.session import build_session
from starloom.sources.csv_exports import BadRecord
from starloom.sources.feeds import Feeds

PREVIEW_ROWS = 50


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--namespace", default="retail", help="name in Spark's catalog"
    )
    warehouse.add_argument(
        "--location", help="folder of the tables, if the catalog lacks the name"
    )

    load = subparsers.add_parser(
        "load", parents=[warehouse], help="reload a warehouse in full"
    )
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--zip", help="archive of the four CSV feeds")
    source.add_argument("--csv", help="folder of the four CSV feeds")
    source.add_argument("--staged", help="folder of the four staged Parquet tables")
    load.add_argument("--year", type=int, default=DEFAULT_YEAR)
    load.add_argument("--reset", action="store_true", help="drop existing regions too")
    load.add_argument(
        "--strict", action="store_true", help="refuse feeds that break any rule"
    )
    load.set_defaults(action=_load)

    sql = subparsers.add_parser(
        "sql", parents=[warehouse], help="run a SQL script on a warehouse"
    )
    sql.add_argument(
        "script", type=Path, help="file of statements that use the tables by name"
    )
    sql.set_defaults(action=_sql)

    pack = subparsers.add_parser(
        "pack", parents=[warehouse], help="store the standard reports"
    )
    pack.add_argument("target", help="folder for the stored reports")
    pack.set_defaults(action=_pack)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that `list` shows"
    )
    run.add_argument(
        "source", help="a warehouse's location, or a folder of staged tables"
    )
    run.add_argument(
        "--target", help="lasting folder for the tables that the job stores"
    )
    run.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    run.set_defaults(action=_run)

    subparsers.add_parser("list", help="list the jobs")
    return parser


def _preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.namespace, args.location)
    options = {"year": args.year, "reset": args.reset, "strict": args.strict}
    if args.zip:
        load_archive(args.zip, warehouse, **options)
    elif args.csv:
        load_csv_export(args.csv, warehouse, **options)
    else:
        load_warehouse(Feeds.in_folder(spark, args.staged), warehouse, **options)
    _preview(build_load_report(warehouse.star()))


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    session = spark.newSession()
    Warehouse.attach(session, args.namespace, args.location)
    for result_df in run_script(session, args.script.read_text(encoding="utf-8")):
        _preview(result_df)


def _pack(spark: SparkSession, args: argparse.Namespace) -> None:
    _preview(store_report_pack(spark, args.namespace, args.target, args.location))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"target": args.target} if args.target else {}
    result_df = JOBS[args.job](spark, args.source, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _preview(result_df)


def _list_jobs() -> None:
    for group, jobs in JOB_GROUPS.items():
        print(group)
        for job in jobs:
            summary = job.__doc__.splitlines()[0].replace("``", "")
            print(f"  {job.__name__:<30}{summary}")


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run" and args.target:
        if "target" not in inspect.signature(JOBS[args.job]).parameters:
            parser.error(f"{args.job} takes no --target")
    if args.command == "list":
        _list_jobs()
        return 0
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except (BadRecord, BadZipFile, ConstraintViolation, FileNotFoundError) as exc:
        print(f"{type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
