"""Command-line interface. Run `python -m marketlens <command>`, or spark-submit this file."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.dates import Period
from marketlens.jobs import audit, ingest, publishing
from marketlens.jobs.rebuild import RebuildPipeline, RebuildError
from marketlens.jobs.scenario import run_scenario
from marketlens.operators.media import MEDIA_PERIOD
from marketlens.operators.scenarios import PRESETS, SCENARIO_PERIOD
from marketlens.operators.warehouse import CALENDAR_PERIOD
from marketlens.plans import (
    attribution,
    audits,
    deliveries,
    finance,
    media,
    products,
    profiles,
    reviews,
    scenarios,
    streams,
    warehouse,
)
from marketlens.session import build_session
from marketlens.sources.database import Database
from marketlens.sources.exports import ExportFolder
from marketlens.sources.formats import get_file_format
from marketlens.sources.store import TableStore
from marketlens.sources.tables import DataFolder

log = logging.getLogger(__name__)

RAW = "raw"
WAREHOUSE = "dwh"
AUDIT = "audit"
LATEST = "latest"

_QUERY_MODULES = (
    warehouse,
    profiles,
    products,
    media,
    attribution,
    finance,
    scenarios,
    reviews,
    audits,
    deliveries,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketlens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.set)
    )
    try:
        args.run(spark, args)
    except RebuildError:
        log.exception("the rebuild failed; give its --run-id to resume it")
        return 1
    return 0


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    overrides = dict(args.file)
    manifest = [
        replace(e, file_name=overrides.get(e.table, e.file_name))
        for e in ingest.MANIFEST
    ]
    stores = _store(spark, args, RAW), _store(spark, args, WAREHOUSE)
    data = DataFolder(spark, args.data)
    periods = {"media_period": Period(*args.period), "calendar": Period(*args.calendar)}
    RebuildPipeline(args.exports, data, *stores, manifest, **periods).run(args.run_id)


def _scenario(spark: SparkSession, args: argparse.Namespace) -> None:
    raw = _store(spark, args, RAW)
    latest = ExportFolder(spark, f"{args.root}/{LATEST}")
    data = DataFolder(spark, args.data)
    tables = {name: raw[name] for name in raw.names()}
    tables.update({name: data[name] for name in ("media_feed", "channel_params")})
    enriched_df = (
        _store(spark, args, WAREHOUSE)["products_enriched"] if args.completed else None
    )
    run_scenario(
        latest, tables, args.preset, args.run_folder, Period(*args.period), enriched_df
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _store(spark, args, WAREHOUSE)
    tables = {name: store[table] for name, table in publishing.ANALYSIS_EXPORTS.items()}
    publishing.export_tables(ExportFolder(spark, args.folder), tables)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _store(spark, args, WAREHOUSE)
    publishing.publish_tables(
        Database(args.url), {name: store[name] for name in publishing.BOOKS}
    )


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse_store = _store(spark, args, WAREHOUSE)
    audit_store = _store(spark, args, AUDIT)
    fact_tables = ("fact_financials", "fact_marketing_daily", "fact_orders")
    audit.take_snapshots(audit_store, *(warehouse_store[name] for name in fact_tables))
    audit.judge(audit_store).show(truncate=False)
    audit.run_plausibility_audits(audit_store).show(truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    for namespace in (RAW, WAREHOUSE, AUDIT):
        _store(spark, args, namespace).register()
    if audit.BOOKS in (audit_store := _store(spark, args, AUDIT)):
        audit.judge(audit_store)
        audit.run_plausibility_audits(audit_store)
    _output_result(spark.sql(args.text), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_named_queries()[args.name]
    accepts_store_dir = "store_dir" in inspect.signature(query).parameters
    options = {"store_dir": args.store} if accepts_store_dir else {}
    _output_result(query(spark, args.data, **options), args)


def _store(spark: SparkSession, args: argparse.Namespace, namespace: str) -> TableStore:
    return TableStore(spark, f"{args.root}/{namespace}")


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        get_file_format(args.format).write(df, args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    root, data, output = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    root.add_argument(
        "--root", required=True, help="folder that holds the stored tables"
    )
    data.add_argument(
        "--data", required=True, help="folder of input tables, as <name>.parquet"
    )
    output.add_argument("--rows", type=int, default=20, help="rows to show")
    output.add_argument(
        "--output", help="new folder to write the whole result to instead"
    )
    output.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )

    parser = argparse.ArgumentParser(prog="marketlens")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("SETTING", "VALUE"),
        help="a Spark setting, which also overrides the recommended ones",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_period_option(
        subparser: argparse.ArgumentParser, flag: str, default: Period, summary: str
    ) -> None:
        subparser.add_argument(
            flag,
            nargs=2,
            type=date.fromisoformat,
            default=(default.start, default.end),
            metavar=("FIRST", "LAST"),
            help=f"{summary} (default: {default.start} {default.end})",
        )

    rebuild = add_command(
        "rebuild", _rebuild, "rebuild all tables from CSV exports", root, data
    )
    rebuild.add_argument(
        "--exports", required=True, help="folder of the shop's CSV exports"
    )
    rebuild.add_argument(
        "--run-id", help="name of this run; repeat it to resume after a stop"
    )
    rebuild.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="read a raw table from a file of another name",
    )
    add_period_option(
        rebuild, "--period", MEDIA_PERIOD, "the days whose advertising is booked"
    )
    add_period_option(
        rebuild, "--calendar", CALENDAR_PERIOD, "the days of the date dimension"
    )

    scenario = add_command(
        "scenario", _scenario, "replay the orders under a preset", root, data
    )
    scenario.add_argument("preset", choices=[preset.name for preset in PRESETS])
    scenario.add_argument("run_folder", help="new folder for this run's CSV exports")
    scenario.add_argument(
        "--completed", action="store_true", help="cost by the enriched products"
    )
    add_period_option(scenario, "--period", SCENARIO_PERIOD, "the days to replay")

    export = add_command(
        "export", _export, "export the warehouse as CSV to fixed paths", root
    )
    export.add_argument("folder", help="the analysis folder")
    publish = add_command("publish", _publish, "publish the books to a database", root)
    publish.add_argument("url", help="the database's JDBC URL")

    add_command("audit", _audit, "freeze the stored books and audit them", root)
    add_command(
        "sql", _sql, "run SQL over the stored tables", root, output
    ).add_argument("text")
    add_command("list", None, "list the ready-made queries")

    query = add_command("query", _query, "run a ready-made query", data, output)
    query.add_argument("name", choices=get_named_queries(), metavar="name")
    query.add_argument(
        "--store", help="folder for the tables that the query stores, if any"
    )
    return parser


if __name__ == "__main__":
    sys.exit(main())
