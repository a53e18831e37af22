"""Load, check and query a sales warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from smelthouse.incremental.deliveries import FEEDS, merge_deliveries
from smelthouse.incremental.erasure import erase_customers
from smelthouse.incremental.late_customers import admit_late_customers
from smelthouse.incremental.monthly_refresh import refresh_from_deliveries
from smelthouse.jobs import JOBS, run_job
from smelthouse.landing.autoload import load_with_detected_layouts
from smelthouse.landing.ingest import LEDGER_TABLE, ingest_files
from smelthouse.plans.layers import read_stored_layer
from smelthouse.plans.loading import LoadError
from smelthouse.plans.refresh import DATA_LAYERS, refresh
from smelthouse.plans.star import StaleFactError
from smelthouse.quality.checks import Scope
from smelthouse.quality.publishing import publish_if_sound
from smelthouse.quality.suites import run_gold_suite, run_layer_suite
from smelthouse.reports import REPORTS, ReportContext
from smelthouse.schemas import CUSTOMER_DELIVERIES, ERASURE_REQUESTS, SOURCES
from smelthouse.session import build_session
from smelthouse.sources.extracts import find_extracts, open_extracts
from smelthouse.sources.tables import read_table
from smelthouse.sources.text_lines import read_landing_folder, read_lines
from smelthouse.storage.files import Location
from smelthouse.storage.table import TableNotFoundError
from smelthouse.storage.warehouse import Warehouse
from smelthouse.streaming.folders import STREAMS

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smelthouse").setLevel(logging.INFO)
    spark = spark or build_session(options.master)
    try:
        options.run(
            Warehouse(spark, options.warehouse, options.namespace_prefix), options
        )
    except (
        LoadError,
        PySparkException,
        StaleFactError,
        TableNotFoundError,
        ValueError,
    ) as error:
        log.error("stopped: %s", error)
        return 1
    return 0


def _init(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """create a namespace for each layer"""
    warehouse.create_namespaces()


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """reload bronze from CSV extracts, then silver, then gold"""
    layers = set(options.layer or DATA_LAYERS)
    sources = None
    if "bronze" in layers:
        found_paths = (
            find_extracts(warehouse.spark, options.extracts) if options.extracts else {}
        )
        paths = found_paths | dict(options.extract)
        if missing := SOURCES.keys() - paths.keys():
            raise ValueError(f"found no extract for {', '.join(sorted(missing))}")
        if options.detect:
            _show(
                load_with_detected_layouts(
                    warehouse, read_lines(warehouse.spark, paths)
                ),
                options,
            )
            layers.remove("bronze")
        else:
            sources = open_extracts(warehouse.spark, paths)
    if layers:
        report = refresh(
            warehouse,
            sources,
            layers,
            run_date=options.run_date,
            strict_dates=options.strict_dates,
            run_id=options.run_id,
            track_keys=options.key_changes,
        )
        _show(report.to_frame().orderBy("layer", "table_name"), options)


def _publish(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """rebuild gold from silver in staging, and publish it unless quality checks regress"""
    if not publish_if_sound(warehouse, read_stored_layer(warehouse, "silver")):
        raise ValueError("the new star was refused; audit.candidate_checks says why")


def _merge(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """merge incremental CRM batches into silver only"""
    batches = _read_incremental_batches(warehouse.spark, options.deliveries)
    merge_deliveries(warehouse, read_stored_layer(warehouse, "bronze"), batches)
    log.info("merged %s", ", ".join(batches))


def _update(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """apply incremental CRM batches to bronze, silver and gold, preserving existing keys"""
    refresh_from_deliveries(
        warehouse, _read_incremental_batches(warehouse.spark, options.deliveries)
    )


def _read_incremental_batches(
    spark: SparkSession, batch_dir: str
) -> dict[str, DataFrame]:
    feed_names = [
        name
        for name in FEEDS
        if Location(spark, f"{batch_dir}/{name}.parquet").exists()
    ]
    if not feed_names:
        raise ValueError(f"{batch_dir} holds none of {', '.join(FEEDS)}")
    return {name: read_table(spark, batch_dir, name) for name in feed_names}


def _erase(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """erase the listed customers from every layer; superseded folders must be deleted manually"""
    requests = read_table(warehouse.spark, options.requests, ERASURE_REQUESTS)
    _show(erase_customers(warehouse, requests).orderBy("layer", "table_name"), options)


def _admit(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """add late-arriving customers to gold, preserving existing keys, and repair their fact rows"""
    batches = read_table(warehouse.spark, options.deliveries, CUSTOMER_DELIVERIES)
    _show(
        admit_late_customers(
            warehouse, read_stored_layer(warehouse, "silver"), batches
        ),
        options,
    )


def _ingest(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """append new files from a landing folder to bronze"""
    ingest_files(warehouse, read_landing_folder(warehouse.spark, options.landing))
    _show(warehouse.read("audit", LEDGER_TABLE), options)


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """run a streaming query that updates tables as files arrive in a folder"""
    query = STREAMS[options.name](warehouse, options.folder)
    try:
        if options.once:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _check(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """run the data quality checks and store the results in the audit namespace"""
    silver = read_stored_layer(warehouse, "silver")
    for layer in options.layer or DATA_LAYERS:
        scope = Scope(
            {layer: read_stored_layer(warehouse, layer)}, silver, options.run_date
        )
        results = (
            run_gold_suite(warehouse)
            if layer == "gold"
            else run_layer_suite(warehouse, scope)
        )
        print(f"Checks of {layer}")
        _show(results.orderBy("passed", "check_name"), options)


def _report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """compute a report or a model's predictions from the stored tables"""
    _write_or_show(
        REPORTS[options.name](ReportContext(warehouse, options.run_date)), options
    )


def _job(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """run one job directly on a folder of Parquet source tables"""
    _write_or_show(
        run_job(options.name, warehouse, options.data, options.run_date), options
    )


def _sql(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """run a Spark SQL query on the stored tables, such as gold.fact_sales"""
    warehouse.attach()
    _write_or_show(warehouse.spark.sql(options.query), options)


def _superseded(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """list the folders of earlier loads, which can be deleted once no query is reading them"""
    for table in warehouse.stored_tables().values():
        for folder in table.superseded_folders():
            print(folder)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df, options)


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=False)


def _parse_table_and_path(text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in SOURCES or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(SOURCES)}"
        )
    return table, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smelthouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the stored tables"
        )
        subparser.add_argument(
            "--namespace-prefix", default="", help="for sharing a catalog"
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
        return subparser

    add_command("init", _init)
    load = add_command("load", _load)
    load.add_argument(
        "--extracts", help="folder with crm/<table>.csv and erp/<table>.csv"
    )
    load.add_argument(
        "--extract",
        action="append",
        default=[],
        type=_parse_table_and_path,
        metavar="TABLE=PATH",
    )
    load.add_argument(
        "--detect", action="store_true", help="detect the layout of the extracts"
    )
    load.add_argument(
        "--strict-dates", action="store_true", help="fail on impossible dates"
    )
    load.add_argument("--run-id", help="resume the stopped run of this name")
    load.add_argument(
        "--key-changes", action="store_true", help="store audit.key_changes"
    )
    add_command("publish", _publish)
    for name, handler in {"merge": _merge, "update": _update, "admit": _admit}.items():
        add_command(name, handler).add_argument(
            "deliveries", help="folder with <table>.parquet"
        )
    add_command("erase", _erase).add_argument(
        "requests", help="folder with erasure_requests.parquet"
    )
    add_command("ingest", _ingest).add_argument(
        "landing", help="folder with <table>/.../<file>.csv"
    )
    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "folder", help="the landing folder, or one with <table>/<file>.parquet"
    )
    stream.add_argument(
        "--once", action="store_true", help="stop when all files are loaded"
    )
    check = add_command("check", _check)
    report = add_command("report", _report)
    sql = add_command("sql", _sql)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    sql.add_argument("query")
    job = add_command("job", _job)
    job.add_argument("name", choices=JOBS, metavar="name", help=", ".join(JOBS))
    job.add_argument("data", help="folder with <table>.parquet")
    add_command("superseded", _superseded)

    for layer_parser in (load, check):
        layer_parser.add_argument(
            "--layer", action="append", choices=DATA_LAYERS, help="default: all"
        )
    for run_date_parser in (load, check, report, job):
        run_date_parser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for output_parser in (report, sql, job):
        output_parser.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
    return parser
