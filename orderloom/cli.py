"""Run the warehouse jobs and reports.

Cluster settings, the catalog and storage credentials come from the Spark configuration.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import queries as analytics
from orderloom.functions.csv_text import RFC_4180, SINGLE_LINE
from orderloom.models import queries as models
from orderloom.plans import contents, deliveries, updates
from orderloom.plans.addresses import store_address_history
from orderloom.plans.changes import report_changes
from orderloom.plans.clean_star import run_clean_star
from orderloom.plans.conform import run_conform
from orderloom.plans.erasure import run_erasure
from orderloom.plans.ingest import run_ingest
from orderloom.plans.refresh import resume_refresh, run_refresh
from orderloom.plans.release import run_release
from orderloom.plans.star import ITEM_FACTS, ORDER_FACTS
from orderloom.plans.transform import register_star_table, restore_names, run_transform
from orderloom.quality import queries as quality
from orderloom.schema import ORDERS
from orderloom.sources import queries as sources
from orderloom.sources.exports import ORDER_UPDATES, SOURCE_FILES, get_raw_export
from orderloom.storage.catalog import CATALOG_SETTING
from orderloom.storage.warehouse import SETTINGS, Layer, Warehouse
from orderloom.streaming.files import start_landing
from orderloom.streaming.orders import start_daily_counts, start_latest_state
from orderloom.streaming.tables import start_conforming

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (sources, quality, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Failures exit with a non-zero status so that schedulers can detect them."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)

    builder = SparkSession.builder.appName("orderloom")
    if catalog := args.pop("catalog", None):
        builder = builder.config(CATALOG_SETTING, catalog)
    spark = builder.getOrCreate()
    command = args.pop("command")
    if command is _report:
        _report(spark, **args)
    else:
        settings = {name: args.pop(name) for name in SETTINGS}
        command(Warehouse.from_conf(spark, **settings), **args)


def _land_deliveries(
    warehouse: Warehouse, exports: str, loading_date: str | None
) -> None:
    """Ingest complete deliveries from an archive and record rejection reasons for the rest."""
    deliveries.land_deliveries(
        warehouse, SOURCE_FILES.read(warehouse.spark, exports), loading_date
    )


def _backfill(warehouse: Warehouse, exports: str, loading_date: str | None) -> None:
    """Rebuild the order fact table from the complete deliveries in an archive."""
    archive = SOURCE_FILES.read(warehouse.spark, exports)
    deliveries.backfill_order_facts(warehouse, archive, loading_date)
    register_star_table(warehouse.star(ORDER_FACTS.name))


def _update(warehouse: Warehouse, exports: str) -> None:
    """Merge order updates into the conformed orders and both fact tables."""
    updates.update_facts(warehouse, ORDER_UPDATES.read(warehouse.spark, exports))


def _history(warehouse: Warehouse, exports: str) -> None:
    """Rebuild the order status history from all order updates."""
    updates.store_status_history(
        warehouse, ORDER_UPDATES.read(warehouse.spark, exports)
    )


def _merge_deliveries(
    warehouse: Warehouse, exports: str, loading_date: str | None
) -> None:
    """Merge an archive's orders, items and products into the existing tables and item facts."""
    archive = SOURCE_FILES.read(warehouse.spark, exports)
    deliveries.merge_deliveries(warehouse, archive, loading_date)


def _changes(warehouse: Warehouse, earlier_root: str) -> None:
    """Diff the fact tables against an earlier warehouse and write the changes per order."""
    report_changes(warehouse, replace(warehouse, root=earlier_root))


def _erase(warehouse: Warehouse, cutoff: date) -> None:
    """Erase buyers whose last purchase predates the cutoff and list directories left to delete."""
    for folder in run_erasure(warehouse, cutoff):
        print(folder)


def _stream_files(warehouse: Warehouse, exports: str, interval: str | None) -> None:
    """Ingest delivered CSV files as they arrive."""
    stream_df = SOURCE_FILES.stream(warehouse.spark, exports)
    start_landing(warehouse, stream_df, interval).awaitTermination()


def _stream_facts(warehouse: Warehouse, exports: str, interval: str | None) -> None:
    """Conform streaming orders, items, reviews and payments, and update both fact tables."""
    streams = {
        spec: get_raw_export(spec).stream(warehouse.spark, exports)
        for spec in ORDER_FACTS.inputs
    }
    facts = (ITEM_FACTS, ORDER_FACTS)
    start_conforming(warehouse, streams, facts, interval=interval).awaitTermination()


def _stream_updates(warehouse: Warehouse, exports: str, interval: str | None) -> None:
    """Maintain the latest state of each order from the update stream."""
    stream_df = ORDER_UPDATES.stream(warehouse.spark, exports)
    start_latest_state(warehouse, stream_df, interval).awaitTermination()


def _stream_counts(warehouse: Warehouse, exports: str, interval: str | None) -> None:
    """Maintain order counts by purchase date and status from the order stream."""
    stream_df = get_raw_export(ORDERS).stream(warehouse.spark, exports)
    start_daily_counts(warehouse, stream_df, interval).awaitTermination()


def _status(warehouse: Warehouse) -> None:
    """Show the row count of every stored table."""
    counts = contents.count_table_rows(warehouse).orderBy("layer", "table_name")
    for layer, table_name, row_count in counts.collect():
        print(f"{layer:<12}{table_name:<40}{row_count:>16,}")


def _compact(warehouse: Warehouse) -> None:
    """Compact every table, choosing the number of key ranges based on table size."""
    for layer in Layer:
        for table in warehouse.stored_tables(layer).values():
            table.compact()


def _unused(warehouse: Warehouse) -> None:
    """List directories from superseded or failed writes, safe to delete when no job is running."""
    for layer in Layer:
        for table in warehouse.stored_tables(layer).values():
            for folder in table.unused_folders():
                print(folder)


def _report(
    spark: SparkSession, name: str, data_dir: str, output: str | None, **options
) -> None:
    """Run a report, an audit or a model."""
    result = REPORTS[name](spark, data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    storage, source, exports, loading_date, interval, baseline, retention = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    for name in SETTINGS:
        storage.add_argument(
            f"--{name}", help=f"overrides the setting spark.orderloom.{name}"
        )
    storage.add_argument(
        "--catalog",
        choices=["hive", "in-memory"],
        help="with hive, names outlive the job",
    )
    baseline.add_argument("earlier_root", help="the root of the earlier warehouse")
    retention.add_argument("cutoff", type=date.fromisoformat, help="yyyy-MM-dd, in UTC")
    source.add_argument("source_folder", help="a folder with the nine CSV exports")
    source.add_argument(
        "--multi-line",
        dest="dialect",
        action="store_const",
        const=RFC_4180,
        default=SINGLE_LINE,
        help="read by RFC 4180, so that values may hold line breaks and doubled quotes",
    )
    exports.add_argument("exports", help="a folder of Parquet exports")
    loading_date.add_argument("--loading-date", help="yyyy-MM-dd, by default today")
    interval.add_argument(
        "--interval", help='keep running, with a batch every e.g. "5 minutes"'
    )
    jobs = {
        "refresh": (run_refresh, source, loading_date),
        "resume": (resume_refresh,),
        "ingest": (run_ingest, source, loading_date),
        "conform": (run_conform,),
        "transform": (run_transform,),
        "update": (_update, exports),
        "history": (_history, exports),
        "register": (restore_names,),
        "clean-star": (run_clean_star,),
        "address-history": (store_address_history,),
        "changes": (_changes, baseline),
        "release": (run_release,),
        "erase": (_erase, retention),
        "land-deliveries": (_land_deliveries, exports, loading_date),
        "merge-deliveries": (_merge_deliveries, exports, loading_date),
        "backfill": (_backfill, exports, loading_date),
        "stream-files": (_stream_files, exports, interval),
        "stream-facts": (_stream_facts, exports, interval),
        "stream-updates": (_stream_updates, exports, interval),
        "stream-counts": (_stream_counts, exports, interval),
        "status": (_status,),
        "compact": (_compact,),
        "unused": (_unused,),
    }

    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, *parents) in jobs.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), parents=[*parents, storage]
        )
        subparser.set_defaults(command=job)
    _add_report_commands(
        subparsers.add_parser("report", help=_get_docstring_summary(_report))
    )
    return parser


def _add_report_commands(parser: argparse.ArgumentParser) -> None:
    """Add a subcommand for each report. Parameters after ``data_dir`` are parsed as dates."""
    parser.set_defaults(command=_report)
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="name")
    for name, report in REPORTS.items():
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(report))
        subparser.add_argument(
            "data_dir", help="a warehouse root or a folder of Parquet exports"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else its top is shown"
        )
        for param in list(inspect.signature(report).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=date.fromisoformat,
                default=param.default,
                help="by default %(default)s",
            )


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
