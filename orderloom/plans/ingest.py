"""The ingest job: load a folder of CSV sources into landing tables with string columns."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from orderloom.concurrency import run_in_parallel
from orderloom.functions.csv_text import SINGLE_LINE, Dialect
from orderloom.operators.conform import with_loading_date
from orderloom.sources.csv_folder import find_sources, read_source
from orderloom.storage.scratch import scratch_scope
from orderloom.storage.warehouse import Layer, Warehouse

logger = logging.getLogger(__name__)


def run_ingest(
    warehouse: Warehouse,
    source_folder: str,
    loading_date: str | None = None,
    dialect: Dialect = SINGLE_LINE,
) -> list[str]:
    """Overwrite one landing table per source, including any extra sources.

    Returns the table paths. Any reader of those paths sees only the rows from this run.

    Raises:
        MissingSourcesError: If a required source is missing. Raised before anything is written.
    """
    spark = warehouse.spark
    sources = find_sources(spark, source_folder, warehouse.prefix)
    with scratch_scope():
        dfs = run_in_parallel(
            spark, lambda path: read_source(spark, path, dialect), sources.values()
        )
        return land_sources(
            warehouse, dict(zip(sources, dfs, strict=True)), loading_date
        )


def land_sources(
    warehouse: Warehouse,
    sources: Mapping[str, DataFrame],
    loading_date: str | None = None,
) -> list[str]:
    """Overwrite the named landing tables using a shared loading date and return their paths."""
    resolved_date = resolve_loading_date(loading_date)

    def land_source(name: str) -> str:
        table = warehouse.table(Layer.LANDING, name)
        table.overwrite(with_loading_date(sources[name], resolved_date))
        logger.info("Landed %s", table.path)
        return table.path

    return run_in_parallel(warehouse.spark, land_source, sources)


def resolve_loading_date(loading_date: str | None) -> str:
    """Return the date as yyyy-MM-dd, defaulting to today. Raise ValueError for a non-ISO date."""
    return (
        date.fromisoformat(loading_date) if loading_date else date.today()
    ).isoformat()
