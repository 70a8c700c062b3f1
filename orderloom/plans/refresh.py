"""A full refresh: ingest, conform and transform in order, resumable after a failure."""

import json
import logging
import uuid
from dataclasses import asdict, dataclass

from orderloom.functions.csv_text import RFC_4180, SINGLE_LINE, Dialect
from orderloom.plans.conform import run_conform
from orderloom.plans.ingest import resolve_loading_date, run_ingest
from orderloom.plans.transform import run_transform
from orderloom.storage import files
from orderloom.storage.table import WriteId
from orderloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class _RunConfig:
    """Parameters of a refresh run, persisted to ``_runs/<name>.json`` for retries."""

    name: str
    writer: str
    source_folder: str
    loading_date: str
    multi_line: bool


def run_refresh(
    warehouse: Warehouse,
    source_folder: str,
    loading_date: str | None = None,
    dialect: Dialect = SINGLE_LINE,
) -> list[str]:
    """Run ingest, conform and transform in order, stopping at the first failure.

    Returns the names of the jobs that ran.
    """
    latest_run = _load_latest_run(warehouse)
    name = f"{int(latest_run.name) + 1 if latest_run else 1:08d}"
    folder = files.qualify_path(warehouse.spark, source_folder)
    writer = f"refresh-{uuid.uuid4().hex}"
    run = _RunConfig(
        name, writer, folder, resolve_loading_date(loading_date), dialect.multi_line
    )
    files.create_text(
        warehouse.spark,
        f"{_get_run_log_path(warehouse)}/{name}.json",
        json.dumps(asdict(run)),
    )
    return _complete_run(warehouse, run)


def resume_refresh(warehouse: Warehouse) -> list[str]:
    """Resume the latest refresh from the job that failed.

    Completed jobs and the failed job's committed writes are skipped, so no row is quarantined
    twice. Returns the names of the jobs that ran, or an empty list if the refresh had succeeded.

    Raises:
        FileNotFoundError: If no refresh was ever started in this warehouse.
    """
    run = _load_latest_run(warehouse)
    if run is None:
        raise FileNotFoundError(f"No refresh has been started in {warehouse.root}")
    return _complete_run(warehouse, run)


def _complete_run(warehouse: Warehouse, run: _RunConfig) -> list[str]:
    write_id = WriteId(run.writer)
    dialect = RFC_4180 if run.multi_line else SINGLE_LINE
    jobs = {
        "ingest": lambda: run_ingest(
            warehouse, run.source_folder, run.loading_date, dialect
        ),
        "conform": lambda: run_conform(warehouse, write_id=write_id),
        "transform": lambda: run_transform(warehouse, write_id=write_id),
    }
    executed_jobs = []
    for name, job in jobs.items():
        marker = f"{_get_run_log_path(warehouse)}/{run.name}.{name}.done"
        if files.exists(warehouse.spark, marker):
            logger.info("Refresh %s has already finished %s", run.name, name)
            continue
        job()
        files.create_text(warehouse.spark, marker, "")
        executed_jobs.append(name)
    return executed_jobs


def _get_run_log_path(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/_runs"


def _load_latest_run(warehouse: Warehouse) -> _RunConfig | None:
    config_json = files.read_last_file(
        warehouse.spark, _get_run_log_path(warehouse), ".json"
    )
    return _RunConfig(**json.loads(config_json)) if config_json else None
