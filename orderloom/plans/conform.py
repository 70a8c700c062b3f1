"""The conform job: cast landing tables to typed tables and quarantine rows with missing keys."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from orderloom.concurrency import run_in_parallel
from orderloom.operators.conform import (
    get_conformed_rows,
    has_missing_key,
    get_quarantined_rows,
    cast_columns,
    with_quarantine_reason,
)
from orderloom.schema import TABLES, TableSpec
from orderloom.storage.logged_table import LOGGED_FORMATS
from orderloom.storage.scratch import scratch_scope
from orderloom.storage.table import StagedOverwrite, WriteId, sortable_splits
from orderloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class MissingColumnsError(ValueError):
    """A landing table is missing columns that must be cast or validated."""


def run_conform(
    warehouse: Warehouse,
    specs: Sequence[TableSpec] = TABLES,
    write_id: WriteId | None = None,
) -> None:
    """Quarantine each landing table's rows with missing keys, and overwrite its conformed table.

    Each landing table is read once, and no conformed table is overwritten until all quarantined
    rows are persisted. Every run appends to quarantine again, but a retry with the same
    ``write_id`` is idempotent and skips completed writes.

    Raises:
        MissingColumnsError: If a source is missing a typed or key column. Nothing is written.
    """
    spark = warehouse.spark
    landing_dfs = {spec: warehouse.landing(spec).read() for spec in specs}
    for spec, df in landing_dfs.items():
        if missing := {*spec.required_keys, *spec.typed_columns} - {
            *map(str.lower, df.columns)
        }:
            raise MissingColumnsError(
                f"{spec.name} has no column {', '.join(sorted(missing))}"
            )

    def stage_overwrite(spec: TableSpec) -> tuple[TableSpec, StagedOverwrite]:
        typed_df = cast_columns(landing_dfs[spec], spec)
        return spec, warehouse.conformed(spec).draft(
            typed_df, has_missing_key(spec), write_id
        )

    def quarantine_rejected(spec: TableSpec) -> None:
        _append_rejected(
            warehouse,
            spec,
            with_quarantine_reason(staged_writes[spec].set_aside, spec),
            write_id,
        )

    pending_specs = [
        spec for spec in specs if not warehouse.conformed(spec).has_taken(write_id)
    ]
    with scratch_scope(), sortable_splits(spark):
        staged_writes = dict(run_in_parallel(spark, stage_overwrite, pending_specs))
        run_in_parallel(spark, quarantine_rejected, staged_writes)
        run_in_parallel(spark, lambda staged: staged.commit(), staged_writes.values())


def quarantine(
    warehouse: Warehouse,
    spec: TableSpec,
    landing_df: DataFrame,
    write_id: WriteId | None = None,
) -> None:
    """Append rows missing a required key to quarantine, creating the table even if there are none.

    Raises:
        SchemaMismatchError: If the source's columns have changed. Existing rows are preserved.
    """
    _append_rejected(warehouse, spec, get_quarantined_rows(landing_df, spec), write_id)


def replace_conformed(
    warehouse: Warehouse,
    spec: TableSpec,
    landing_df: DataFrame,
    write_id: WriteId | None = None,
) -> None:
    """Overwrite a conformed table with the typed rows that have all required keys."""
    warehouse.conformed(spec).overwrite(get_conformed_rows(landing_df, spec), write_id)


def _append_rejected(
    warehouse: Warehouse,
    spec: TableSpec,
    rejected_df: DataFrame,
    write_id: WriteId | None,
) -> None:
    """Append rows to quarantine, counting them on write and rebalancing to avoid small files."""
    table = warehouse.quarantine(spec)
    observation = Observation()
    observed_df = rejected_df.hint("rebalance").observe(
        observation, count("*").alias("rows")
    )
    # Formats with their own transaction log silently skip repeated writes, so no count is observed.
    if table.append(observed_df, write_id) and table.format not in LOGGED_FORMATS:
        if row_count := observation.get["rows"]:
            logger.info(
                "Quarantined %d rows of %s: %s", row_count, spec.name, spec.reason
            )
