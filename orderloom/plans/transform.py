"""Transform job: build the star schema from conformed tables and register it in the catalog."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderloom.concurrency import run_in_parallel
from orderloom.operators.skew import is_broadcastable
from orderloom.plans.star import STAR_TABLES, StarTable
from orderloom.schema import ITEMS, PRODUCTS, TableSpec
from orderloom.storage.catalog import register_external, warn_if_catalog_is_ephemeral
from orderloom.storage.scratch import materialize, scratch_scope
from orderloom.storage.table import Table, WriteId
from orderloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_transform(
    warehouse: Warehouse,
    tables: Sequence[StarTable] = STAR_TABLES,
    write_id: WriteId | None = None,
) -> list[str]:
    """Rebuild the star tables from the conformed layer and register them.

    Returns their catalog names. A retry with the same ``write_id`` skips completed writes.
    """

    def rebuild_table(table: StarTable) -> str:
        target = warehouse.star(table.name)
        if not target.has_taken(write_id):
            df = table.build_to_store(lambda spec: warehouse.conformed(spec).read())
            target.overwrite(df, write_id)
        return register_star_table(target)

    warn_if_catalog_is_ephemeral(warehouse.spark, warehouse.root)
    with scratch_scope():
        return run_in_parallel(warehouse.spark, rebuild_table, tables)


def restore_names(warehouse: Warehouse) -> list[str]:
    """Re-register existing star tables, e.g. in a new catalog, without modifying their files."""
    warn_if_catalog_is_ephemeral(warehouse.spark, warehouse.root)
    names = [table.name for table in STAR_TABLES]
    tables = [*map(warehouse.star, names), *map(warehouse.clean, names)]
    return [register_star_table(table) for table in tables if table.exists()]


def register_star_table(table: Table) -> str:
    """Register a star table as an external table and return its catalog name."""
    register_external(table, table.catalog_name)
    logger.info("Registered %s", table.catalog_name)
    return table.catalog_name


def rebuild_orders(
    warehouse: Warehouse,
    fact_tables: Sequence[StarTable],
    order_ids: DataFrame,
    write_id: WriteId | None = None,
) -> None:
    """Recompute and upsert the facts for the given orders from the current conformed layer.

    Only key ranges containing these orders are read and rewritten. Inputs are filtered once and
    shared across fact tables. A table that does not exist yet is built for all orders.
    """
    pending = [
        table
        for table in fact_tables
        if not warehouse.star(table.name).has_taken(write_id)
    ]
    incremental = [table for table in pending if warehouse.star(table.name).exists()]
    input_specs = {spec for table in incremental for spec in table.inputs}

    def read_order_rows(spec: TableSpec) -> tuple[TableSpec, DataFrame]:
        return spec, read_rows_by_keys(warehouse.conformed(spec), order_ids, "order_id")

    def rebuild_table(table: StarTable) -> None:
        reader = (
            filtered_inputs.get
            if table in incremental
            else lambda spec: warehouse.conformed(spec).read()
        )
        warehouse.star(table.name).upsert(
            table.build_to_store(reader), ["order_id"], write_id
        )

    with scratch_scope():
        filtered_inputs = dict(
            run_in_parallel(warehouse.spark, read_order_rows, input_specs - {PRODUCTS})
        )
        if PRODUCTS in input_specs:
            product_ids = filtered_inputs[ITEMS].select("product_id").distinct()
            filtered_inputs[PRODUCTS] = read_rows_by_keys(
                warehouse.conformed(PRODUCTS), product_ids, "product_id"
            )
        run_in_parallel(warehouse.spark, rebuild_table, pending)


def read_rows_by_keys(table: Table, keys: DataFrame, key_column: str) -> DataFrame:
    """Read rows matching ``keys``, materializing them for reuse if too large to broadcast."""
    df = table.read_matching(keys, key_column)
    return df if is_broadcastable(df) else materialize(df)
