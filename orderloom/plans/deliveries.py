"""Jobs that process an archive of delivery folders. Incomplete deliveries are skipped."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.concurrency import run_in_parallel
from orderloom.operators.conform import (
    get_conformed_rows,
    get_quarantined_rows,
    with_loading_date,
)
from orderloom.operators.joins import semi_join, anti_join
from orderloom.plans.conform import quarantine
from orderloom.plans.ingest import resolve_loading_date
from orderloom.plans.star import ITEM_FACTS, ORDER_FACTS, fact_order_items
from orderloom.plans.transform import rebuild_orders, read_rows_by_keys
from orderloom.schema import ITEMS, ORDERS, PRODUCTS, TableSpec
from orderloom.sources import archive
from orderloom.storage.scratch import materialize, scratch_scope
from orderloom.storage.table import Table
from orderloom.storage.warehouse import Layer, Warehouse

# The merge key of each target table. A delivery replaces all rows with a matching key.
_MERGE_KEYS = {ORDERS: "order_id", ITEMS: "order_id", PRODUCTS: "product_id"}

logger = logging.getLogger(__name__)


def get_delivery_checks_table(warehouse: Warehouse) -> Table:
    """Return the table of each delivery's latest completeness check, listing any missing tables."""
    return warehouse.table(Layer.QUARANTINE, "delivery_checks", range_key="delivery_id")


def get_delivered_records_table(warehouse: Warehouse) -> Table:
    """Return the landing table for all deliveries, in the ``archive.parse_records`` schema.

    It is partitioned by table within each range of delivery ids. Partitioning by individual
    delivery would create millions of small files.
    """
    layout = {"partition_by": ["table_name"], "range_key": "delivery_id"}
    return warehouse.table(Layer.LANDING, "delivered_records", **layout)


def get_rejected_records_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    """Return the table of records a merge rejected for a missing key, stored once per delivery."""
    return warehouse.table(
        Layer.QUARANTINE, f"delivered_{spec.name}", range_key="delivery_id"
    )


def land_deliveries(
    warehouse: Warehouse, delivered_files: DataFrame, loading_date: str | None = None
) -> None:
    """Upsert the records of complete deliveries into the landing table by ``delivery_id``."""
    resolved_date = resolve_loading_date(loading_date)
    with scratch_scope():
        accepted_files = _validate_deliveries(warehouse, delivered_files)
        records = archive.parse_records(
            accepted_files.select("delivery_id", "table_name", "file_id", "content")
        )
        get_delivered_records_table(warehouse).upsert(
            with_loading_date(records, resolved_date), ["delivery_id"]
        )


def backfill_order_facts(
    warehouse: Warehouse, delivered_files: DataFrame, loading_date: str | None = None
) -> None:
    """Overwrite the order fact table with facts built from all complete deliveries.

    The files are parsed once. Records missing a required key go to their table's quarantine.
    """
    with scratch_scope():
        delivered = _parse_deliveries(
            warehouse, delivered_files, ORDER_FACTS.inputs, loading_date
        )
        landed = {spec: df.drop("delivery_id") for spec, df in delivered.items()}
        run_in_parallel(
            warehouse.spark,
            lambda spec: quarantine(warehouse, spec, landed[spec]),
            landed,
        )
        facts = ORDER_FACTS.build(lambda spec: get_conformed_rows(landed[spec], spec))
        warehouse.star(ORDER_FACTS.name).overwrite(facts)


def merge_deliveries(
    warehouse: Warehouse, delivered_files: DataFrame, loading_date: str | None = None
) -> None:
    """Upsert orders, items and products from complete deliveries, then update the item facts.

    In each table, a key's rows are replaced by those from the latest delivery containing that key.
    Only facts whose order or product was replaced are rebuilt. Deliveries can be batched and
    ordered arbitrarily, and rerunning an interrupted merge completes it.
    """

    def merge(spec: TableSpec) -> DataFrame:
        return _merge_table(warehouse, spec, delivered[spec])

    with scratch_scope():
        delivered = _parse_deliveries(
            warehouse, delivered_files, _MERGE_KEYS, loading_date
        )
        order_ids, item_order_ids, product_ids = run_in_parallel(
            warehouse.spark, merge, _MERGE_KEYS
        )
        affected_order_ids = materialize(order_ids.union(item_order_ids).distinct())
        rebuild_orders(warehouse, [ITEM_FACTS], affected_order_ids)
        _rebuild_products(warehouse, product_ids, affected_order_ids)


def _merge_table(
    warehouse: Warehouse, spec: TableSpec, delivered: DataFrame
) -> DataFrame:
    """Merge a table and return the upserted keys. ``origins`` tracks each key's latest delivery."""
    key = _MERGE_KEYS[spec]
    get_rejected_records_table(warehouse, spec).upsert(
        get_quarantined_rows(delivered, spec), ["delivery_id"]
    )
    origins = warehouse.table(Layer.CONFORMED, f"{spec.name}_origins", range_key=key)
    records = get_conformed_rows(delivered, spec)
    latest_versions = records.groupBy(key).agg(
        F.max("delivery_id").alias("delivery_id")
    )
    if origins.exists():
        stored_versions = origins.read_matching(latest_versions, key).withColumnRenamed(
            "delivery_id", "merged"
        )
        joined = latest_versions.join(stored_versions, key, "left")
        latest_versions = joined.filter("merged IS NULL OR merged <= delivery_id").drop(
            "merged"
        )

    latest_versions = materialize(latest_versions)
    origins.upsert(latest_versions, [key])
    latest_records = semi_join(records, latest_versions, [key, "delivery_id"])
    warehouse.conformed(spec).upsert(latest_records.drop("delivery_id"), [key])
    return latest_versions.select(key)


def _rebuild_products(
    warehouse: Warehouse, product_ids: DataFrame, rebuilt_order_ids: DataFrame
) -> None:
    """Rebuild the item facts for the given products, skipping orders that were already rebuilt."""
    product_items = warehouse.conformed(ITEMS).read_matching(product_ids, "product_id")
    items = materialize(anti_join(product_items, rebuilt_order_ids, "order_id"))
    orders = read_rows_by_keys(
        warehouse.conformed(ORDERS), items.select("order_id").distinct(), "order_id"
    )
    products = read_rows_by_keys(
        warehouse.conformed(PRODUCTS), product_ids, "product_id"
    )
    facts = fact_order_items(items, orders, products)
    warehouse.star(ITEM_FACTS.name).upsert(facts, ["order_id", "product_id"])


def _parse_deliveries(
    warehouse: Warehouse,
    delivered_files: DataFrame,
    specs: Iterable[TableSpec],
    loading_date: str | None,
) -> dict[TableSpec, DataFrame]:
    """Parse the given tables from complete deliveries into string columns plus ``delivery_id``."""
    resolved_date = resolve_loading_date(loading_date)
    names = {spec: spec.landing_name(warehouse.prefix) for spec in specs}
    selected_files = _validate_deliveries(warehouse, delivered_files).filter(
        col("table_name").isin(*names.values())
    )
    parsed = archive.parse_records(
        selected_files.select("delivery_id", "table_name", "content")
    )
    records = materialize(parsed, partition_by=["table_name"])

    def get_table_records(spec: TableSpec) -> DataFrame:
        table_records = records.filter(col("table_name") == names[spec])
        return with_loading_date(
            archive.project_to_table(table_records, spec, keep=["delivery_id"]),
            resolved_date,
        )

    return {spec: get_table_records(spec) for spec in names}


def _validate_deliveries(warehouse: Warehouse, delivered_files: DataFrame) -> DataFrame:
    """Check each delivery for completeness, store the results and return the accepted sources."""
    table = get_delivery_checks_table(warehouse)
    checks = materialize(archive.check_completeness(delivered_files, warehouse.prefix))
    table.upsert(checks, ["delivery_id"])
    if rejected_count := checks.filter(~col("is_complete")).count():
        logger.warning(
            "Refused %d deliveries; %s names their missing tables",
            rejected_count,
            table.path,
        )
    return archive.select_accepted_sources(delivered_files, checks, warehouse.prefix)
