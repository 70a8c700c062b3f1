"""Expose the batch jobs and their tables as queries over a data directory.

Queries that run a job use a new scratch warehouse and return the output stored there.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.concurrency import run_in_parallel
from orderloom.plans import (
    addresses,
    changes,
    clean_star,
    contents,
    deliveries,
    erasure,
    release,
    rollups,
    star,
    updates,
)
from orderloom.plans.conform import quarantine, replace_conformed, run_conform
from orderloom.plans.ingest import land_sources
from orderloom.plans.shop import open_shop
from orderloom.plans.transform import restore_names, run_transform
from orderloom.schema import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TABLES,
    TableSpec,
)
from orderloom.sources.exports import (
    EXPORT_DATE,
    ORDER_UPDATES,
    SOURCE_FILES,
    get_raw_export,
)
from orderloom.storage.scratch import materialize
from orderloom.storage.table import sortable_splits
from orderloom.storage.warehouse import Warehouse

# Default loading date for an archive of deliveries.
ARCHIVE_DATE = "2023-02-01"
# Buyers are retained for eighteen months after their last purchase, as of the export date.
RETENTION_CUTOFF = date(2021, 7, 1)


def conform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that have a customer id."""
    return _build_conformed_table(spark, data_dir, CUSTOMERS)


def conform_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocation points that have a zip prefix, with typed coordinates."""
    return _build_conformed_table(spark, data_dir, GEOLOCATION)


def conform_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order items that have order, product and seller ids."""
    return _build_conformed_table(spark, data_dir, ITEMS)


def conform_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed payments that have an order id."""
    return _build_conformed_table(spark, data_dir, PAYMENTS)


def conform_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed reviews that have review and order ids, with their comments unchanged."""
    return _build_conformed_table(spark, data_dir, REVIEWS)


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have order and customer ids, with parsed timestamps."""
    return _build_conformed_table(spark, data_dir, ORDERS)


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have a product id, with typed counts and measurements."""
    return _build_conformed_table(spark, data_dir, PRODUCTS)


def conform_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers that have a seller id."""
    return _build_conformed_table(spark, data_dir, SELLERS)


def quarantine_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items quarantined for a missing id in a single run, with the reason."""
    warehouse = Warehouse.scratch(spark)
    quarantine(warehouse, ITEMS, open_shop(spark, data_dir).landed(ITEMS))
    return warehouse.quarantine(ITEMS).read()


def conform_all_tables(
    spark: SparkSession, data_dir: str, loading_date: str = EXPORT_DATE
) -> DataFrame:
    """Land the nine exports, run the conform job and reconcile each table's row counts."""
    return contents.reconcile_conform_counts(
        _build_landed_warehouse(spark, data_dir, loading_date)
    )


def order_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item totals per order."""
    return rollups.aggregate_items(open_shop(spark, data_dir).conformed(ITEMS))


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean score per order."""
    return rollups.aggregate_reviews(open_shop(spark, data_dir).conformed(REVIEWS))


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment totals and types per order."""
    return rollups.aggregate_payments(open_shop(spark, data_dir).conformed(PAYMENTS))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit sold, with its order details and product size."""
    return open_shop(spark, data_dir).star(star.ITEM_FACTS)


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its item, review and payment aggregates."""
    return open_shop(spark, data_dir).star(star.ORDER_FACTS)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers joined to every geolocation point for their zip prefix."""
    return open_shop(spark, data_dir).star(star.CUSTOMER_DIMENSION)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers joined to every geolocation point for their zip prefix."""
    return open_shop(spark, data_dir).star(star.SELLER_DIMENSION)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with its measurements and English category name."""
    return open_shop(spark, data_dir).star(star.PRODUCT_DIMENSION)


def zip_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid of each zip prefix."""
    return star.compute_zip_centroids(open_shop(spark, data_dir).conformed(GEOLOCATION))


def dim_customer_mean_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer row once, with the centroid of its zip prefix."""
    shop = open_shop(spark, data_dir)
    return star.dim_customer_at_mean(
        shop.conformed(CUSTOMERS), shop.conformed(GEOLOCATION)
    )


def dim_seller_mean_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller row once, with the centroid of its zip prefix."""
    shop = open_shop(spark, data_dir)
    return star.dim_seller_at_mean(shop.conformed(SELLERS), shop.conformed(GEOLOCATION))


def publish_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform job and profile the columns of the tables it registered.

    The ``shop_*`` catalog names point to the scratch warehouse until the session ends. The job
    fails if they are already registered to a persistent warehouse.
    """
    warehouse = _build_conformed_warehouse(spark, data_dir, TABLES)
    run_transform(warehouse)
    return contents.describe_star_columns(warehouse)


def publish_clean_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema with repaired, unique keys and join item facts to its other tables."""
    warehouse = _build_conformed_warehouse(spark, data_dir, TABLES)
    clean_star.run_clean_star(warehouse)
    return clean_star.join_items_to_dimensions(warehouse)


def reopen_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the star schema by name and original path after an update and catalog recovery."""
    warehouse = _build_conformed_warehouse(spark, data_dir, TABLES)
    run_transform(warehouse)
    tables = [warehouse.star(table.name) for table in star.STAR_TABLES]
    paths = {table.catalog_name: table.path for table in tables}
    updates.update_facts(
        warehouse, ORDER_UPDATES.read(spark, data_dir), keep_newer=False
    )
    for name in paths:
        spark.sql("DROP TABLE IDENTIFIER(?)", args=[name])
    restore_names(Warehouse(spark, warehouse.root))
    return contents.describe_star_by_name_and_path(warehouse, paths)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incremental extracts into the conformed orders and return the stored table."""
    warehouse = _build_conformed_warehouse(spark, data_dir, [ORDERS])
    updates.merge_orders(
        warehouse, ORDER_UPDATES.read(spark, data_dir), keep_newer=False
    )
    return warehouse.conformed(ORDERS).read()


def fact_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored order facts after rebuilding the orders in the incremental extracts."""
    warehouse = _build_conformed_warehouse(spark, data_dir, star.ORDER_FACTS.inputs)
    _store_facts(warehouse, warehouse, [star.ORDER_FACTS])
    extracts = ORDER_UPDATES.read(spark, data_dir)
    updates.update_facts(warehouse, extracts, [star.ORDER_FACTS], keep_newer=False)
    return warehouse.star(star.ORDER_FACTS.name).read()


def fact_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose facts differ before and after merging the incremental extracts."""
    fact_tables = (star.ITEM_FACTS, star.ORDER_FACTS)
    current = _build_conformed_warehouse(
        spark, data_dir, {spec for table in fact_tables for spec in table.inputs}
    )
    previous = Warehouse.scratch(spark)
    _store_facts(current, previous, fact_tables)
    updates.merge_orders(current, ORDER_UPDATES.read(spark, data_dir), keep_newer=False)
    _store_facts(current, current, fact_tables)
    return changes.report_changes(current, previous).read()


def buyer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the periods during which each buyer ordered from the same zip prefix."""
    warehouse = _build_conformed_warehouse(spark, data_dir, [ORDERS, CUSTOMERS])
    return addresses.store_address_history(warehouse).read()


def release_quarantined_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release items whose missing id can be inferred from other sales, then return all items."""
    warehouse = _build_conformed_warehouse(spark, data_dir, [ITEMS])
    quarantine(warehouse, ITEMS, open_shop(spark, data_dir).landed(ITEMS))
    release.run_release(warehouse)
    return release.read_all_items(warehouse)


def erase_lapsed_buyers(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Return each stored table's row count before and after erasing long-inactive buyers."""
    warehouse = _build_landed_warehouse(spark, data_dir, EXPORT_DATE)
    run_transform(warehouse)
    before = materialize(
        contents.count_table_rows(warehouse).toDF("layer", "table_name", "rows_before")
    )
    erasure.run_erasure(warehouse, cutoff)
    after = contents.count_table_rows(warehouse).toDF(
        "layer", "table_name", "rows_after"
    )
    return before.join(after, ["layer", "table_name"])


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each order's periods of unchanged status across the extracts."""
    extracts = ORDER_UPDATES.read(spark, data_dir)
    return updates.store_status_history(Warehouse.scratch(spark), extracts).read()


def ingest_deliveries(
    spark: SparkSession, data_dir: str, loading_date: str = ARCHIVE_DATE
) -> DataFrame:
    """Land the archive's complete deliveries and list the files that were stored."""
    warehouse = Warehouse.scratch(spark)
    deliveries.land_deliveries(
        warehouse, SOURCE_FILES.read(spark, data_dir), loading_date
    )
    return contents.summarize_landed_files(
        deliveries.get_delivered_records_table(warehouse).read()
    )


def backfill_from_deliveries(
    spark: SparkSession, data_dir: str, loading_date: str = ARCHIVE_DATE
) -> DataFrame:
    """Return the order facts backfilled from the raw files of the archive's complete deliveries."""
    warehouse = Warehouse.scratch(spark)
    deliveries.backfill_order_facts(
        warehouse, SOURCE_FILES.read(spark, data_dir), loading_date
    )
    return warehouse.star(star.ORDER_FACTS.name).read()


def merge_deliveries(
    spark: SparkSession, data_dir: str, loading_date: str = ARCHIVE_DATE
) -> DataFrame:
    """Merge the archive's complete deliveries and return the stored item facts."""
    warehouse = _build_conformed_warehouse(spark, data_dir, star.ITEM_FACTS.inputs)
    _store_facts(warehouse, warehouse, [star.ITEM_FACTS])
    deliveries.merge_deliveries(
        warehouse, SOURCE_FILES.read(spark, data_dir), loading_date
    )
    return warehouse.star(star.ITEM_FACTS.name).read()


def _store_facts(
    source: Warehouse, target: Warehouse, fact_tables: Iterable[star.StarTable]
) -> None:
    def write_table(table: star.StarTable) -> None:
        df = table.build_to_store(lambda spec: source.conformed(spec).read())
        target.star(table.name).overwrite(df)

    run_in_parallel(source.spark, write_table, fact_tables)


def _build_landed_warehouse(
    spark: SparkSession, data_dir: str, loading_date: str
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    sources = {
        spec.landing_name(): get_raw_export(spec).read(spark, data_dir)
        for spec in TABLES
    }
    land_sources(warehouse, sources, loading_date)
    run_conform(warehouse)
    return warehouse


def _build_conformed_warehouse(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec]
) -> Warehouse:
    shop = open_shop(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    with sortable_splits(spark):
        run_in_parallel(
            spark,
            lambda spec: replace_conformed(warehouse, spec, shop.landed(spec)),
            specs,
        )
    return warehouse


def _build_conformed_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    return _build_conformed_warehouse(spark, data_dir, [spec]).conformed(spec).read()
