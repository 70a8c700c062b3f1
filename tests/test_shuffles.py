"""Test on synthetic data that large writes, updates and comparisons avoid unnecessary shuffles."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from orderloom.operators.membership import KeySet
from orderloom.plans.changes import report_changes
from orderloom.plans.clean_star import deduplicate_by_key
from orderloom.plans.conform import run_conform
from orderloom.plans.erasure import run_erasure
from orderloom.plans.ingest import land_sources
from orderloom.plans.star import ITEM_FACTS, ORDER_FACTS
from orderloom.plans.transform import restore_names, run_transform
from orderloom.plans.updates import update_facts
from orderloom.schema import CUSTOMERS, ORDERS
from orderloom.storage.table import MAX_RANGES_PER_TASK, WriteId
from tests import samples
from tests.compare import assert_rows_equal, data_files, get_physical_plan

NUM_ROWS = 300


@pytest.fixture(autouse=True)
def as_if_large(configure, monkeypatch):
    """Lower the size thresholds so the test tables are range-partitioned and not broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("orderloom.storage.table.RANGE_BYTES", 4000)
    monkeypatch.setattr("orderloom.storage.table.SMALL_FILE_BYTES", 250)


@pytest.fixture
def writes(monkeypatch):
    """Record each write's path and the input columns of every shuffle in its physical plan."""

    def spy_on(write_method):
        def wrapper(writer, path, *args, **kwargs):
            shuffle_inputs = re.findall(
                r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(writer._df)
            )
            recorded_writes.append(
                (
                    path,
                    [set(re.findall(r"(\w+)#", columns)) for columns in shuffle_inputs],
                )
            )
            return write_method(writer, path, *args, **kwargs)

        return wrapper

    recorded_writes = []
    for method_name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method_name, spy_on(getattr(DataFrameWriter, method_name))
        )
    return recorded_writes


def count_column_shuffles(writes, column, into=""):
    shuffles_per_write = [shuffles for path, shuffles in writes if into in path]
    assert shuffles_per_write
    return sum(
        column in columns for shuffles in shuffles_per_write for columns in shuffles
    )


def count_range_partitions(table):
    return len({file.parent for file in data_files(table)})


def load(warehouse, specs):
    """Land and conform synthetic tables where row n holds n (timestamps: 2021-01-01 + n days)."""

    def build_column_expr(name, data_type):
        value_expr = "date '2021-01-01' + int(id)" if data_type == "timestamp" else "id"
        return f"string({value_expr}) AS {name}"

    ids_df = warehouse.spark.range(0, NUM_ROWS, 1, 2)
    source_dfs = {
        spec.landing_name(): ids_df.selectExpr(
            *(build_column_expr(*column) for column in spec.columns.items())
        )
        for spec in specs
    }
    land_sources(warehouse, source_dfs, "2023-01-01")
    run_conform(warehouse, specs)


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_key_removal_is_exact_despite_bloom_filter_false_positives(
    spark, configure, monkeypatch, broadcast_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    monkeypatch.setattr("orderloom.operators.membership._MOST_BLOCKS", 4)
    df = spark.range(2000).selectExpr("nullif(id % 1000, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 2 = 0")
    even_keys = KeySet.find(keys_df, df.filter("key % 2 = 1"), df)
    assert even_keys.holders == [1] and 0 < even_keys.lookalikes.count() < 500
    assert_rows_equal(
        even_keys.dropped_from(df, col("key")), [(n,) for n in range(1, 1000, 2)] * 2
    )


def test_erasure_shuffles_only_ids(warehouse, configure, writes):
    load(warehouse, [CUSTOMERS, ORDERS])
    # Set the broadcast threshold below the size of the erased ID list.
    configure({"spark.sql.autoBroadcastJoinThreshold": "1500"})
    writes.clear()
    run_erasure(warehouse, date(2021, 7, 1))
    assert (
        count_column_shuffles(writes, "order_status")
        == count_column_shuffles(writes, "customer_city")
        == 0
    )
    assert count_range_partitions(warehouse.conformed(ORDERS)) > 1
    for table in (warehouse.landing(CUSTOMERS), warehouse.conformed(ORDERS)):
        assert_rows_equal(
            table.read().select("customer_id"),
            [(str(n),) for n in range(181, NUM_ROWS)],
        )


def test_conform_rerun_writes_range_partitions_without_shuffle(
    spark, warehouse, writes
):
    load(warehouse, [ORDERS])
    run_conform(warehouse, [ORDERS])
    orders_table = warehouse.conformed(ORDERS)
    keys_df = spark.sql("SELECT '7' AS order_id")
    assert count_column_shuffles(writes, "order_id", into="/conformed/") == 0
    assert (
        count_range_partitions(orders_table) > 1
        and orders_table.read().count() == NUM_ROWS
    )
    assert_rows_equal(
        orders_table.read_matching(keys_df, "order_id").select("customer_id"), [("7",)]
    )


@pytest.mark.parametrize("chosen", [None, "SNAPPY"])
def test_compression_defaults_to_zstd_unless_set_in_session(
    spark, warehouse, configure, chosen
):
    configure({"spark.sql.parquet.compression.codec": chosen} if chosen else {})
    table = warehouse.star("numbers")
    table.overwrite(spark.range(0, NUM_ROWS, 1, 1))
    [file] = data_files(table)
    assert pq.read_metadata(file).row_group(0).column(0).compression == (
        chosen or "ZSTD"
    )


@pytest.mark.parametrize("key", [["order_id"], ["order_id", "part"]])
def test_large_upsert_shuffles_only_incoming_rows(
    spark, warehouse, configure, writes, key
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1500"})
    df = spark.range(3000).selectExpr(
        "md5(string(nullif(id, 0))) AS order_id",
        "nullif(id % 3, 0) AS part",
        "id AS amount",
    )
    updates_df = df.filter("amount % 2 = 0").withColumn("amount", -col("amount"))
    table = warehouse.star("amounts")
    table.overwrite(df.union(df))
    writes.clear()
    table.upsert(updates_df, key)
    assert count_column_shuffles(writes, "amount") == 1
    expected = [(-n,) for n in range(0, 3000, 2)] + [
        (n,) for n in range(1, 3000, 2)
    ] * 2
    assert_rows_equal(table.read().select("amount"), expected)


def test_upsert_compacts_small_files(spark, warehouse, configure, monkeypatch):
    load(warehouse, [ORDERS])
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    monkeypatch.setattr("orderloom.storage.table.MAX_SMALL_FILES", 1)
    table = warehouse.conformed(ORDERS)
    assert len(data_files(table)) > count_range_partitions(table)
    table.upsert(table.read().filter("order_id LIKE '1%'"), ["order_id"])
    assert (
        len(data_files(table)) == count_range_partitions(table)
        and table.read().count() == NUM_ROWS
    )


def test_built_facts_are_written_and_compared_without_shuffle(warehouse, writes):
    load(warehouse, list({*ITEM_FACTS.inputs, *ORDER_FACTS.inputs}))
    run_transform(warehouse, [ITEM_FACTS, ORDER_FACTS])
    assert report_changes(warehouse, warehouse).read().isEmpty()
    for fact_spec in (ITEM_FACTS, ORDER_FACTS):
        fact_table = warehouse.star(fact_spec.name)
        assert (
            count_range_partitions(fact_table) > 1
            and fact_table.read().count() == NUM_ROWS
        )
        [shuffles] = (
            write_shuffles
            for path, write_shuffles in writes
            if f"/_{fact_spec.name}/" in path
        )
        assert not any(map(set(fact_table.read().columns).issubset, shuffles))


def test_update_does_not_shuffle_facts_of_unchanged_orders(
    spark, warehouse, configure, monkeypatch
):
    load(warehouse, ORDER_FACTS.inputs)
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    run_transform(warehouse, [ORDER_FACTS])
    monkeypatch.setattr("orderloom.storage.table.RANGE_BYTES", 1 << 30)
    updates = samples.make_updates_table([(1, "2023-01-05", "7", "7", "shipped")])
    update_facts(warehouse, spark.createDataFrame(updates), [ORDER_FACTS])

    fact_table = warehouse.star(ORDER_FACTS.name)
    assert ["7"] in [
        pq.read_table(file)["order_id"].to_pylist() for file in data_files(fact_table)
    ]
    [table_name] = restore_names(warehouse)
    expected = [(str(n), "shipped" if n == 7 else str(n)) for n in range(NUM_ROWS)]
    for df in (spark.table(table_name), spark.read.parquet(fact_table.path)):
        assert_rows_equal(df.select("order_id", "order_status"), expected)


def test_deduplication_materializes_only_rows_with_duplicate_keys(
    warehouse, configure, writes
):
    load(warehouse, [ORDERS])
    configure({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    orders_df = warehouse.conformed(ORDERS).read().select(*ORDERS.columns)
    duplicate_df = orders_df.filter("order_id = '7'").withColumn(
        "order_status", lit("shipped")
    )
    writes.clear()
    deduplicated_df, dropped_df = deduplicate_by_key(
        orders_df.union(duplicate_df).union(duplicate_df), ORDERS
    )
    assert max(warehouse.spark.read.parquet(path).count() for path, _ in writes) == 3
    assert_rows_equal(
        deduplicated_df.select("order_status"), [(str(n),) for n in range(NUM_ROWS)]
    )
    assert_rows_equal(dropped_df.select("order_status"), [("shipped",)] * 2)


def test_resumed_transform_does_not_shuffle_by_key_range(spark, warehouse, writes):
    load(warehouse, ITEM_FACTS.inputs)
    with samples.failing_writes("star/fact_order_items"):
        run_transform(warehouse, [ITEM_FACTS], WriteId("refresh"))
    [table_name] = run_transform(warehouse, [ITEM_FACTS], WriteId("refresh"))
    assert count_column_shuffles(writes, "key_range", into="/star/") == 0
    assert (
        count_range_partitions(warehouse.star(ITEM_FACTS.name)) > 1
        and spark.table(table_name).count() == NUM_ROWS
    )


def test_large_overwrite_caps_range_partitions_and_append_repartitions(
    spark, warehouse, writes
):
    table = warehouse.star("numbers")
    df = spark.range(0, 20_000, 1, 2)
    df = df.selectExpr("md5(string(id)) AS order_id")
    table.overwrite(df)
    assert count_column_shuffles(writes, "order_id") == 0
    assert (
        len(data_files(table))
        == 2 * count_range_partitions(table)
        == 2 * MAX_RANGES_PER_TASK
    )
    table.append(df.limit(1))
    assert len(data_files(table)) == count_range_partitions(table) > MAX_RANGES_PER_TASK
    assert table.read().count() == 20_001
