"""Tests that jobs keep shuffle volume and per-task sort size small, using synthetic data."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from orderloom.functions.packing import pack_ids, unpack_ids
from orderloom.plans import queries, star
from orderloom.plans.changes import find_changed_orders
from orderloom.plans.conform import replace_conformed, run_conform
from orderloom.plans.ingest import land_sources
from orderloom.plans.transform import run_transform
from orderloom.schema import ITEMS, ORDERS, TABLES
from tests.compare import assert_rows_equal, data_files, to_sorted_rows

NUM_ROWS = 2000
HEX_ID = "ff00c3" + "80" * 13


@pytest.fixture(autouse=True)
def without_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def saved(monkeypatch):
    """Record (path, shuffled rows, shuffled bytes) for each table write."""

    def spy_save(writer, path, *args, **options):
        writes.append((path, *measure_shuffle(writer._df.select("*"))))
        return original_save(writer, path, *args, **options)

    writes, original_save = [], DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    return writes


def measure_shuffle(df):
    """Execute the DataFrame and return the number of rows and bytes shuffled."""

    def sum_metric(node, metric):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan(), metric)
        if node.nodeName().endswith("QueryStage"):
            return sum_metric(node.plan(), metric)
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        children = node.children()
        return node_value + sum(
            sum_metric(children.apply(n), metric) for n in range(children.size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return sum_metric(plan, "shuffleRecordsWritten"), sum_metric(
        plan, "shuffleBytesWritten"
    )


def make_raw_df(spark, spec, parts=2):
    """Generate raw data where row n has md5(n) for string IDs, epoch day n for timestamps, else n."""

    def build_column_expr(name, dtype):
        if dtype == "string" and name.endswith("_id"):
            return f"md5(string(id)) AS {name}"
        return f"string({'date_from_unix_date(id)' if dtype == 'timestamp' else 'id'}) AS {name}"

    return spark.range(0, NUM_ROWS, 1, parts).selectExpr(
        *(build_column_expr(*c) for c in spec.columns.items())
    )


def make_conformed_reader(warehouse, specs):
    for spec in specs:
        replace_conformed(warehouse, spec, make_raw_df(warehouse.spark, spec))
    return lambda spec: warehouse.conformed(spec).read()


def test_id_packing_round_trips_without_collisions(spark):
    ids = [
        HEX_ID,
        HEX_ID.upper(),
        f" {HEX_ID}",
        f".{HEX_ID}",
        HEX_ID[1:],
        HEX_ID * 2,
        "g" * 32,
    ]
    ids += [
        "61" * 16,
        "a" * 16,
        "." + "a" * 15,
        "a" * 15,
        "é" * 8,
        "é" * 16,
        "\0" * 16,
        "",
        None,
    ]
    packed_df = pack_ids(
        spark.createDataFrame([(raw_id,) for raw_id in ids], "id string"), ["id"]
    )
    assert packed_df.distinct().count() == len(ids)
    assert packed_df.filter("octet_length(id) = 16").count() == 2
    assert [row.id for row in unpack_ids(packed_df, ["id"]).collect()] == ids


@pytest.mark.parametrize(
    "facts", [star.ITEM_FACTS, star.ORDER_FACTS], ids=lambda table: table.name
)
def test_build_to_store_produces_same_rows_with_fewer_shuffle_bytes(
    warehouse, saved, facts
):
    read_conformed = make_conformed_reader(warehouse, facts.inputs)
    fact_table = warehouse.star(facts.name)
    fact_table.overwrite(facts.build_to_store(read_conformed))
    assert saved[-1][2] < 0.85 * measure_shuffle(facts.build(read_conformed))[1]
    assert_rows_equal(fact_table.read(), to_sorted_rows(facts.build(read_conformed)))


def test_skewed_join_key_still_matches_when_packed(spark, warehouse):
    read_conformed = make_conformed_reader(warehouse, star.ITEM_FACTS.inputs)
    hot_key = lit(HEX_ID)
    copies = {ORDERS: 30_000, ITEMS: 2}

    def read_skewed(spec):
        if spec not in copies:
            return read_conformed(spec)
        hot_key_df = (
            read_conformed(spec)
            .filter("order_id = md5('7')")
            .withColumn("order_id", hot_key)
        )
        return read_conformed(spec).union(
            hot_key_df.crossJoin(spark.range(copies[spec])).drop("id")
        )

    facts_df = star.ITEM_FACTS.build_to_store(read_skewed)
    count_exprs = F.count("order_status"), count_if(col("order_id") == hot_key)
    assert facts_df.agg(*count_exprs).first() == (NUM_ROWS + 60_000, 60_000)


@pytest.mark.parametrize("copies", [0, 12_000])
def test_changed_values_are_shuffled_individually_only_with_key_skew(spark, copies):
    orders_df = make_raw_df(spark, ORDERS)
    hot_key_df = (
        orders_df.filter("order_status = '7'").crossJoin(spark.range(copies)).drop("id")
    )
    before_df = orders_df.union(hot_key_df)
    changes_df = find_changed_orders(
        before_df, before_df.withColumn("order_status", lit("shipped"))
    )
    assert (measure_shuffle(changes_df)[0] > 10 * NUM_ROWS) == bool(copies)
    row_counts = {
        row.order_id: 1 + copies * (row.order_status == "7")
        for row in orders_df.collect()
    }
    expected = [
        (key, count, count, ["order_status"]) for key, count in row_counts.items()
    ]
    assert sorted(map(tuple, changes_df.collect())) == sorted(expected)


def count_write_tasks(table):
    return len({file.name.split("-")[1] for file in data_files(table)})


@pytest.mark.parametrize(
    ("key", "broadcast_up_to"),
    [("order_id", "10m"), ("order_id", "1500"), ("number", "10m")],
)
def test_upsert_compacts_small_files_without_shuffling_them(
    spark, warehouse, configure, monkeypatch, saved, key, broadcast_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    df = spark.range(0, NUM_ROWS, 1, 40).selectExpr(
        "md5(string(nullif(id, 0))) AS order_id", "id AS number", "'old' AS state"
    )
    table = warehouse.star("states")
    with monkeypatch.context() as patch:
        patch.setattr("orderloom.storage.table.RANGE_BYTES", 4000)
        patch.setattr("orderloom.storage.table.SMALL_FILE_BYTES", 250)
        table.overwrite(df.filter("number != 2"))
    assert len(data_files(table)) == 4 * 40

    updates_df = df.filter("number % 2 = 0").withColumn("state", lit("new"))
    table.upsert(updates_df.union(updates_df).coalesce(1), [key])
    assert saved[-1][1] <= NUM_ROWS // 2
    assert len(data_files(table)) == count_write_tasks(table) == 4
    expected = to_sorted_rows(
        df.filter("number % 2 = 1").union(updates_df).union(updates_df)
    )
    assert_rows_equal(table.read(), expected)


def test_transform_job_shuffles_less_than_plain_joins(spark, warehouse, saved):
    read_conformed = make_conformed_reader(warehouse, TABLES)
    for table, name in zip(star.STAR_TABLES, run_transform(warehouse), strict=True):
        [shuffle_bytes] = (
            num_bytes for path, _, num_bytes in saved if f"/_{table.name}/" in path
        )
        assert shuffle_bytes < measure_shuffle(table.build(read_conformed))[1]
        assert spark.table(name).dtypes == table.build(read_conformed).dtypes
        assert_rows_equal(
            spark.table(name), to_sorted_rows(table.build(read_conformed))
        )


@pytest.mark.parametrize("chosen", [None, "1g"])
def test_conform_job_sorts_large_file_in_multiple_partitions(
    spark, warehouse, configure, monkeypatch, chosen
):
    config_key = "spark.sql.files.maxPartitionBytes"
    configure({config_key: chosen} if chosen else {})
    monkeypatch.setattr("orderloom.storage.table.SORT_BYTES", 20_000)
    land_sources(warehouse, {ITEMS.landing_name(): make_raw_df(spark, ITEMS, parts=1)})
    run_conform(warehouse, [ITEMS])
    items_table = warehouse.conformed(ITEMS)
    assert (
        count_write_tasks(warehouse.landing(ITEMS)) == 1
        and count_write_tasks(items_table) > 3
    )
    assert_rows_equal(
        items_table.read().select("order_item_id"), [(n,) for n in range(NUM_ROWS)]
    )
    assert spark.conf.get(config_key, None) == chosen


def test_publish_sorts_large_export_in_multiple_partitions(
    spark, warehouse, monkeypatch, tmp_path
):
    for spec in TABLES:
        writer = make_raw_df(spark, spec, parts=1).write.option(
            "parquet.block.size", 20_000
        )
        writer.parquet(str(tmp_path / "exports" / f"raw_{spec.name}.parquet"))
    monkeypatch.setattr("orderloom.storage.table.SORT_BYTES", 40_000)
    monkeypatch.setattr(queries.Warehouse, "scratch", lambda spark: warehouse)
    column_stats_df = queries.publish_star_schema(spark, str(tmp_path / "exports"))
    assert_rows_equal(
        column_stats_df.select("row_count", "filled_count"), [(NUM_ROWS, NUM_ROWS)] * 59
    )
    assert count_write_tasks(warehouse.conformed(ITEMS)) > 3
