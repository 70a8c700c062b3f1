"""End-to-end tests that invoke the CLI commands as a scheduler would."""

from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.plans.deliveries import get_delivery_checks_table
from tests import samples
from tests.compare import assert_rows_equal


def parse_row_counts(capsys):
    capsys.readouterr()
    main(["status"])
    lines = map(str.split, capsys.readouterr().out.splitlines())
    return {
        (layer, name): int(row_count.replace(",", ""))
        for layer, name, row_count in lines
    }


@pytest.fixture
def root(warehouse, configure, tmp_path):
    """Refresh a warehouse from the sample tables and return its root path."""
    configure({"spark.orderloom.root": warehouse.root})
    source_dir = samples.write_text_files(
        tmp_path / "sources", samples.render_csv_files()
    )
    main(["refresh", source_dir, "--multi-line", "--loading-date", "2023-01-01"])
    return warehouse.root


def test_updates_propagate_to_catalog_and_reports(
    spark, root, tmp_path, capsys, new_process
):
    new_process()
    updates = samples.make_updates_table(
        [(1, "2023-01-02", "o7", "c3", "created", "2022-12-31")]
    )
    exports_dir = samples.write_exports(
        tmp_path / "exports", {"order_updates": updates}
    )
    for command in (["resume"], ["update", exports_dir], ["history", exports_dir]):
        main(command)
    assert_rows_equal(
        spark.sql("SELECT sum(qty_products) FROM shop_fact_orders"), [(4,)]
    )
    assert parse_row_counts(capsys)["star", "order_status_history"] == 1
    main(["unused"])
    assert len(capsys.readouterr().out.splitlines()) == 3

    output_path = str(tmp_path / "scores")
    paths_before = set(Path(root).rglob("*"))
    main(
        [
            "report",
            "customer_rfm",
            root,
            "--as-of",
            "2023-01-10",
            "--output",
            output_path,
        ]
    )
    assert_rows_equal(spark.read.parquet(output_path), [("u1", 10, 2, 83.5, 1, 1, 1)])
    spark.sql("DROP TABLE shop_dim_product")
    main(["report", "monthly_category_sales", root])
    assert "perfumery" in capsys.readouterr().out
    assert not spark.catalog.tableExists("shop_dim_product")
    main(["register"])
    assert spark.table("shop_dim_product").count() == 3
    assert set(Path(root).rglob("*")) == paths_before


def test_maintenance_commands_run_against_same_warehouse(spark, root, capsys):
    for command in (
        ["release"],
        ["clean-star"],
        ["address-history"],
        ["changes", root],
    ):
        main(command)
    before = parse_row_counts(capsys)
    assert (
        before["clean", "fact_orders"],
        before["star", "buyer_address_history"],
    ) == (3, 1)
    main(["erase", "2022-01-01"])
    after = parse_row_counts(capsys)
    assert (after["clean", "fact_orders"], after["star", "buyer_address_history"]) == (
        2,
        0,
    )
    assert spark.table("shop_clean_fact_orders").count() == 2


@pytest.mark.parametrize("arguments", [[], ["report", "unknown", "."], ["ingest"]])
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)
