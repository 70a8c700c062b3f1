"""A common interface to the marketplace's tables for reports, audits and models."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.conform import get_conformed_rows, with_loading_date
from orderloom.plans.star import StarTable
from orderloom.plans.transform import register_star_table
from orderloom.schema import TABLES, TableSpec
from orderloom.sources import exports
from orderloom.storage import files
from orderloom.storage.catalog import is_registered
from orderloom.storage.warehouse import Layer, Warehouse


class Shop(ABC):
    """Interface for reading the marketplace's tables at each pipeline stage."""

    @abstractmethod
    def landed(self, spec: TableSpec) -> DataFrame:
        """Return all rows of a source as string columns, with their ``loading_date``."""

    @abstractmethod
    def conformed(self, spec: TableSpec) -> DataFrame:
        """Return the typed rows of a source that have all required keys."""

    @abstractmethod
    def star(self, table: StarTable) -> DataFrame:
        """Return a fact or dimension table."""

    @abstractmethod
    def published(self, table: StarTable) -> str:
        """Return a catalog name for querying a fact or dimension table in SQL."""

    def create_views(self, *specs: TableSpec) -> None:
        """Register conformed tables (all by default) as ``conformed_<name>`` temporary views."""
        for spec in specs or TABLES:
            self.conformed(spec).createOrReplaceTempView(f"conformed_{spec.name}")


@dataclass(frozen=True)
class StoredShop(Shop):
    """Reads the tables that the jobs wrote to a warehouse."""

    warehouse: Warehouse

    def landed(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.landing(spec).read()

    def conformed(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.conformed(spec).read()

    def star(self, table: StarTable) -> DataFrame:
        return self.warehouse.star(table.name).read()

    def published(self, table: StarTable) -> str:
        """Return the catalog name if registered, or else a temporary view name. Writes no data."""
        stored_table = self.warehouse.star(table.name)
        if is_registered(stored_table, stored_table.catalog_name):
            stored_table.spark.catalog.refreshTable(stored_table.catalog_name)
            return stored_table.catalog_name
        stored_table.read().createOrReplaceTempView(view := f"stored_{table.name}")
        return view


@dataclass(frozen=True)
class ExportedShop(Shop):
    """Derives the tables from a folder of Parquet exports on every read."""

    spark: SparkSession
    folder: str
    loading_date: str = exports.EXPORT_DATE

    def landed(self, spec: TableSpec) -> DataFrame:
        return with_loading_date(
            exports.get_raw_export(spec).read(self.spark, self.folder),
            self.loading_date,
        )

    def conformed(self, spec: TableSpec) -> DataFrame:
        return get_conformed_rows(self.landed(spec), spec)

    def star(self, table: StarTable) -> DataFrame:
        return table.build(self.conformed)

    def published(self, table: StarTable) -> str:
        stored_table = Warehouse.scratch(self.spark, prefix="report").star(table.name)
        replace(stored_table, range_key=None).overwrite(self.star(table))
        return register_star_table(stored_table)


def open_shop(spark: SparkSession, data_dir: str) -> Shop:
    """Return a ``Shop`` for a warehouse root or a folder of Parquet exports."""
    if files.exists(spark, f"{data_dir}/{Layer.CONFORMED}"):
        return StoredShop(Warehouse.from_conf(spark, root=data_dir))
    return ExportedShop(spark, data_dir)
