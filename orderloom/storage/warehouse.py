"""Warehouse tables, organized into layers under a single storage root."""

from dataclasses import dataclass
from enum import StrEnum
from typing import Self

from pyspark.sql import SparkSession

from orderloom.schema import DEFAULT_PREFIX, TableSpec
from orderloom.storage import files
from orderloom.storage.logged_table import LOGGED_FORMATS, LoggedTable
from orderloom.storage.scratch import scratch_folder
from orderloom.storage.table import Table

SETTINGS = ("root", "format", "prefix", "database")


class Layer(StrEnum):
    """A directory of tables at the same pipeline stage."""

    LANDING = "landing"
    QUARANTINE = "quarantine"
    CONFORMED = "conformed"
    STAR = "star"
    CLEAN = "clean"


@dataclass(frozen=True)
class Warehouse:
    """Storage configuration and table accessors for the jobs.

    Attributes:
        root: A directory on any Hadoop-compatible file system.
        format: The Spark data source format for new tables.
        prefix: The dataset name, used to prefix file, landing table and catalog names.
        database: The catalog database for the star tables. Defaults to the current database.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    prefix: str = DEFAULT_PREFIX
    database: str | None = None

    @classmethod
    def from_conf(cls, spark: SparkSession, **overrides: str | None) -> Self:
        """Create a warehouse from ``spark.orderloom.<name>`` settings and any overrides."""
        values = {
            name: value
            for name in SETTINGS
            if (
                value := overrides.get(name)
                or spark.conf.get(f"spark.orderloom.{name}", None)
            )
        }
        if "root" not in values:
            raise ValueError("No storage root: pass one or set spark.orderloom.root")
        return cls(spark, **values)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str = DEFAULT_PREFIX) -> Self:
        """Create an empty temporary warehouse that lasts until the application exits."""
        return cls(spark, scratch_folder(spark), prefix=prefix)

    def table(self, layer: str, name: str, **options) -> Table:
        """Return a handle to the named table, which may not exist yet. See ``Table`` for options."""
        path = files.qualify_path(self.spark, f"{self.root}/{layer}/{name}")
        table_cls = LoggedTable if self.format in LOGGED_FORMATS else Table
        published_name = {Layer.STAR: name, Layer.CLEAN: f"clean_{name}"}.get(layer)
        catalog_name = published_name and self.catalog_name(published_name)
        return table_cls(
            self.spark, path, self.format, catalog_name=catalog_name, **options
        )

    def landing(self, spec: TableSpec) -> Table:
        """Return the table of a source's raw rows, stored as strings."""
        return self.table(Layer.LANDING, spec.landing_name(self.prefix))

    def quarantine(self, spec: TableSpec) -> Table:
        """Return the table of a source's typed rows missing a required key, across all runs."""
        return self.table(Layer.QUARANTINE, spec.name)

    def conformed(self, spec: TableSpec) -> Table:
        """Return the table of a source's typed rows that have all required keys."""
        keys = (name for name in ("order_id", "product_id") if name in spec.columns)
        return self.table(Layer.CONFORMED, spec.name, range_key=next(keys, None))

    def star(self, name: str) -> Table:
        """Return a fact or dimension table, bucketed for upserts by ``order_id`` if present."""
        return self.table(Layer.STAR, name, range_key="order_id")

    def clean(self, name: str) -> Table:
        """Return a fact or dimension table with repaired, deduplicated keys."""
        return self.table(Layer.CLEAN, name)

    def worklist(self, job: str) -> Table:
        """Return the table that tracks a job's pending work. It is not part of any layer."""
        return self.table("_worklists", job)

    def stored_tables(self, layer: Layer) -> dict[str, Table]:
        """Return a layer's readable tables, keyed by name."""
        dir_names = files.list_names(self.spark, f"{self.root}/{layer}")
        table_names = sorted(
            {*dir_names, *(name.removeprefix("_") for name in dir_names)}
        )
        return {
            name: table
            for name in table_names
            if (table := self.table(layer, name)).exists()
        }

    def catalog_name(self, name: str) -> str:
        """Return the catalog identifier used to query a star table in SQL."""
        prefixed = f"{self.prefix}_{name}"
        return f"{self.database}.{prefixed}" if self.database else prefixed
