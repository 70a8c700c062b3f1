"""Register stored tables in the session's configured catalog."""

import logging

from pyspark.sql import SparkSession

from orderloom.storage.scratch import is_scratch
from orderloom.storage.table import Table

CATALOG_SETTING = "spark.sql.catalogImplementation"

logger = logging.getLogger(__name__)


def register_external(table: Table, name: str) -> None:
    """Register ``name`` as an external table at the table's path, without modifying its files.

    The registration stays valid across later writes unless the schema or format changes.
    Dropping it does not delete the files. If the catalog is persistent, a scratch table is
    registered as a temporary view instead, so the entry does not outlive its data.

    Raises:
        ValueError: If the name belongs to a view or a managed table, or if a scratch table would
            replace a persistent one. The existing entry is left unchanged.
    """
    spark = table.spark
    df = table.read()
    table_format = table.stored_format()
    use_temp_view = is_scratch(table.path) and catalog_lasts(spark)
    if use_temp_view:
        spark.catalog.dropTempView(name)
    if metadata := _describe_table(spark, name):
        if metadata.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if is_scratch(table.path) and not is_scratch(metadata["Location"]):
            raise ValueError(
                f"{name} belongs to a lasting table at {metadata['Location']}"
            )
        if (
            metadata.get("Provider") == table_format
            and spark.table(name).dtypes == df.dtypes
        ):
            spark.sql(
                "ALTER TABLE IDENTIFIER(?) SET LOCATION ?", args=[name, table.path]
            )
            spark.catalog.refreshTable(name)
            return
        spark.sql("DROP TABLE IDENTIFIER(?)", args=[name])
    if use_temp_view:
        df.createTempView(name)
    else:
        spark.catalog.createTable(
            name, table.path, table_format, df.schema, **table.read_options
        )


def is_registered(table: Table, name: str) -> bool:
    """Return whether the catalog entry for ``name`` points to this table's path."""
    return _describe_table(table.spark, name).get("Location") == table.path


def catalog_lasts(spark: SparkSession) -> bool:
    """Return whether catalog entries persist after the process exits."""
    is_custom_catalog = spark.catalog.currentCatalog() != "spark_catalog"
    return is_custom_catalog or spark.conf.get(CATALOG_SETTING) != "in-memory"


def warn_if_catalog_is_ephemeral(spark: SparkSession, root: str) -> None:
    """Warn if the tables under ``root`` are persistent but the catalog is in memory."""
    if not catalog_lasts(spark) and not is_scratch(root):
        logger.warning(
            "The catalog is in memory, so the names of the tables in %s end with this process. "
            "Set %s=hive to keep them, or register them again in each session.",
            root,
            CATALOG_SETTING,
        )


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    description = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", args=[name]
    ).collect()
    return {row.col_name: row.data_type for row in description}
