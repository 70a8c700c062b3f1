"""Discover and read the CSV sources in a folder.

A source is a ``*.csv`` file, or a ``*.csv`` folder whose part files each start with the header.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from orderloom.functions.csv_text import SINGLE_LINE, Dialect
from orderloom.schema import required_tables
from orderloom.sources.naming import is_source, table_name
from orderloom.storage import files
from orderloom.storage.scratch import scratch_folder


class MissingSourcesError(ValueError):
    """Raised when a source folder is missing required tables, which are listed in ``tables``."""

    def __init__(self, folder: str, tables: list[str]) -> None:
        super().__init__(f"{folder} has no source for: {', '.join(tables)}")
        self.tables = tables


def find_sources(spark: SparkSession, folder: str, prefix: str) -> dict[str, str]:
    """Map each table to its source path. If several match, use the name that sorts last.

    Raises:
        MissingSourcesError: If any of the nine required tables has no source.
    """
    file_names = lit(files.list_names(spark, folder)).cast("array<string>")
    listing_df = spark.range(0, 1, numPartitions=1).select(
        explode(file_names).alias("name")
    )
    sources_df = listing_df.filter(is_source(listing_df.name)).select(
        "name", table_name(listing_df.name, prefix)
    )
    source_paths = {
        table: f"{folder}/{name}" for name, table in sorted(sources_df.collect())
    }
    if missing_tables := [
        table for table in required_tables(prefix) if table not in source_paths
    ]:
        raise MissingSourcesError(folder, missing_tables)
    return source_paths


def read_source(
    spark: SparkSession, path: str, dialect: Dialect = SINGLE_LINE
) -> DataFrame:
    """Read a CSV source using its header, with all columns as strings and empty fields as null.

    A part file with a mismatched header fails the read, rather than shifting its values into
    the wrong columns. Files are only splittable across tasks in single-line mode.
    """
    if path.rpartition("/")[2].startswith("_"):
        # Spark's readers skip names that start with an underscore, so read from a copy.
        hidden_path = path
        path = f"{scratch_folder(spark)}/source.csv"
        files.copy(spark, hidden_path, path)
    has_part_files = files.is_folder(spark, path)
    reader = spark.read.options(
        **dialect.reader_options, enforceSchema=not has_part_files
    )
    return reader.csv(files.escape_glob(path))
