"""Cast a raw table and validate its required keys. Each row is either conformed or quarantined."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit

from orderloom.functions.casts import safe_cast
from orderloom.schema import TableSpec


def with_loading_date(df: DataFrame, loading_date: str) -> DataFrame:
    """Add a ``loading_date`` column as a yyyy-MM-dd string."""
    return df.withColumn("loading_date", lit(loading_date))


def cast_columns(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to their declared types, passing other columns through unchanged."""
    return raw_df.withColumns(
        {
            name: safe_cast(name, data_type)
            for name, data_type in spec.typed_columns.items()
        }
    )


def has_missing_key(spec: TableSpec) -> Column:
    """Check whether any required key is null. Blank strings count as present."""
    return reduce(or_, (isnull(key) for key in spec.required_keys))


def get_conformed_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed rows that have all required keys, including duplicates."""
    return cast_columns(raw_df.filter(~has_missing_key(spec)), spec)


def get_quarantined_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed rows missing a required key, with the table's quarantine ``reason``."""
    return with_quarantine_reason(
        cast_columns(raw_df.filter(has_missing_key(spec)), spec), spec
    )


def with_quarantine_reason(rejected_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's quarantine ``reason`` as a column."""
    return rejected_df.withColumn("reason", lit(spec.reason))
