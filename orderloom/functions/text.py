"""Normalise free text."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
)


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, strip accents, and collapse and trim whitespace.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF. Apply this to distinct
    values rather than to every row.
    """

    @pandas_udf("string")
    def normalize_nfd(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFD")

    unaccented = regexp_replace(normalize_nfd(text), r"\p{M}", "")
    return trim(regexp_replace(lower(unaccented), r"\s+", " "))


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase word tokens. Each emoji or other symbol is a separate token."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]++|\p{So}"), 0)
