"""Encode ids compactly to reduce the cost of shuffles and sorts.

Spark's shuffle compression does not shrink random hex digits, so a 32-digit lowercase hex id is
packed into 16 bytes. Any other string is kept, with a one-byte prefix if it is 16 bytes or longer.
Packed ids are therefore equal if and only if the original ids are, and nulls are preserved.

Use packed ids only for joining, grouping and counting. They keep the string type because Spark
estimates binary values to be five times as large when deciding what to broadcast.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orderloom.functions.identifiers import quoted

_PACK_SQL = """CASE
    WHEN octet_length({id}) = 32 AND lower(hex(unhex({id}))) = {id} THEN string(unhex({id}))
    WHEN octet_length({id}) >= 16 THEN concat('.', {id})
    ELSE {id}
END"""
_UNPACK_SQL = """CASE
    WHEN octet_length({id}) = 16 THEN lower(hex({id}))
    WHEN octet_length({id}) > 16 THEN string(substring(binary({id}), 2))
    ELSE {id}
END"""


def pack_ids(df: DataFrame, id_columns: Iterable[str]) -> DataFrame:
    """Replace the given string id columns with their packed form."""
    return _convert_ids(df, id_columns, _PACK_SQL)


def unpack_ids(df: DataFrame, id_columns: Iterable[str]) -> DataFrame:
    """Restore the original values of columns packed by ``pack_ids``."""
    return _convert_ids(df, id_columns, _UNPACK_SQL)


def _convert_ids(df: DataFrame, id_columns: Iterable[str], template: str) -> DataFrame:
    return df.withColumns(
        {name: expr(template.format(id=quoted(name))) for name in id_columns}
    )
