"""Build composite sort keys for comparing rows."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from orderloom.functions.identifiers import quoted


def nulls_last(*columns: str) -> Column:
    """Build a struct that sorts by the given columns in order, with nulls last."""
    fields = ", ".join(f"isnull({name}), {name}" for name in map(quoted, columns))
    return expr(f"struct({fields})")
