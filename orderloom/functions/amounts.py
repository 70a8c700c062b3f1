"""Numeric helpers that exclude invalid values from aggregates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when


def finite_or_null(amount: Column | str) -> Column:
    """Return the amount, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    amount = col(amount) if isinstance(amount, str) else amount
    return when(F.abs(amount) < math.inf, amount)


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows where ``condition`` is true, ignoring nulls."""
    return avg(condition.cast("int"))
