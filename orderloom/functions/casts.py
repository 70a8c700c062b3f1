"""Cast exported string columns to numeric and timestamp types.

Malformed values become null instead of failing the job, regardless of the session's ANSI mode, and
surrounding whitespace is ignored. The expressions are written in SQL because nearly every plan
needs dozens of them, and one string is much faster to send to the JVM than a Column expression tree.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from orderloom.functions.identifiers import quoted

_DECIMAL_PATTERN = r"^\s*([+-]?)(?=\.?\d)(\d*)\.\d*\s*$"
# The sign, a zero in case there is no digit before the decimal point, and the integer digits.
_INTEGER_PART_REPLACEMENT = r"$1\0$2"
_FLOAT_PATTERN = r"^\s*(NaN|[+-]?(Infinity|(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?))\s*$"
_DATE_PREFIX_PATTERN = r"^\s*\d{4}-\d\d?-\d\d?"
_TIMEZONE_PATTERN = _DATE_PREFIX_PATTERN + r"[ T]\d+:\d+:[\d.]+\s*[A-Za-z+-]"
_STANDARD_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_SESSION_IS_UTC = "endswith(date_format(timestamp_seconds(0), 'VV'), 'UTC')"


def safe_cast(column: str, data_type: str) -> Column:
    """Cast a string column to a Spark SQL type, returning null for malformed values."""
    col_sql = quoted(column)
    if data_type == "int":
        return expr(_parse_int(col_sql))
    if data_type in ("float", "double"):
        return expr(_parse_float(col_sql, data_type))
    if data_type == "timestamp":
        return expr(_parse_timestamp(col_sql))
    return expr(f"try_cast({col_sql} AS {data_type})")


def _parse_int(col_sql: str) -> str:
    """Build an int cast that truncates decimals ("2.7" to 2), which ``try_cast`` alone rejects."""
    integer_part = f"regexp_replace({col_sql}, r'{_DECIMAL_PATTERN}', r'{_INTEGER_PART_REPLACEMENT}')"
    return f"try_cast(if(contains({col_sql}, '.'), {integer_part}, {col_sql}) AS INT)"


def _parse_float(col_sql: str, data_type: str) -> str:
    """Build a float cast that rejects Java-specific forms such as "12f", "inf" and "0x1p3".

    Of these, only hexadecimal ends in a digit, so nearly all values skip the regex.
    """
    is_hex = f"contains({col_sql}, 'x') OR contains({col_sql}, 'X')"
    is_plain = f"right({col_sql}, 1) BETWEEN '0' AND '9' AND NOT ({is_hex})"
    return f"try_cast(if({is_plain} OR {col_sql} RLIKE r'{_FLOAT_PATTERN}', {col_sql}, NULL) AS {data_type})"


def _parse_timestamp(col_sql: str) -> str:
    """Build a cast for ISO dates and timestamps that defaults to UTC, not the session time zone.

    Nearly all values use the standard format, so a fast path tries that first, without a regex.
    Parsing a time zone doubles the cost, so the fast path appends none if the session is in UTC.
    """
    fast_path = f"""
        CASE WHEN octet_length({col_sql}) = {_STANDARD_TIMESTAMP_LENGTH} AND substr({col_sql}, 5, 1) = '-'
            THEN if({_SESSION_IS_UTC}, {col_sql}, {col_sql} || 'Z')
        END"""
    fallback = f"""
        CASE
            WHEN {col_sql} RLIKE r'{_TIMEZONE_PATTERN}' THEN {col_sql}
            WHEN {col_sql} RLIKE r'{_DATE_PREFIX_PATTERN}'
                THEN string(try_cast({col_sql} AS TIMESTAMP_NTZ)) || 'Z'
        END"""
    return f"coalesce(try_cast({fast_path} AS TIMESTAMP_LTZ), try_cast({fallback} AS TIMESTAMP_LTZ))"
