"""Parse CSV text stored in a column.

Spark's CSV reader needs files, and ``from_csv`` needs one schema for all rows. An archive stores
each file's text in a cell, with its own header, so it is parsed with string functions.
All regex quantifiers are possessive, so long values cause no backtracking or recursion.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Dialect:
    """Quoting and escaping rules for CSV fields.

    Attributes:
        multi_line: Whether a quoted field may contain line breaks.
        escape: The character that escapes a quote inside a quoted field.
        quoted: Regex for a quoted field, starting at its opening quote.
        markup: Regex for the quotes and escapes in such a field; group 1 is the text to keep.
    """

    multi_line: bool
    escape: str
    quoted: str
    markup: str

    @property
    def reader_options(self) -> Mapping[str, str | bool]:
        """The equivalent options for Spark's CSV reader."""
        return {"header": True, "multiLine": self.multi_line, "escape": self.escape}


# Spark's default. An unterminated quote extends to the end of its line.
SINGLE_LINE = Dialect(
    multi_line=False,
    escape="\\",
    quoted=r'"(?:[^"\\]++|\\["\\]?+)*+(?:"\s*+)?+',
    markup=r'\A"|"\s*+\z|\\(["\\])',
)

RFC_4180 = Dialect(
    multi_line=True,
    escape='"',
    quoted=r'"(?:[^"]++|"")*+"',
    markup=r'\A"|"\z|"(")',
)


def split_records(content: Column, dialect: Dialect) -> Column:
    """Split a file into records, header first, dropping the byte order mark and blank lines."""
    text = _strip_byte_order_mark(content)
    text = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    records = split(text, "\n")
    if dialect.multi_line:
        field = _field_pattern(dialect)
        quote_aware = regexp_extract_all(text, lit(f"(?!\n){field}(?:,{field})*+"), 0)
        records = when(content.contains('"'), quote_aware).otherwise(records)
    return F.filter(records, lambda record: record.rlike(r"\S"))


def first_line(content: Column) -> Column:
    """Return a file's first non-blank line, or null, without splitting the rest of the text."""
    line_pattern = r"(?<![^\r\n])[^\S\r\n]*+\S[^\r\n]*+"
    return regexp_substr(_strip_byte_order_mark(content), lit(line_pattern))


def split_fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into unquoted values. Fields with text after the closing quote stay as is."""

    def unquote(field: Column) -> Column:
        is_quoted = field.startswith('"') & field.rlike(rf"\A{dialect.quoted}\z")
        return when(is_quoted, regexp_replace(field, dialect.markup, "$1")).otherwise(
            field
        )

    values = transform(_extract_quote_aware_fields(record, dialect), unquote)
    return when(record.contains('"'), values).otherwise(split(record, ","))


def field_count(record: Column, dialect: Dialect) -> Column:
    """Count the fields in a record, including empty ones."""
    comma_count = octet_length(record) - octet_length(replace(record, lit(",")))
    quote_aware = size(_extract_quote_aware_fields(record, dialect))
    return when(record.contains('"'), quote_aware).otherwise(comma_count + 1)


def parse_header(header: Column, dialect: Dialect) -> Column:
    """Return column names without enclosing quotes, or an empty array if there is no header."""
    names = transform(
        _extract_quote_aware_fields(header, dialect),
        lambda name: regexp_replace(name, r'(?s)\A"(.*)"\z', "$1"),
    )
    return coalesce(names, array())


def _strip_byte_order_mark(content: Column) -> Column:
    rest = substr(content, lit(2))
    return when(content.startswith(_BYTE_ORDER_MARK), rest).otherwise(content)


def _field_pattern(dialect: Dialect) -> str:
    return f"(?:{dialect.quoted})?+[^,\n]*+"


def _extract_quote_aware_fields(record: Column, dialect: Dialect) -> Column:
    pattern = lit(f",({_field_pattern(dialect)})")
    return regexp_extract_all(concat(lit(","), record), pattern, 1)
