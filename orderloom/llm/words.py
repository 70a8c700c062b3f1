"""Column expressions for text normalization, tokenization and shingling."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    translate,
)


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_words(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, ignoring whitespace and punctuation."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def shingles(words_col: str, width: int) -> Column:
    """Return all ``width``-word shingles as structs. Shorter input yields one null-padded shingle.

    Zips shifted slices because Spark generates code for that, whereas lambdas are interpreted.
    """
    num_shingles = greatest(size(words_col) - width + 1, lit(1))
    return arrays_zip(
        *(F.slice(words_col, offset + 1, num_shingles) for offset in range(width))
    )
