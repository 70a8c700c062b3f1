"""Replace PII with format-preserving pseudonyms.

Each value is validated, then mapped to a valid value of the same format by a keyed permutation.
Equal values get the same pseudonym across documents and runs, distinct values never collide, and no
lookup table has to be shuffled or stored. Anyone with the secret key can reverse the mapping.
"""

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from orderloom.llm.feistel import Permutation
from orderloom.llm.pii_formats import FORMATS, WORD_CHAR_PATTERN
from orderloom.llm.steps import repartition_for_text

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()})
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})

_PII_PREFILTER_PATTERN = re.compile("[0-9@]")
# Don't match inside a longer word or dotted number, but allow a trailing time or phone extension.
_PII_PATTERN = re.compile(
    rf"(?<!{WORD_CHAR_PATTERN})(?!(?<=[0-9]\.)[0-9])(?:"
    + "|".join(f"({pii_format.pattern})" for pii_format in FORMATS)
    + rf")(?:(?!{WORD_CHAR_PATTERN}|(?<=[0-9])\.[0-9])|(?=T[0-9]{{2}}:)|(?<=[0-9])(?=x[0-9]))"
)


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the replacement ``spans`` for every row.

    Replaces card numbers that pass the Luhn check, IBANs with valid check digits, issuable US
    social security numbers, IPv4 and IPv6 addresses, phone numbers after the country code, email
    local parts, and dates from 1900 to 2099, either numeric or with an English, French, German or
    Spanish month name. Separators are preserved and check digits are recomputed. Each span has a
    ``kind`` and zero-based ``start`` and ``stop`` code point offsets into the new text. In scripts
    without spaces, such as Chinese, a value may be adjacent to the surrounding words. Such
    characters are treated as surrounding text if they precede a local part in another script.

    Rows are processed independently, so null ids, duplicate ids and duplicate rows are preserved.
    Null and empty texts are returned unchanged, with no spans. Texts are never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    rewritten = _rewrite_pii(Permutation(key)).alias("new")
    return (
        repartition_for_text(documents)
        .select("doc_id", rewritten)
        .select("doc_id", "new.*")
    )


def apply_pseudonyms(documents: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in ``text`` as ``pseudonymize`` does, preserving all other columns."""
    return repartition_for_text(documents).withColumn(
        "text", _rewrite_pii(Permutation(key))["text"]
    )


def restore_originals(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``apply_pseudonyms``.

    Restored values may be formatted differently, such as a date without its leading zeros. A
    grouped card number that directly follows other four-digit groups may be misparsed, because
    those groups can pass the Luhn check together with part of its pseudonym.
    """
    return repartition_for_text(documents).withColumn(
        "text", _rewrite_pii(Permutation(key, backward=True))["text"]
    )


def rewrite(
    text: str, permutation: Permutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII values permuted, and a (kind, start, stop) span for each."""
    if not _PII_PREFILTER_PATTERN.search(text):
        return text, []
    parts = []
    spans = []
    search_pos = 0
    input_pos = 0
    output_pos = 0
    while match := _PII_PATTERN.search(text, search_pos):
        kind, _, replace = FORMATS[match.lastindex - 1]
        if pseudonym := replace(match[0], permutation):
            start = output_pos + match.start() - input_pos
            parts += text[input_pos : match.start()], pseudonym
            input_pos = match.end()
            output_pos = start + len(pseudonym)
            spans.append((kind, start, output_pos))
        # An invalid match may overlap a valid value, e.g. when a year precedes a card number.
        search_pos = max(input_pos, match.start() + 1)
    return "".join([*parts, text[input_pos:]]), spans


def _rewrite_pii(permutation: Permutation) -> Column:
    if not permutation.key:
        raise ValueError("The key must not be empty")

    @arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite_udf(texts: pa.Array) -> pa.Array:
        results = (
            rewrite(text.as_py(), permutation) if text.is_valid else (None, [])
            for text in texts
        )
        return pa.array(results, _REWRITE_RESULT_TYPE, size=len(texts))

    return rewrite_udf(make_valid_utf8(col("text").cast("string")))
