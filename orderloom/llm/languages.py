"""Tell a text's language by which language's sample compresses it best.

The model is one zstandard raw-content dictionary per language: plain excerpts of its documents.
Only letters count, in lower case. A text is compressed in short blocks, since a long one would
soon refer to itself rather than to the dictionary.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    pmod,
    regexp_replace,
    row_number,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from orderloom.llm.steps import repartition_for_text, sanitized_text
from orderloom.operators.combine import create_literal_df

UNDETERMINED = "und"
MIN_MARGIN = 0.02
MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 256 << 20

_COMPRESSION_LEVEL = 5
_BLOCK_BYTES = 2048
# Without a compressible tail, zstandard would store a few words raw under every dictionary.
_TAIL_PADDING = bytes(32)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def train_language_dictionaries(
    labelled: DataFrame, sample_rows: int = 1000, excerpt_chars: int = 200
) -> dict[str, bytes]:
    """Build a dictionary for each ``lang`` of the texts, the commonest language first.

    Rows with a null ``lang`` or without a letter are not used, and copies of a text count once.

    Args:
        labelled: Has ``text`` and ``lang``. Nothing else is read.
        sample_rows: The most texts that are used of one language. They are chosen by their hash.
        excerpt_chars: The most characters that are used of one text, from a place of its own.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` languages.
    """
    usable = labelled.where(isnotnull("lang") & _has_letter())
    usable = usable.select(
        col("lang").cast("string"), "text", xxhash64("text").alias("lot")
    )
    sizes = usable.groupBy("lang").agg(approx_count_distinct("lot").alias("texts"))
    languages = sizes.orderBy(desc("texts"), "lang").take(MAX_LANGUAGES + 1)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")

    # With these few counts at hand, each language is thinned out before any text is shuffled.
    counts = create_literal_df(usable.sparkSession, languages, "lang string, n long")
    sized = usable.join(broadcast(counts), "lang")
    drawn = sized.where(pmod("lot", greatest("n", lit(1))) < 2 * sample_rows)
    drawn = drawn.select("lang", "lot", _normalized_text().alias("letters"))
    places = greatest(length("letters") - excerpt_chars + 1, lit(1))
    excerpt = substring("letters", pmod(F.hash("lot"), places) + 1, lit(excerpt_chars))
    excerpts = drawn.select("lang", "lot", excerpt.alias("excerpt")).distinct()
    number = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    sample = excerpts.withColumn("number", number).where(col("number") <= sample_rows)

    parts = {row.lang: [] for row in languages}
    for row in sorted(sample.collect()):
        parts[row.lang].append(row.excerpt)
    return {language: "".join(texts).encode() for language, texts in parts.items()}


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and whether it is ``rejected`` for every row.

    The score, from 0 to 1, is the share of bytes that the best dictionary saves over the next best,
    or over none if there is only one. A text under ``min_margin`` keeps its guess but is rejected.
    A tie goes to the language that is listed first.

    A text that is null or has no letter is ``und``, scores 0 and is rejected. So is every text if
    there are no dictionaries. Texts of any length count in full. Each row stands alone, so null and
    repeated ids and rows pass through. Other columns are ignored, and no rows give no rows.
    """
    guessed = repartition_for_text(documents).select(
        "doc_id", _predict_language(documents, dictionaries).alias("guess")
    )
    rejected = ~_is_accepted(col("guess"), min_margin)
    return guessed.select("doc_id", "guess.*", rejected.alias("rejected"))


def drop_unidentified(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """The documents, with all their columns, that ``identify_languages`` does not reject."""
    return repartition_for_text(documents).where(
        _is_accepted(_predict_language(documents, dictionaries), min_margin)
    )


class _Classifier:
    """The compressors of one task."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        self._languages = list(dictionaries)
        rivals = [*dictionaries.values(), b""][: max(len(dictionaries), 2)]
        self._compressors = [_build_compressor(content).compress for content in rivals]
        self._overhead = min(
            len(compress(_TAIL_PADDING)) for compress in self._compressors
        )

    def guess(self, letters: bytes | None) -> tuple[str, float]:
        if letters is None or not self._languages:
            return UNDETERMINED, 0.0
        starts = range(0, len(letters), _BLOCK_BYTES)
        blocks = [
            letters[start : start + _BLOCK_BYTES] + _TAIL_PADDING for start in starts
        ]
        sizes = [
            max(sum(map(len, map(compress, blocks))) - self._overhead * len(blocks), 1)
            for compress in self._compressors
        ]
        best = min(range(len(self._languages)), key=sizes.__getitem__)
        return self._languages[best], max(1 - sizes.pop(best) / min(sizes), 0.0)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        dict_size=len(content),
        min_match=4,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


def _predict_language(
    documents: DataFrame, dictionaries: Mapping[str, bytes]
) -> Column:
    if sum(map(len, dictionaries.values())) > MAX_MODEL_BYTES:
        raise ValueError(f"The dictionaries take more than {MAX_MODEL_BYTES} bytes")
    model = documents.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def guesses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(model.value)
        for texts in batches:
            yield pa.array(
                [classifier.guess(text.as_py()) for text in texts], _PREDICTION_TYPE
            )

    return guesses(when(_has_letter(), _normalized_text()).cast("binary"))


def _is_accepted(guess: Column, min_margin: float) -> Column:
    return (guess["lang_pred"] != UNDETERMINED) & (guess["score"] >= min_margin)


def _has_letter() -> Column:
    return col("text").cast("string").rlike(r"\p{L}")


def _normalized_text() -> Column:
    """The words in lower case, each between single blanks."""
    padded = concat(lit(" "), lower(sanitized_text()), lit(" "))
    return regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")
