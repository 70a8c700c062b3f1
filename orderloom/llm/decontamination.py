"""Find short benchmark items inside long documents, using only DataFrame functions.

An item's *containment* in a document is the fraction of its distinct shingles found there. Its
MinHash sketch, the k smallest shingle hashes, is a random sample of those shingles, so a document
that contains the item also has one of those hashes, regardless of the document's length.

Both the required k and a sketch's largest hash depend on the item's size. Items are therefore
partitioned by size, and each partition has its own k and hash ceiling. A document is sketched for
each partition by keeping its hashes up to the ceiling: the longer the items, the sparser the
sketch. Candidate pairs with overlapping sketches are verified against the actual shingles.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.llm.steps import (
    settled,
    repartition_for_text,
    sanitized_text,
    exclude_ids,
)
from orderloom.llm.words import extract_words, shingles
from orderloom.operators.joins import (
    lookup_join,
    prefilter_by_keys,
    prefiltered_semi_join,
)

FALSE_NEGATIVE_PROBABILITY = 1e-9

# A shingle shared by more than this many items is boilerplate, such as an instruction.
_BOILERPLATE_ITEM_THRESHOLD = 16
# Prevents floating-point error from rounding a product such as 0.8 x 15 up past its true value.
_ROUNDING_TOLERANCE = 1e-9


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for pairs that meet ``min_containment``.

    Words are lowercased alphanumeric sequences. A small item's sketch has more hashes than a match
    may lack, so it is never missed. A larger item is missed with a probability of at most
    ``FALSE_NEGATIVE_PROBABILITY``.

    A text shorter than ``shingle_words`` is a single shingle, so such an item matches only a
    document with exactly those words. Text that is null or has no words matches nothing. Texts of
    any length are searched in full. In both inputs, rows with the same id (including null) are
    treated as parts of one text, so duplicate rows have no effect. Other columns are ignored, and
    the result is empty if either input is.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        benchmark: DataFrame with ``item_id`` and ``text``. Broadcast only if Spark deems it small.
        shingle_words: Number of words per shingle.
        min_containment: Minimum fraction of an item's shingles that must match to report a leak.
    """
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError("shingle_words must be positive and min_containment in (0, 1]")
    documents = repartition_for_text(documents).select("doc_id", "text")
    items = settled(_build_item_shingles(benchmark, shingle_words, min_containment))
    item_sketches = settled(_build_item_sketches(items, min_containment))

    doc_sketches = _build_document_sketches(documents, item_sketches, shingle_words)
    sketch_matches = lookup_join(
        doc_sketches, item_sketches, ["hash", "partition"], "inner"
    )
    candidates = settled(sketch_matches.select("doc_id", "item_id").distinct())

    doc_shingles = _explode_shingles(
        prefiltered_semi_join(documents, candidates, "doc_id"), "doc_id", shingle_words
    ).drop("hash")
    doc_shingles = prefiltered_semi_join(
        doc_shingles, settled(items.select("shingle").distinct()), "shingle"
    ).distinct()
    candidate_shingles = lookup_join(candidates, items, "item_id", "inner")
    matches = lookup_join(
        candidate_shingles, doc_shingles, ["doc_id", "shingle"], "semi"
    )
    leaks = (
        matches.groupBy("doc_id", "item_id", "size", "needed")
        .count()
        .filter("count >= needed")
    )
    return leaks.select("doc_id", "item_id", expr("count / size").alias("containment"))


def build_contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Report each row's ``doc_id``, ``contaminated`` flag and ``leaks``, sorted by item id."""
    leak = struct("item_id", "containment")
    by_document = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        F.max("containment").alias("max_containment"),
        sort_array(collect_list(leak)).alias("leaks"),
    )
    return lookup_join(documents.select("doc_id"), by_document, "doc_id").select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        zeroifnull("max_containment").alias("max_containment"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents whose id appears in ``leaks``, preserving all columns."""
    return exclude_ids(documents, settled(leaks.select("doc_id").distinct()))


def _build_item_shingles(
    benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return each item's distinct shingles ranked by hash, with total and required match counts.

    Boilerplate ranks last; otherwise every document containing it would become a candidate for
    every item that shares it.
    """
    item_shingles = _explode_shingles(benchmark, "item_id", shingle_words).distinct()
    boilerplate_flags = item_shingles.groupBy("shingle").agg(
        (count("*") > _BOILERPLATE_ITEM_THRESHOLD).alias("is_stock")
    )
    item_window = Window.partitionBy("item_id")
    size = count("*").over(item_window)
    return lookup_join(item_shingles, boilerplate_flags, "shingle").select(
        *item_shingles.columns,
        row_number().over(item_window.orderBy("is_stock", "hash")).alias("rank"),
        bool_or("is_stock").over(item_window).alias("has_stock"),
        size.alias("size"),
        _required_matches(size, min_containment).alias("needed"),
    )


def _build_item_sketches(items: DataFrame, min_containment: float) -> DataFrame:
    """Build each item's MinHash sketch. Partition p holds items with sizes in (2^(p-1), 2^p]."""
    partition = ceil(log2("size")).cast("int")
    max_size = F.pow(2, partition)
    exact_k = max_size - _required_matches(max_size, min_containment) + 1
    # A smaller k requires an unbiased sample, which items with boilerplate do not provide.
    probabilistic_k = math.ceil(
        math.log(
            FALSE_NEGATIVE_PROBABILITY,
            max(1 - min_containment, FALSE_NEGATIVE_PROBABILITY),
        )
    )
    sketch_size = least(exact_k, when(~col("has_stock"), probabilistic_k))
    sketches = items.filter(col("rank") <= sketch_size)
    return sketches.select(partition.alias("partition"), "hash", "item_id")


def _build_document_sketches(
    documents: DataFrame, item_sketches: DataFrame, shingle_words: int
) -> DataFrame:
    # There is one partition per power of two, so this collects a few dozen rows at most.
    ceilings = item_sketches.groupBy("partition").agg(F.max("hash")).collect()
    partitions = array(*(struct(*map(lit, row)) for row in ceilings))
    partitions = partitions.cast("array<struct<partition: int, ceiling: long>>")
    hashes = prefilter_by_keys(
        _explode_shingles(documents, "doc_id", shingle_words), item_sketches, "hash"
    )
    hashes_by_partition = hashes.select("doc_id", "hash", inline(partitions))
    return hashes_by_partition.filter("hash <= ceiling").drop("ceiling")


def _explode_shingles(rows: DataFrame, key: str, shingle_words: int) -> DataFrame:
    """Explode each text into one row per ``shingle``, with the key and the shingle's ``hash``."""
    tokenized = rows.select(key, extract_words(sanitized_text()).alias("words"))
    exploded = tokenized.select(key, inline(shingles("words", shingle_words)))
    word_columns = exploded.columns[1:]
    shingle = concat_ws(" ", *word_columns).alias("shingle")
    return exploded.select(key, shingle, xxhash64(*word_columns).alias("hash"))


def _required_matches(size: Column, min_containment: float) -> Column:
    return ceil(size * min_containment - _ROUNDING_TOLERANCE)
