"""Count byte-level BPE tokens without materializing them.

Each pre-tokenized piece is a linked list of symbols, with its mergeable pairs in a min-heap by
rank. Each merge removes one symbol, so the token count is the byte count minus the merge count.
"""

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.llm.batches import sizes_to_offsets
from orderloom.llm.steps import repartition_for_text, sanitized_text
from orderloom.llm.tokenizer import WordTable, broadcast_tokenizer

MergeRanks = dict[tuple[str, str], int]


def count_tokens(
    documents: DataFrame, tokenizer_path: str, limit: int = 1024
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row.

    Counts match the tokenizers library without inserted special tokens, truncation or padding. A
    special token that appears literally in a text counts as one token.

    Rows are processed independently, so null ids, duplicate ids and duplicate rows are preserved.
    A null or empty text has 0 tokens. Texts are never truncated, and an n-byte word takes
    O(n log n) time. ``over_limit`` is false at exactly ``limit`` tokens. Other columns are ignored,
    and empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(
        documents.sparkSession, tokenizer_path, lossless=True
    )

    @arrow_udf("long")
    def count_text_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens_per_word, text_offsets in tokenizer.once(_word_counts).apply(
            batches
        ):
            yield pa.array(
                np.diff(sizes_to_offsets(tokens_per_word.to_numpy())[text_offsets])
            )

    texts = repartition_for_text(documents).select(
        "doc_id", sanitized_text().alias("text")
    )
    token_counts = texts.select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        count_text_tokens("text").alias("n_tokens"),
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > limit)


def count_merges(piece: str, ranks: MergeRanks) -> int:
    """Count the BPE merges in a piece, merging the lowest-rank pair first (leftmost on ties)."""
    # The empty string is both the sentinel at either end and the tombstone for merged symbols.
    symbols = [*piece, ""]
    prev_indices = list(range(-1, len(piece)))
    next_indices = list(range(1, len(piece) + 2))
    pair_ranks = enumerate(map(ranks.get, pairwise(piece)))
    heap = [(rank, left) for left, rank in pair_ranks if rank is not None]
    heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_idx = prev_indices[left]
        next_idx = next_indices[right]
        next_indices[left], prev_indices[next_idx] = next_idx, left
        num_merges += 1
        if (rank := ranks.get((symbols[prev_idx], merged))) is not None:
            heappush(heap, (rank, prev_idx))
        if (rank := ranks.get((merged, symbols[next_idx]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


def _word_counts(definition: str) -> WordTable:
    config = json.loads(definition)
    merges = config["model"]["merges"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    added_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    split_on_added_tokens = re.compile(
        "|".join(map(re.escape, added_tokens)) or "(?!)"
    ).split
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_word_tokens(word: bytes) -> int:
        segments = split_on_added_tokens(word.decode())
        num_tokens = len(segments) - 1
        for segment in segments:
            for piece, _ in pre_tokenize(segment):
                num_tokens += len(piece) - count_merges(piece, ranks)
        return num_tokens

    return WordTable(count_word_tokens, pa.int32())
