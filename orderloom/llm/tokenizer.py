"""Run a BPE tokenizer from the tokenizers library once per distinct word rather than per text.

These tokenizers pre-tokenize before merging, and some boundaries are context-independent: a space
or line feed after non-whitespace, and a punctuation mark after a letter. The span between two such
boundaries, called a word here, always encodes to the same tokens.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from pathlib import Path
from string import ascii_letters
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from orderloom.llm.batches import get_data_and_offsets, sizes_to_offsets, slice_texts
from orderloom.llm.steps import repartition_for_text, sanitized_text

Built = TypeVar("Built")

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20

_MAX_BUFFERED_SLICES = 32
_KNOWN_WORD_BYTES = 6 << 20
_MAX_CACHED_WORDS = 170_000
_MAX_CACHED_WORD_BYTES = 128
_CACHE_RESET_FACTOR = 10
_LATIN_LETTERS = list(filter(str.isalpha, map(chr, range(256))))
# Excludes apostrophes, which occur in words, and brackets, pipes, etc., used in special tokens.
_PUNCTUATION = '.,:;!?"#$%&*+='
_PROBE_TEXT = (
    "It's  a\n\n test,\t \N{NO-BREAK SPACE} of 12 breaks...\nDone? Yes!\n e.g. :) "
)


def _build_boundary_table() -> np.ndarray:
    """Build a word boundary lookup table, indexed by the bytes before and after a position."""
    whitespace = filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
    table = np.zeros((256, 256), bool)
    table[:, list(b" \n")] = True
    table[[char.encode()[-1] for char in whitespace]] = False
    table[np.ix_(list(ascii_letters.encode()), list(_PUNCTUATION.encode()))] = True
    return table


IS_WORD_BOUNDARY = _build_boundary_table()


class WordCache(dict):
    """Caches a function's results for short words, up to a limit of ``words`` entries.

    The first words seen include nearly all common ones. The cache is cleared periodically in case
    the word distribution changes.
    """

    def __init__(self, compute: Callable[[bytes], object], words: int) -> None:
        self._compute = compute
        self._words = words
        self._misses = 0

    def of_all(self, words: pa.Array) -> list:
        """Return the result for each word, computing it on a cache miss."""
        return list(map(self.__getitem__, words.to_numpy(zero_copy_only=False)))

    def __missing__(self, word: bytes) -> object:
        result = self._compute(word)
        self._misses += 1
        if self._misses % (_CACHE_RESET_FACTOR * self._words) == 0:
            self.clear()
        if len(self) < self._words and len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = result
        return result


class WordTable:
    """Applies a function once per distinct word in a stream of texts.

    Buffers a few megabytes of text and finds uncached words with Arrow dictionary encoding. This is
    twice as fast as ``WordCache``, which returns results without buffering.
    """

    def __init__(
        self, compute: Callable[[bytes], object], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._words = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)

    def apply(
        self, batches: Iterable[pa.Array]
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """For each chunk of texts, yield the per-word results and each text's offset into them."""
        word_chunks = (
            split_words(texts[chunk])
            for texts in batches
            for chunk in slice_texts(texts)
        )
        while buffered := list(islice(word_chunks, _MAX_BUFFERED_SLICES)):
            vocabularies = [self._words, *(words.dictionary for words, _ in buffered)]
            merged = pa.concat_arrays(vocabularies).dictionary_encode()
            new_results = self._computed(merged.dictionary[len(self._words) :])
            results = pa.concat_arrays([self._results, *new_results])
            vocabulary_ranges = pairwise(
                sizes_to_offsets([len(vocabulary) for vocabulary in vocabularies])[1:]
            )
            for (words, text_offsets), (start, stop) in zip(
                buffered, vocabulary_ranges, strict=True
            ):
                yield results.take(merged.indices[start:stop]).take(
                    words.indices
                ), text_offsets
            # Cache the first words seen, which include nearly all common ones.
            num_cached = np.searchsorted(
                get_data_and_offsets(merged.dictionary)[1][1:], _KNOWN_WORD_BYTES
            )
            self._words, self._results = (
                merged.dictionary[:num_cached],
                results[:num_cached],
            )

    def _computed(self, words: pa.Array) -> Iterator[pa.Array]:
        for chunk in slice_texts(words):
            chunk_words = words[chunk].to_numpy(zero_copy_only=False)
            yield pa.array(list(map(self._compute, chunk_words)), self._results.type)


class WordEncoder:
    """Encodes UTF-8 texts like ``tokenizers``, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._memo = WordCache(_build_id_packer(definition), _MAX_CACHED_WORDS)

    def encode_short(self, text: bytes) -> bytes:
        """Return the token ids of a short text, packed as 32-bit integers."""
        return self._memo[text]

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, text_offsets = split_words(texts)
        packed = pa.array(self._memo.of_all(words.dictionary), pa.binary())
        return _unpack_id_lists(packed.take(words.indices), text_offsets)


class SharedTokenizer:
    """A tokenizer definition broadcast to the executors."""

    def __init__(self, spark: SparkSession, definition: str) -> None:
        self._shared = spark.sparkContext.broadcast((definition, {}))

    def once(self, factory: Callable[[str], Built]) -> Built:
        """Return ``factory(definition)``, cached while a Python worker's tasks use the broadcast."""
        definition, cache = self._shared.value
        if factory.__name__ not in cache:
            cache[factory.__name__] = factory(definition)
        return cache[factory.__name__]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_tokenizer(
    spark: SparkSession, path: str, lossless: bool = False
) -> SharedTokenizer:
    """Read a tokenizer definition on the driver and broadcast it to the executors.

    Raises:
        ValueError: If the file is too large to broadcast, or is not a BPE tokenizer that splits at
            every word boundary. With ``lossless``, also if tokens do not preserve the input bytes.
    """
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    config = json.loads(Path(path).read_bytes()) | {"truncation": None, "padding": None}
    model = config["model"]
    definition = json.dumps(config)
    if (
        model["type"] != "BPE"
        or model.get("dropout")
        or not _splits_at_word_boundaries(definition)
    ):
        raise ValueError(
            f"{path} is not a BPE tokenizer that encodes each word on its own"
        )
    is_byte_level = (config["pre_tokenizer"] or {}).get("type") == "ByteLevel"
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if lossless and (
        config["normalizer"]
        or not is_byte_level
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return SharedTokenizer(spark, definition)


def tokenize(documents: DataFrame, path: str, end_id: int | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and untruncated token ``ids``, appending ``end_id`` if given.

    Null texts are treated as empty. Rows are processed independently, so a filter on ``doc_id`` can
    be pushed down to skip tokenizing the other rows.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, path)

    @arrow_udf("array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed, text_offsets in tokenizer.once(_id_table).apply(batches):
            id_lists = _unpack_id_lists(packed, text_offsets)
            yield id_lists if end_id is None else _append_to_lists(id_lists, end_id)

    return repartition_for_text(documents).select(
        "doc_id", encode_texts(sanitized_text()).alias("ids")
    )


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the word boundaries between adjacent bytes."""
    prev_bytes = data[:-1].astype(np.uint16)
    # UTF-8 lead byte C3 marks an accented Latin-1 letter, except for the signs U+00D7 and U+00F7.
    accented = np.flatnonzero(prev_bytes[:-1] == 0xC3) + 1
    prev_bytes[accented[~np.isin(prev_bytes[accented], list("×÷".encode()))]] = ord("a")
    return IS_WORD_BOUNDARY.ravel().take(prev_bytes << 8 | data[1:])


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat, dictionary-encoded array of all words and each text's offset into it."""
    data, offsets = get_data_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_word_boundaries(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _id_table(definition: str) -> WordTable:
    return WordTable(_build_id_packer(definition), pa.large_binary())


def _build_id_packer(definition: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes a text to token ids, packed as 32-bit integers."""
    tokenizer = Tokenizer.from_str(definition)
    split_latin_word = _build_latin_word_splitter(tokenizer)
    apply_bpe = tokenizer.model.tokenize

    def encode_and_pack(data: bytes) -> bytes:
        text = data.decode()
        if pieces := split_latin_word(text):
            ids = [token.id for piece in pieces for token in apply_bpe(piece)]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return array("i", ids).tobytes()

    return encode_and_pack


def _unpack_id_lists(packed: pa.Array, text_offsets: np.ndarray) -> pa.ListArray:
    data, offsets = get_data_and_offsets(packed)
    return pa.ListArray.from_arrays(offsets[text_offsets] // 4, data.view("i4"))


def _append_to_lists(lists: pa.ListArray, value: int) -> pa.ListArray:
    offsets = lists.offsets.to_numpy()
    values = np.insert(lists.values.to_numpy(), offsets[1:], value)
    return pa.ListArray.from_arrays(offsets + np.arange(len(offsets)), values)


def _build_latin_word_splitter(
    tokenizer: Tokenizer,
) -> Callable[[str], list[str] | None]:
    """Build a fast-path pre-tokenizer for Latin-letter words that returns None for other input.

    In the library, normalization and pre-tokenization take twice as long as merging. For these
    words they reduce to a per-character mapping, which is precomputed by probing the tokenizer.
    """

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    pieces_by_letter = {
        letter: pre_tokenize(f"a{letter}a") for letter in _LATIN_LETTERS
    }
    char_map = {
        ord(letter): pieces[0][1:-1]
        for letter, pieces in pieces_by_letter.items()
        if len(pieces) == 1
    }
    prefix_map = {prefix: pre_tokenize(f"{prefix}a") for prefix in ("", " ", "\n")}
    prefix_map = {
        prefix: (pieces[:-1], pieces[-1][:-1]) for prefix, pieces in prefix_map.items()
    }
    match_word = re.compile(f"([ \n]?)([{''.join(map(chr, char_map))}]+)").fullmatch

    def split_latin_word(word: str) -> list[str] | None:
        if not (match := match_word(word)):
            return None
        leading_pieces, word_prefix = prefix_map[match[1]]
        return [*leading_pieces, word_prefix + match[2].translate(char_map)]

    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        (lambda word: None)
        if any(match_word(f"{token}a") for token in added_tokens)
        else split_latin_word
    )


def _splits_at_word_boundaries(definition: str) -> bool:
    tokenizer = Tokenizer.from_str(definition)
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join(
        [
            _PROBE_TEXT,
            *added_tokens,
            *(f"é{mark}a" for mark in _PUNCTUATION),
            _PROBE_TEXT,
        ]
    )
    words, _ = split_words(pa.array([probe]))

    def count_pieces(text: str) -> int:
        return len(set(tokenizer.encode(text, add_special_tokens=False).word_ids))

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe_words = [word.decode() for word in words.to_pylist()]
    ids_match = encode(probe) == [
        token_id for word in probe_words for token_id in encode(word)
    ]
    return ids_match and count_pieces(probe) == sum(map(count_pieces, probe_words))
