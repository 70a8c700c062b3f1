"""Encode a corpus with byte-level BPE, encoding passages shared between documents only once.

Content-defined chunking with a rolling hash splits a shared passage the same way wherever it
appears. Chunk digests are counted across the corpus. Each shared chunk is encoded once, and its
token ids are joined back to the documents that contain it. A chunk boundary may fall inside a
token, so the tokens around each boundary are re-encoded over a growing window until they match the
existing tokens on both sides. The result is identical to encoding each text in one piece.
"""

import hashlib
import json
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    struct,
    xxhash64,
)

from orderloom.llm.batches import (
    SLICE_BYTES,
    get_data_and_offsets,
    sizes_to_offsets,
    slice_by_size,
    slice_texts,
)
from orderloom.llm.rolling import rolling_hashes
from orderloom.llm.steps import settled, repartition_for_text, sanitized_text
from orderloom.llm.tokenizer import (
    IS_WORD_BOUNDARY,
    WordEncoder,
    find_word_boundaries,
    broadcast_tokenizer,
)
from orderloom.operators.joins import lookup_join, prefilter_by_keys, sparse_lookup_join

_BOUNDARY_CONTEXT_BYTES = 16
_DIGEST_BYTES = 16
_INITIAL_SEARCH_WINDOW = 8


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_bytes: int = 512,
    decode: bool = False,
) -> DataFrame:
    """Tokenize each row and return its ``doc_id``, token ``ids`` and ``reused_bytes``.

    Token ids match the tokenizers library with no inserted tokens, truncation or padding.
    ``reused_bytes`` counts the bytes that came from shared chunks, which are about ``chunk_bytes``
    each. With ``decode``, the ``text`` column of ``decode_documents`` is added in the same pass.

    Token ids depend only on the text, so null or duplicate document ids and duplicate rows pass
    through. Null or empty text has no tokens. Texts of any length are encoded in full. Other
    columns are ignored, and empty input produces empty output.
    """
    if chunk_bytes < 4:
        raise ValueError("chunk_bytes must be at least 4")
    tokenizer = broadcast_tokenizer(
        documents.sparkSession, tokenizer_path, lossless=True
    )
    # text_key is only a join key for routing chunks. They match by digest, so collisions are safe.
    texts = repartition_for_text(documents).select(
        "doc_id", sanitized_text().cast("binary").alias("data")
    )
    texts = texts.withColumn("text_key", xxhash64("data"))

    @arrow_udf("array<binary>")
    def compute_digests(batch: pa.Array) -> pa.Array:
        chunks_per_text = (
            dict(chunk_by_content(text.as_py(), chunk_bytes)) for text in batch
        )
        return pa.array(
            [list(chunks) for chunks in chunks_per_text], pa.list_(pa.binary())
        )

    def build_encoder(definition: str) -> _ChunkEncoder:
        return _ChunkEncoder(definition, chunk_bytes)

    def encode_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(tokenizer.once(build_encoder).encode_shared, _slice_batches(batches))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.once(build_encoder)
        for batch in map(encoder.assemble, _slice_batches(batches)):
            yield (
                batch.append_column("text", encoder.decode(batch["ids"]))
                if decode
                else batch
            )

    text_digests = settled(
        texts.select("text_key", explode(compute_digests("data")).alias("digest"))
    )
    digest_counts = text_digests.groupBy("digest").agg(
        count("*").alias("n"), F.min("text_key").alias("first")
    )
    by_source_text = digest_counts.filter("n > 1").groupBy(
        col("first").alias("text_key")
    )
    assignments = settled(by_source_text.agg(collect_list("digest").alias("digests")))

    sources = lookup_join(
        prefilter_by_keys(texts.drop("doc_id"), assignments, "text_key"),
        assignments,
        "text_key",
        "semi",
    )
    sources = sources.dropDuplicates(["text_key"]).join(assignments, "text_key")
    shared = settled(sources.mapInArrow(encode_shared, "digest binary, ids binary"))

    matched = lookup_join(
        prefilter_by_keys(text_digests, shared, "digest").distinct(),
        shared,
        "digest",
        "inner",
    )
    chunks = collect_list(struct("digest", "ids")).alias("chunks")
    texts_with_chunks = sparse_lookup_join(
        texts, settled(matched.groupBy("text_key").agg(chunks)), "text_key"
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, ids array<int>, reused_bytes long"
    return texts_with_chunks.mapInArrow(
        assemble, f"{schema}, text string" if decode else schema
    )


def decode_documents(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, including special tokens.

    As in the tokenizers library, unknown ids are skipped and invalid UTF-8 bytes become U+FFFD.
    Null ids are also skipped, and a null list decodes to an empty string. An existing ``text``
    column is replaced; all other columns and all rows are preserved.
    """
    tokenizer = broadcast_tokenizer(tokens.sparkSession, tokenizer_path, lossless=True)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _build_decoder(tokenizer.once(_spellings))
        for id_lists in batches:
            lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield from (
                decode(id_lists[span])
                for span in slice_by_size(lengths, SLICE_BYTES // 4)
            )

    return tokens.withColumn("text", decode_batches(col("ids").cast("array<int>")))


def chunk_by_content(text: bytes, chunk_bytes: int) -> Iterator[tuple[bytes, bytes]]:
    """Yield the digest and bytes of each content-defined chunk, split at character boundaries."""
    min_size, start = chunk_bytes // 4, 0
    hashes = rolling_hashes(text, _BOUNDARY_CONTEXT_BYTES)
    for boundary in np.flatnonzero(hashes < 2**64 // (chunk_bytes - min_size)).tolist():
        if boundary - start >= min_size and text[boundary] & 0xC0 != 0x80:
            yield _with_digest(text[start:boundary])
            start = boundary
    if text:
        yield _with_digest(text[start:])


class _ChunkEncoder:
    """Encodes chunks and assembles them into per-document token ids on the executors."""

    def __init__(self, definition: str, chunk_bytes: int) -> None:
        self._encoder = WordEncoder(definition)
        self._spellings = _spellings(definition)
        self._chunk_bytes = chunk_bytes
        self.decode = _build_decoder(self._spellings)

    def encode_shared(self, sources: pa.RecordBatch) -> pa.RecordBatch:
        """Encode the shared chunks assigned to each source text.

        A chunk with no word boundary is skipped, since merging it would re-encode all of it.
        """
        assigned = {}
        for text, digests in zip(
            sources["data"], sources["digests"].to_pylist(), strict=True
        ):
            chunks = dict(chunk_by_content(text.as_py(), self._chunk_bytes))
            for digest in chunks.keys() & digests:
                if find_word_boundaries(np.frombuffer(chunks[digest], np.uint8)).any():
                    assigned[digest] = chunks[digest]
        columns = {
            "digest": list(assigned),
            "ids": list(self._encode_each(assigned.values())),
        }
        return pa.record_batch(columns, pa.schema(dict.fromkeys(columns, pa.binary())))

    def assemble(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Encode the gaps between each text's shared chunks and merge the token ids."""
        layouts = list(
            map(self._layout, batch["data"].to_pylist(), batch["chunks"].to_pylist())
        )
        gap_ids = self._encode_each(
            text for parts in layouts for text, ids in parts if ids is None
        )
        all_ids, lengths = array("i"), []
        for parts in layouts:
            merged_ids = array("i")
            for _, ids in parts:
                self._join(
                    merged_ids, array("i", next(gap_ids) if ids is None else ids)
                )
            all_ids += merged_ids
            lengths.append(len(merged_ids))
        reused = [
            sum(len(text) for text, ids in parts if ids is not None)
            for parts in layouts
        ]
        id_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(lengths), np.frombuffer(all_ids, "i4")
        )
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": id_lists, "reused_bytes": reused}
        )

    def _layout(
        self, text: bytes, shared: list[dict] | None
    ) -> list[tuple[bytes, bytes | None]]:
        """Split text into ``(bytes, ids)`` for shared chunks and ``(bytes, None)`` for the gaps."""
        if not shared:
            return [(text, None)]
        ids_by_digest = {chunk["digest"]: chunk["ids"] for chunk in shared}
        parts, gap_start, offset = [], 0, 0
        for digest, chunk in chunk_by_content(text, self._chunk_bytes):
            if digest in ids_by_digest:
                parts += (text[gap_start:offset], None), (chunk, ids_by_digest[digest])
                gap_start = offset + len(chunk)
            offset += len(chunk)
        return [part for part in (*parts, (text[gap_start:], None)) if part[0]]

    def _encode_each(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        id_lists = self._encoder.encode_all(pa.array(list(texts), pa.large_binary()))
        ids = id_lists.values.to_numpy()
        return (
            ids[start:stop].tobytes()
            for start, stop in pairwise(id_lists.offsets.to_pylist())
        )

    def _join(self, left: array, right: array) -> None:
        """Append ``right`` to ``left`` in place, re-encoding the tokens around the boundary."""
        window = _INITIAL_SEARCH_WINDOW
        while left and right:
            left_tail = left[-window:]
            right_head = right[:window]
            # A character split by a window edge is dropped, so that edge then fails to match.
            text = b"".join(map(self._spellings.__getitem__, left_tail + right_head))
            reencoded = array(
                "i", self._encoder.encode_short(text.decode(errors="ignore").encode())
            )
            if (window >= len(left) or self._starts_alike(left_tail, reencoded)) and (
                window >= len(right) or self._ends_alike(right_head, reencoded)
            ):
                left[-window:], right = reencoded, right[window:]
                break
            window *= 2
        left += right

    def _starts_alike(self, old: array, new: array) -> bool:
        """Check that the ids match up to the first word boundary, which merges cannot cross."""
        boundary = next(self._breaks_among(old, range(1, len(old))), None)
        return boundary is not None and new[:boundary] == old[:boundary]

    def _ends_alike(self, old: array, new: array) -> bool:
        boundary = next(self._breaks_among(old, range(-1, -len(old), -1)), None)
        return boundary is not None and new[boundary:] == old[boundary:]

    def _breaks_among(self, ids: array, positions: range) -> Iterator[int]:
        vocab = self._spellings
        return (
            i
            for i in positions
            if IS_WORD_BOUNDARY[vocab[ids[i - 1]][-1], vocab[ids[i]][0]]
        )


def _build_decoder(token_bytes: list[bytes]) -> Callable[[pa.Array], pa.Array]:
    """Build a function that decodes lists of token ids into strings."""
    lookup = pa.array([*token_bytes, b""], pa.large_binary())

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy().view("u4")
        data, offsets = get_data_and_offsets(
            lookup.take(np.minimum(ids, len(token_bytes)))
        )
        bounds = offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(bounds)
        ]
        return pa.array(texts, pa.string())

    return decode


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[span] for batch in batches for span in slice_texts(batch["data"]))


def _with_digest(chunk: bytes) -> tuple[bytes, bytes]:
    return hashlib.sha256(chunk).digest()[:_DIGEST_BYTES], chunk


def _spellings(definition: str) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    # In a byte-level vocabulary, visible Latin-1 characters map to their own byte, and the
    # characters from U+0100 onward map to the remaining bytes in order.
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(remapped_bytes, 256))
    config = json.loads(definition)
    vocab = config["model"]["vocab"].items()
    bytes_by_id = {
        token_id: token.translate(to_latin1).encode("latin-1")
        for token, token_id in vocab
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
