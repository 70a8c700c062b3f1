"""Exact substring deduplication across a corpus using longest previous factors (LPF).

A *window* is the first ``min_bytes`` bytes of a suffix. It duplicates an earlier window if its LPF
reaches that length. A global suffix sort would shuffle the corpus hundreds of times over, so
suffixes are partitioned into buckets that co-locate equal windows, each with its own suffix array:

1. A window's bucket key is its *anchor* (minimizer), the minimum hash of its shorter substrings.
   Adjacent windows usually share an anchor and are shuffled together as one *segment* of text.
2. Anchors are counted first, without the text. A window whose anchor occurs once is unique.
3. Segments in oversized buckets are deduplicated. Buckets that are still oversized are split using
   longer anchors, up to the full window.
4. The suffix arrays determine which windows to retain. The bytes of all other windows are removed.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from orderloom.llm.batches import (
    get_data_and_offsets,
    sizes_to_offsets,
    slice_by_size,
    rebatch_by_group,
)
from orderloom.llm.rolling import rolling_hashes, rolling_minima
from orderloom.llm.steps import settled, repartition_for_text, sanitized_text
from orderloom.llm.suffixes import longest_previous_factors, build_suffix_array
from orderloom.operators.combine import union_all
from orderloom.operators.joins import lookup_join, semi_join, anti_join

# A document's rank in the corpus, plus a hash to distinguish texts with the same id.
_DOCUMENT_KEY = ["rank", "variant"]
_POSITION_KEY = [*_DOCUMENT_KEY, "start"]

# Number of anchor candidates per window, for the initial pass and each rebucketing pass.
_ANCHOR_CHOICES = (137, 32, 8, 1)
_WINDOWS_PER_CHUNK = 1 << 15
_CHUNKS_PER_BATCH = 512
_WINDOWS_PER_SORT = 1 << 13

_CHUNK_SCHEMA = pa.schema(
    {
        "rank": pa.int64(),
        "variant": pa.int32(),
        "recurs": pa.bool_(),
        "start": pa.int32(),
        "data": pa.binary(),
        "anchors": pa.list_(pa.int64()),
        "sightings": pa.list_(pa.int32()),
        "bounds": pa.list_(pa.int32()),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32()})
_DEDUP_RESULT_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "kept": pa.binary()})


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the remaining text for every row.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs earlier: in a
    document with a smaller id, or at a lower offset in the same document, including overlaps. If
    ``keep_first`` is false, the first occurrence is removed too. Substrings are matched against the
    original input and never cross documents. Spans are maximal, with zero-based ``start`` and
    ``stop`` UTF-8 byte offsets. ``kept`` holds the remaining bytes, and ``text`` decodes them with
    U+FFFD in place of any partially removed character.

    Null texts are treated as empty, and texts are never truncated. Null ids sort first. Rows with
    the same id and text count as one document, and each receives its result. Different texts with
    the same id are ordered by hash. Other columns are ignored, and empty input produces empty
    output.

    ``bucket_rows`` limits how many segments are sorted together and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    max_choices = min(_ANCHOR_CHOICES[0], min_bytes - min_bytes // 4)
    texts_df = repartition_for_text(documents).select(
        "doc_id", sanitized_text().cast("binary").alias("data")
    )
    rank = coalesce(col("doc_id").cast("long"), lit(-(2**63)))
    texts_df = texts_df.withColumns({"rank": rank, "variant": F.hash("data")})

    anchors_df = _explode_segments(
        _build_anchored_chunks(texts_df, min_bytes, max_choices, with_text=False)
    )
    position_aggs = (F.min(name).alias(name) for name in (*_POSITION_KEY, "stop"))
    anchor_counts_df = anchors_df.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings"), *position_aggs
    )
    unique_df = settled(_merge_adjacent_runs(anchor_counts_df.where("sightings = 1")))

    candidates_df = settled(
        _build_anchored_chunks(
            lookup_join(texts_df, unique_df, _DOCUMENT_KEY), min_bytes, max_choices
        )
    )
    narrower = [choices for choices in _ANCHOR_CHOICES if choices < max_choices]
    segments = _in_small_buckets(
        _explode_segments(candidates_df), min_bytes, narrower, bucket_rows
    )
    buckets_df = segments.repartition("anchor").sortWithinPartitions(
        "anchor", *_POSITION_KEY
    )
    find_retained = partial(_iter_retained_runs, min_bytes, keep_first)
    retained_df = _merge_adjacent_runs(
        buckets_df.mapInArrow(
            find_retained, "rank long, variant int, start int, stop int"
        )
    )
    all_edges = sort_array(flatten(collect_list("edges"))).alias("edges")
    retained_df = settled(
        retained_df.unionByName(unique_df).groupBy(_DOCUMENT_KEY).agg(all_edges)
    )

    @arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans_udf(data: pa.Array, edges: pa.Array) -> pa.Array:
        results = map(
            partial(_remove_duplicate_spans, min_bytes),
            data.to_pylist(),
            edges.to_pylist(),
        )
        return pa.array(results, _DEDUP_RESULT_TYPE, size=len(data))

    num_bytes = length("data").cast("long").alias("n_bytes")
    results_df = lookup_join(texts_df, retained_df, _DOCUMENT_KEY).withColumn(
        "cut", remove_spans_udf("data", "edges")
    )
    text = make_valid_utf8(col("cut.kept").cast("string")).alias("text")
    return results_df.select("doc_id", num_bytes, "cut.spans", "cut.kept", text)


def _build_anchored_chunks(
    rows: DataFrame, min_bytes: int, choices: int, with_text: bool = True
) -> DataFrame:
    """Chunk texts or segments and compute window anchors, skipping any ranges in ``edges``."""

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            data = row["data"]
            base_offset = row.get("start", 0)
            metadata = row["rank"], row["variant"], row.get("recurs", False)
            for range_start, range_stop in _complement_ranges(
                row.get("edges"), len(data) - min_bytes + 1
            ):
                for start in range(range_start, range_stop, _WINDOWS_PER_CHUNK):
                    text = data[
                        start : min(start + _WINDOWS_PER_CHUNK, range_stop)
                        + min_bytes
                        - 1
                    ]
                    runs = _find_anchor_runs(text, min_bytes, choices)
                    yield *metadata, base_offset + start, (
                        text if with_text else None
                    ), *runs

    def iter_chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_iter in map(iter_chunks, batches):
            while chunks := list(islice(chunk_iter, _CHUNKS_PER_BATCH)):
                yield pa.record_batch(
                    list(map(list, zip(*chunks, strict=True))), schema=_CHUNK_SCHEMA
                )

    return rows.mapInArrow(iter_chunk_batches, from_arrow_schema(_CHUNK_SCHEMA))


def _find_anchor_runs(
    text: bytes, min_bytes: int, choices: int
) -> tuple[np.ndarray, ...]:
    """Find runs of windows sharing an anchor. Return the anchors, their counts and run bounds."""
    hashes = rolling_hashes(text, min_bytes - choices + 1)
    minima = rolling_minima(hashes, choices)
    bounds = np.flatnonzero(np.concatenate([[True], minima[1:] != minima[:-1], [True]]))
    # Periodic text produces long runs. Split them into equal segments that can be deduplicated.
    max_run_length = _ANCHOR_CHOICES[0]
    if len(long_runs := np.flatnonzero(bounds[1:] - bounds[:-1] > max_run_length)):
        split_points = [
            np.arange(bounds[run], bounds[run + 1], max_run_length) for run in long_runs
        ]
        bounds = np.union1d(bounds, np.concatenate(split_points))
    anchors = minima[bounds[:-1]]
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    counts = sorted_hashes.searchsorted(anchors, "right") - sorted_hashes.searchsorted(
        anchors, "left"
    )
    return anchors.view(np.int64), counts.astype(np.int32), bounds.astype(np.int32)


def _explode_segments(chunks_df: DataFrame) -> DataFrame:
    """Explode chunks into one row per run, with its ``data`` and window range ``[start, stop)``."""
    runs_df = chunks_df.select("*", posexplode("anchors").alias("run", "anchor"))
    run_start = get("bounds", "run")
    run_stop = get("bounds", col("run") + 1)
    overlap_bytes = length("data") - element_at("bounds", -1)
    return runs_df.select(
        "anchor",
        *_DOCUMENT_KEY,
        (col("start") + run_start).alias("start"),
        (col("start") + run_stop).alias("stop"),
        substring("data", run_start + 1, run_stop - run_start + overlap_bytes).alias(
            "data"
        ),
        get("sightings", "run").alias("sightings"),
        "recurs",
    )


def _in_small_buckets(
    segments: DataFrame, min_bytes: int, narrower: list[int], bucket_rows: int
) -> DataFrame:
    """Deduplicate and split oversized buckets. Equal windows share anchors, so stay co-located."""
    completed_dfs = []
    for choices in (None, *narrower):
        oversized_df = settled(
            segments.groupBy("anchor").count().where(col("count") > bucket_rows)
        )
        if oversized_df.isEmpty():
            break
        completed_dfs.append(anti_join(segments, oversized_df, "anchor"))
        segments = semi_join(segments, oversized_df, "anchor")
        if choices:
            segments = _explode_segments(
                _build_anchored_chunks(segments, min_bytes, choices)
            )
        segments = settled(_deduplicate_segments(segments))
    columns = ["anchor", *_POSITION_KEY, "data", "recurs"]
    return union_all(df.select(columns) for df in (*completed_dfs, segments))


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each segment and set ``recurs`` if it has duplicates.

    Later occurrences are safe to drop because none of their windows can be retained.
    """
    first = F.min(struct(_POSITION_KEY))
    last = F.max(struct(_POSITION_KEY))
    recurs = bool_or("recurs") | (first != last)
    deduplicated_df = segments.groupBy("anchor", "data").agg(
        first.alias("first"), recurs.alias("recurs")
    )
    return deduplicated_df.select("anchor", "first.*", "data", "recurs")


def _iter_retained_runs(
    min_bytes: int, keep_first: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield retained runs from segments sorted by bucket and position, batching small buckets."""
    for rows, offsets in rebatch_by_group(batches, ["anchor"]):
        content_ids = rows["data"].dictionary_encode().indices.to_numpy()
        first_indices = np.unique(content_ids, return_index=True)[1]
        positions = np.column_stack([rows[name].to_numpy() for name in _POSITION_KEY])
        is_duplicate = (positions != positions[first_indices[content_ids]]).any(
            axis=1
        ) | np.asarray(rows["recurs"])
        recurs = np.bincount(content_ids, is_duplicate) > 0

        distinct_segments = rows.take(first_indices)
        offsets = np.searchsorted(first_indices, offsets)
        window_offsets = sizes_to_offsets(
            pc.binary_length(distinct_segments["data"]).to_numpy() - min_bytes + 1
        )
        for bucket_slice in slice_by_size(
            np.diff(window_offsets[offsets]), _WINDOWS_PER_SORT
        ):
            row_slice = slice(offsets[bucket_slice.start], offsets[bucket_slice.stop])
            yield _find_retained_runs(
                distinct_segments[row_slice], recurs[row_slice], min_bytes, keep_first
            )


def _find_retained_runs(
    segments: pa.RecordBatch, recurs: np.ndarray, min_bytes: int, keep_first: bool
) -> pa.RecordBatch:
    """Return the runs of consecutive windows to retain."""
    data, offsets = get_data_and_offsets(segments["data"])
    segment_ids = np.repeat(np.arange(len(segments)), np.diff(offsets) - min_bytes + 1)
    starts = np.arange(len(segment_ids)) + segment_ids * (min_bytes - 1)
    suffix_array, lcp = build_suffix_array(data, starts, min_bytes)

    is_retained = np.zeros(len(suffix_array), bool)
    is_retained[suffix_array] = longest_previous_factors(suffix_array, lcp) < min_bytes
    if not keep_first:
        is_retained[suffix_array] &= (
            longest_previous_factors(-suffix_array, lcp) < min_bytes
        )
        is_retained &= ~recurs[segment_ids]

    continues_run = np.concatenate(
        [
            [False],
            is_retained[1:] & is_retained[:-1] & (np.diff(segment_ids) == 0),
            [False],
        ]
    )
    first = np.flatnonzero(is_retained & ~continues_run[:-1])
    last = np.flatnonzero(is_retained & ~continues_run[1:])
    shift = (segments["start"].to_numpy() - offsets[:-1])[segment_ids[first]]
    runs = segments.select(_DOCUMENT_KEY).take(segment_ids[first])
    runs = runs.append_column("start", pa.array(starts[first] + shift, pa.int32()))
    return runs.append_column("stop", pa.array(starts[last] + shift + 1, pa.int32()))


def _merge_adjacent_runs(runs_df: DataFrame) -> DataFrame:
    """Merge each document's adjacent runs into ``edges``: alternating start and stop offsets."""
    starts = collect_list("start")
    stops = collect_list("stop")
    edges = sort_array(concat(array_except(starts, stops), array_except(stops, starts)))
    return runs_df.groupBy(_DOCUMENT_KEY).agg(edges.alias("edges"))


def _complement_ranges(edges: list[int] | None, end: int) -> list[tuple[int, int]]:
    """Return the ranges between 0 and ``end`` that are not covered by ``edges``."""
    bounds = [0, *(edges or ()), end]
    return [
        (start, stop) for start, stop in zip(bounds[::2], bounds[1::2]) if start < stop
    ]


def _remove_duplicate_spans(
    min_bytes: int, text: bytes, staying: list[int] | None
) -> tuple[list[tuple], bytes]:
    edges = []
    for start, stop in _complement_ranges(staying, len(text) - min_bytes + 1):
        if edges and start <= edges[-1]:
            edges[-1] = stop + min_bytes - 1
        else:
            edges += start, stop + min_bytes - 1
    retained_bytes = b"".join(
        text[start:stop] for start, stop in _complement_ranges(edges, len(text))
    )
    return list(zip(edges[::2], edges[1::2], strict=True)), retained_bytes
