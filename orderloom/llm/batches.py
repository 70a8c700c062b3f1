"""Slice and regroup the Arrow batches that a task receives."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = values.buffers()
    first_offset = np.frombuffer(offsets_buffer, np.int64, values.offset + 1)[-1]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], first_offset), offsets


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices whose total size, excluding their last item, is within ``target_size``."""
    if len(sizes):
        splits = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
        )
        yield from (
            slice(*bounds) for bounds in pairwise([0, *splits.tolist(), len(sizes)])
        )


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Split texts, which must be non-null, into slices of roughly ``SLICE_BYTES`` each."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by a numeric key so that no group spans multiple batches.

    Each batch is yielded with its group offsets. The groups must be of bounded size.
    """
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        key_changed = np.any(
            [np.diff(rows[name].to_numpy()) != 0 for name in key_columns], axis=0
        )
        group_starts = np.concatenate([[0], np.flatnonzero(key_changed) + 1])
        pending = rows.slice(group_starts[-1])
        if len(group_starts) > 1:
            yield rows.slice(0, group_starts[-1]), group_starts
    if pending is not None:
        yield pending, np.array([0, len(pending)])
