"""NumPy and Arrow building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ..., start + length - 1``, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first of a run of equal ones."""
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return first


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as sorted spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def spanning_forest_edges(
    one: np.ndarray, other: np.ndarray, nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``nodes`` links that connect the same of the nodes ``0 .. nodes - 1`` as the given links do."""
    root = np.arange(nodes)
    while (apart := root[one] != root[other]).any():
        one, other = root[one[apart]], root[other[apart]]
        np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
        while ((above := root[root]) != root).any():
            root = above
    linked = np.flatnonzero(root != np.arange(nodes))
    return linked, root[linked]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Each row of logits as probabilities."""
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and each string's offset in them. Null is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slice_rows_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive slices of rows, each with fewer than ``size`` bytes before its last row."""
    _, offsets = flatten_to_bytes(texts)
    cuts = np.flatnonzero(is_run_start(offsets[:-1] // size)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(texts)]))
