"""Suffix array construction for a single text shard. A suffix sorts before any longer suffix it is a prefix of."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from feedloom.llm.arrays import merge_spans, is_run_start, concat_ranges

_WIDE_COMPARISON_STEP = 128


def two_stage_suffix_array(
    text: np.ndarray, mask: np.ndarray | None = None
) -> np.ndarray:
    """Build the suffix array of a byte array by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

    Only S-type suffixes (those smaller than the next suffix) are sorted directly. The order of the remaining L-type
    suffixes is induced. ``mask`` restricts the result to selected start positions, so only those suffixes and the few
    needed to induce their order are processed.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    is_s_type = np.append(text[:-1] < text[1:], False)
    tie_positions = np.flatnonzero(text[:-1] == text[1:])
    run_starts, run_ends = merge_spans(tie_positions, tie_positions + 1)
    is_s_type[tie_positions] = np.repeat(is_s_type[run_ends], run_ends - run_starts)
    mask = np.ones(len(text), bool) if mask is None else mask
    required = _with_inducers(mask, is_s_type)
    suffix_array = _induced_sort(
        text,
        required & ~is_s_type,
        _sort_directly(_SuffixComparator(text), np.flatnonzero(required & is_s_type)),
    )
    return suffix_array[mask[suffix_array]]


def adjacent_common_prefixes(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix and its predecessor in a full or sparse suffix array.

    If an adjacent pair results from dropping the shared first byte of another adjacent pair, its LCP is one less and
    needs no comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    comparator = _SuffixComparator(text)
    by_start = np.argsort(suffix_array)
    starts = suffix_array[by_start]
    previous = np.append(len(text), suffix_array)[by_start]
    is_irreducible = is_run_start(previous - starts)
    is_irreducible[1:] |= (np.diff(starts) > 1) | (
        text[starts[:-1]] != comparator.padded[previous[:-1]]
    )
    match_ends = starts[is_irreducible] + comparator.common_prefix(
        starts[is_irreducible], previous[is_irreducible]
    )
    lcp = np.empty(len(suffix_array), np.int64)
    lcp[by_start] = match_ends[np.cumsum(is_irreducible) - 1] - starts
    return lcp


def doubling_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array over a large alphabet of non-negative integers by prefix doubling on unsorted groups."""
    size = len(symbols)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    base = max(size, rank.max()) + 1
    suffix_array = np.arange(size)
    slots = np.arange(size)
    step = 1
    while len(slots):
        starts = suffix_array[slots]
        keys = rank[starts] * base + rank[np.minimum(starts + step, size)]
        by_key = np.argsort(keys)
        suffix_array[slots] = starts = starts[by_key]
        is_group_start = is_run_start(keys[by_key])
        rank[starts] = np.maximum.accumulate(slots * is_group_start) + 1
        slots = slots[_is_tied(is_group_start)]
        step = 2 * step
    return suffix_array


class _SuffixComparator:
    """Vectorized comparisons between suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        self.padded = np.concatenate([text, np.zeros(_WIDE_COMPARISON_STEP, np.uint8)])
        self._words = np.ndarray(self.size + 16, "<u8", self.padded, strides=1).copy()
        self._stretches = sliding_window_view(self.padded, _WIDE_COMPARISON_STEP)

    def head(self, starts: np.ndarray) -> np.ndarray:
        """Return the first eight bytes of each suffix as an integer that preserves lexicographic order."""
        return self._words[starts].byteswap()

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of each pair of suffixes.

        Nearby pairs within the same repeat have the same first mismatch, so only the last pair scans for it.
        """
        limit = self.size - np.maximum(left, right)
        lcp = self._equal_bytes(left, right)
        active = np.flatnonzero(lcp == 8)
        lcp[active] += self._equal_bytes(left[active] + 8, right[active] + 8)
        long_matches = active[lcp[active] == 16]
        depth = 16
        keys = (
            np.abs(left[long_matches] - right[long_matches]) * (self.size + depth)
            - limit[long_matches]
        )
        by_key = np.argsort(keys)
        long_matches = long_matches[by_key]
        group_ends = np.flatnonzero(
            np.diff(keys[by_key], append=np.iinfo(np.int64).max) > depth
        )
        active = long_matches[group_ends]
        representatives = np.repeat(active, np.diff(group_ends, prepend=-1))
        while len(active := active[limit[active] > depth]):
            mismatches = (
                self._stretches[left[active] + depth]
                != self._stretches[right[active] + depth]
            )
            first_mismatch = mismatches.argmax(axis=1)
            has_mismatch = mismatches[np.arange(len(active)), first_mismatch]
            lcp[active] += np.where(has_mismatch, first_mismatch, _WIDE_COMPARISON_STEP)
            active = active[~has_mismatch]
            depth = depth + _WIDE_COMPARISON_STEP
        lcp[long_matches] = (
            lcp[representatives] + limit[long_matches] - limit[representatives]
        )
        return np.minimum(lcp, limit)

    def _equal_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = self._words[left] ^ self._words[right]
        return (np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3).astype(np.int64)


def _sort_directly(comparator: _SuffixComparator, starts: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first eight bytes, then partition each tied group around a pivot until no ties remain.

    Suffixes are ordered by the position and direction of their first mismatch with the pivot, so a long repeat is
    skipped in a single iteration.
    """
    prefixes = comparator.head(starts)
    by_key = np.argsort(prefixes)
    suffix_array = starts[by_key]
    is_group_start = is_run_start(prefixes[by_key])
    slots = np.arange(len(suffix_array))
    depth = np.zeros(len(suffix_array), np.int64)
    while (tied := _is_tied(is_group_start)).any():
        slots = slots[tied]
        depth = depth[tied]
        is_group_start = is_group_start[tied]
        starts = suffix_array[slots]
        group_ids = np.cumsum(is_group_start) - 1
        group_starts = np.flatnonzero(is_group_start)
        pivots = starts[group_starts + np.diff(group_starts, append=len(starts)) // 2][
            group_ids
        ]
        non_pivots = np.flatnonzero(starts != pivots)
        depth[non_pivots] += comparator.common_prefix(
            (starts + depth)[non_pivots], (pivots + depth)[non_pivots]
        )

        prefixes = comparator.head(starts + depth)
        pivot_prefixes = comparator.head(pivots + depth)
        is_below_pivot = (prefixes < pivot_prefixes) | (
            (prefixes == pivot_prefixes) & (starts > pivots)
        )
        pivot_rank = depth.max() + 1
        ranks = np.where(
            starts == pivots,
            pivot_rank,
            np.where(is_below_pivot, depth, 2 * pivot_rank - depth),
        )
        keys = (group_ids * (2 * pivot_rank + 1) + ranks).astype(np.uint64)
        used_bits = int(keys.max()).bit_length()
        keys = keys << (64 - used_bits) | prefixes >> used_bits

        by_key = np.argsort(keys, kind="stable")
        suffix_array[slots], depth, is_group_start = (
            starts[by_key],
            depth[by_key],
            is_run_start(keys[by_key]),
        )
    return suffix_array


def _with_inducers(mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Return ``mask`` with each run extended through the next S-type suffix, or to the end of the text."""
    run_ends = np.flatnonzero(mask[:-1] & ~mask[1:])
    stops = np.flatnonzero(np.append(is_s_type[:-1], True))
    starts, ends = merge_spans(run_ends, stops[np.searchsorted(stops, run_ends)] + 1)
    required = mask.copy()
    required[concat_ranges(starts, ends - starts)] = True
    return required


def _induced_sort(
    text: np.ndarray, is_l_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Place sorted S-type suffixes at the ends of their first-byte buckets, then induce L-type suffixes in one scan."""
    s_type_counts = np.bincount(text[sorted_s_type], minlength=256)
    bucket_sizes = s_type_counts + np.bincount(text.compress(is_l_type), minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    suffix_array = np.empty(bucket_ends[-1], np.int64)
    suffix_array[concat_ranges(bucket_ends - s_type_counts, s_type_counts)] = (
        sorted_s_type
    )
    next_free = bucket_ends - bucket_sizes
    follows_l_type = np.concatenate([[False], is_l_type])

    def induce_predecessors(starts: np.ndarray) -> None:
        l_type_starts = starts[follows_l_type[starts]] - 1
        first_bytes = text[l_type_starts]
        counts = np.bincount(first_bytes, minlength=256)
        next_free[:] += counts
        slots = (next_free - counts.cumsum()).repeat(counts) + np.arange(
            len(l_type_starts)
        )
        suffix_array[slots] = l_type_starts[first_bytes.argsort(kind="stable")]

    induce_predecessors(np.array([len(text)]))
    scan_position = 0
    l_type_ends = bucket_ends - s_type_counts
    while (unfilled := next_free < l_type_ends).any():
        # All suffixes before the first empty slot are in their final positions, so scan them together across buckets.
        first_empty = next_free[unfilled.argmax()]
        induce_predecessors(suffix_array[scan_position:first_empty])
        scan_position = first_empty
    return suffix_array


def _is_tied(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))
