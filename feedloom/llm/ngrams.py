"""Batched extraction of hashed character n-grams from full texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedloom.llm.arrays import lengths_to_offsets, slice_rows_by_bytes

_TEXT_BYTES_PER_CHUNK = 1 << 20
_POSITIONS_PER_CHUNK = 1 << 15
_WORD_BOUNDARY = 0
_HASH_MULTIPLIER = 0x9E3779B1


@dataclass(frozen=True)
class CharNgrams:
    """Character n-grams of length ``shortest`` to ``longest``, hashed into ``2 ** bits`` buckets.

    N-grams are extracted within lowercased words, and both word boundaries count as characters. A word is a run of
    letters, marks and digits in any script. Bucket 0 means "no n-gram". Null texts are treated as empty.
    """

    shortest: int
    longest: int
    bits: int

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return 1 << self.bits

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram count per bucket, summed over all texts."""
        counts = np.zeros(self.buckets, np.int64)
        for _, _, buckets in self._steps(texts):
            np.add.at(counts, buckets.ravel(), 1)
        counts[0] = 0
        return counts

    def bag(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets in a single text and their counts."""
        chunks = self._steps(pa.array([text], pa.string()))
        return np.unique(
            np.concatenate([buckets[buckets > 0] for _, _, buckets in chunks]),
            return_counts=True,
        )

    def multiply(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Multiply the sparse text-by-bucket count matrix by ``weights``, whose row 0 must be zero."""
        sums = np.zeros((len(texts), weights.shape[1]))
        for rows, row_starts, buckets in self._steps(texts):
            position_weights = sum(
                weights.take(bucket_ids, axis=0) for bucket_ids in buckets
            )
            sums[rows] += np.add.reduceat(
                position_weights, row_starts, dtype=np.float64
            )
        return sums

    def _steps(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield, for each chunk of positions, the rows it overlaps, their start offsets within it and its buckets."""
        for rows in slice_rows_by_bytes(texts, _TEXT_BYTES_PER_CHUNK):
            code_points, offsets = _to_code_points(texts[rows], padding=self.longest)
            for start in range(0, offsets[-1], _POSITIONS_PER_CHUNK):
                end = min(start + _POSITIONS_PER_CHUNK, offsets[-1])
                first_row, last_row = (
                    np.searchsorted(offsets, [start, end - 1], side="right") - 1
                )
                row_starts = np.maximum(offsets[first_row : last_row + 1] - start, 0)
                buckets = self._hash(
                    code_points[start : end + self.longest], end - start
                )
                yield slice(
                    rows.start + first_row, rows.start + last_row + 1
                ), row_starts, buckets

    def _hash(self, code_points: np.ndarray, size: int) -> np.ndarray:
        """Return the bucket for each n-gram length at each of the first ``size`` positions."""
        in_word = code_points != _WORD_BOUNDARY
        buckets = []
        hashes = np.ones(size, np.uint32)
        is_ngram = in_word[:size]
        for length in range(1, self.longest + 1):
            hashes = (
                hashes * _HASH_MULTIPLIER + code_points[length - 1 :][:size]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 15
            if length == 2:
                is_ngram = is_ngram | in_word[1:][:size]
            elif length > 2:
                is_ngram = is_ngram & in_word[length - 2 :][:size]
            if length >= self.shortest:
                buckets.append((hashes >> (32 - self.bits)) * is_ngram)
        return np.stack(buckets)


def _to_code_points(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated lowercase code points and row offsets. Non-word characters become word boundaries."""
    padded = [
        f" {(data or b'').decode(errors='replace')} "
        for data in texts.cast(pa.large_binary()).to_pylist()
    ]
    codes = np.frombuffer(
        "".join([*padded, " " * padding]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    lookup = np.bincount(codes).astype(np.uint32)
    for code in np.flatnonzero(lookup).tolist():
        lookup[code] = (
            ord(chr(code).lower()[0])
            if unicodedata.category(chr(code))[0] in "LMN"
            else _WORD_BOUNDARY
        )
    return lookup.take(codes), lengths_to_offsets(
        np.fromiter(map(len, padded), np.int64)
    )
