"""Vectorized tokenization and fixed-width word hashing for batches of texts. Words are split on ASCII whitespace."""

from __future__ import annotations

import numpy as np

from feedloom.llm.arrays import lengths_to_offsets


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the output of ``flatten_to_bytes``."""
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[:-1] != in_word[1:]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & in_word),
        np.flatnonzero(is_boundary[1:] & in_word) + 1,
    )


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word to 64 bits by summing its 8-byte block hashes, each mixed with its distance to the word's end."""
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_blocks(positions: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining = (word_ends - positions).view(np.uint64)
        return _splitmix64_finalize(
            _splitmix64_finalize(
                blocks[positions] << (64 - 8 * np.minimum(remaining, 8))
            )
            + remaining
        )

    hashes = hash_blocks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    offsets = lengths_to_offsets(extra_blocks)[:-1]
    positions = np.repeat(
        starts[long_words] + 8 - 8 * offsets, extra_blocks
    ) + 8 * np.arange(extra_blocks.sum())
    hashes[long_words] += np.add.reduceat(
        hash_blocks(positions, np.repeat(ends[long_words], extra_blocks)), offsets
    )
    return hashes


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects all output bits."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
