"""Token counting with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.errors import UsageError
from feedloom.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    slice_rows_by_bytes,
)
from feedloom.llm.frames import share

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern that GPT-2-style tokenizers apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TEXT_BYTES_PER_CHUNK = 2 << 20
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 32
# On much longer runs, the split pattern causes a stack overflow in the regex engine.
_MAX_RUN_LENGTH = 100_000
# Lookup table of bytes that cannot start a UTF-8 whitespace character.
_IS_NON_SPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def read_ranks(vocabulary: str | None = None) -> dict[bytes, int]:
    """Read BPE merge ranks from a ``.tiktoken`` file, defaulting to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``."""
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise UsageError("name a vocabulary file, or set TOKENIZER_DIR")
    lines = (
        Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def count_tokens(
    docs: DataFrame, vocabulary: str | None = None, output_col: str = "n_tokens"
) -> DataFrame:
    """Add or replace ``output_col`` with the token count of each full ``text``. Null texts count as 0.

    Counts are exact, except that runs of more than 100,000 characters without a word break are encoded in chunks.
    """
    get_counter = share(docs.sparkSession, _CachedTokenCounter(read_ranks(vocabulary)))
    return docs.withColumn(
        output_col,
        F.arrow_udf(lambda texts: get_counter().count(texts), "bigint")("text"),
    )


class _CachedTokenCounter:
    """Counts tokens per word, caching the counts on each worker to avoid re-encoding repeated words.

    The split pattern always splits before a space followed by a non-whitespace character, so pre-splitting at those
    positions does not change the tokenization.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._encoding = None
        self._known = {}

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    self._count(texts[rows])
                    for rows in slice_rows_by_bytes(texts, _TEXT_BYTES_PER_CHUNK)
                ]
            )
        )

    def _count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE[data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        token_counts = np.fromiter(
            self._sizes(words.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        return np.diff(
            lengths_to_offsets(token_counts[words.indices.to_numpy()])[
                np.searchsorted(word_offsets, offsets)
            ]
        )

    def _sizes(self, words: np.ndarray) -> Iterator[int]:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding(
                "vocabulary",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )
        cache = self._known
        for word in words:
            if (token_count := cache.get(word)) is None:
                token_count = self._encoded_size(word.decode(errors="replace"))
                if (
                    len(cache) < _MAX_CACHED_WORDS
                    and len(word) <= _MAX_CACHED_WORD_LENGTH
                ):
                    cache[word] = token_count
            yield token_count

    def _encoded_size(self, text: str) -> int:
        if len(text) <= _MAX_RUN_LENGTH:
            return len(self._encoding.encode_ordinary(text))
        return sum(
            self._encoded_size(text[start : start + _MAX_RUN_LENGTH])
            for start in range(0, len(text), _MAX_RUN_LENGTH)
        )
