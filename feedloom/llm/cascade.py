"""Exact set membership within a known universe of keys, using a Bloom filter cascade (Larisch et al., 2017).

The first level encodes the member keys. The second encodes the non-members that are false positives of the first,
the third encodes the members that are false positives of the second, and so on until no false positives remain.
The first level that rejects a key therefore determines its membership.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.frames import share
from feedloom.sources.scratch import materialize_with_metrics, temporary_scratch

BITS_PER_KEY = 12


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words, where each key sets ``probes`` bits."""

    seed: int
    probes: int
    words: np.ndarray

    def passes(self, keys: pa.Array) -> np.ndarray:
        """Return whether each key might be in the filter. False positives are possible, false negatives are not."""
        word_indices, bit_masks = _probe_positions(
            keys, self.seed, self.probes, len(self.words)
        )
        return (self.words[word_indices] & bit_masks != 0).all(axis=0)


@dataclass(frozen=True)
class BloomFilterCascade:
    """A sequence of Bloom filters that alternately encode members and non-member false positives."""

    levels: list[BloomFilter]

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return whether each key is a member. The result is exact only for keys in the universe."""
        is_member = np.zeros(len(keys), bool)
        active = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            active = active[level.passes(keys.take(active))]
            is_member[active] = depth % 2 == 0
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, bits_per_key: int = BITS_PER_KEY
) -> BloomFilterCascade:
    """Build a cascade from two DataFrames with a string ``key`` column, dropping null and duplicate keys.

    The universe is scanned once, and only keys that pass the first level are shuffled. That level uses
    ``bits_per_key`` bits per member. If its false positives outnumber the members, it is rebuilt with more bits, so
    the cascade grows linearly with the member count and only logarithmically with the universe.
    """
    with temporary_scratch(members.sparkSession):
        members, [member_count] = materialize_with_metrics(
            members.select("key").dropna().distinct(), F.count("*")
        )
        if not member_count:
            return BloomFilterCascade([])
        first_level_bits = bits_per_key
        while True:
            levels = [_build_filter(members, member_count, first_level_bits, seed=0)]
            false_positives = (
                _apply_bloom_filter(universe.select("key").dropna(), levels[0])
                .distinct()
                .subtract(members)
            )
            included, [fp_count] = materialize_with_metrics(
                false_positives, F.count("*")
            )
            if fp_count <= member_count:
                break
            first_level_bits += math.ceil(2 * math.log2(fp_count / member_count)) + 1

        excluded = members
        while fp_count:
            levels.append(
                _build_filter(included, fp_count, bits_per_key, seed=len(levels))
            )
            next_keys, [fp_count] = materialize_with_metrics(
                _apply_bloom_filter(excluded, levels[-1]), F.count("*")
            )
            included, excluded = next_keys, included
        return BloomFilterCascade(levels)


def _build_filter(
    keys: DataFrame, key_count: int, bits_per_key: int, seed: int
) -> BloomFilter:
    """Build a Bloom filter per partition, merge them with bitwise OR, and collect only the merged words."""
    num_words = math.ceil(key_count * bits_per_key / 64)
    num_probes = max(round(bits_per_key * math.log(2)), 1)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(num_words, np.int64)
        for batch in batches:
            np.bitwise_or.at(
                words, *_probe_positions(batch["key"], seed, num_probes, num_words)
            )
        nonzero_indices = np.flatnonzero(words)
        yield pa.record_batch({"word": nonzero_indices, "bits": words[nonzero_indices]})

    merged = (
        keys.mapInArrow(set_bits, "word bigint, bits bigint")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    nonzero_words = merged.toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return BloomFilter(seed, num_probes, words)


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    get_filter = share(keys.sparkSession, bloom_filter)
    return keys.filter(
        F.arrow_udf(lambda batch: pa.array(get_filter().passes(batch)), "boolean")(
            "key"
        )
    )


def _probe_positions(
    keys: pa.Array, seed: int, num_probes: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each probe of each key, derived from the key's 128-bit hash."""
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.cast(pa.large_binary()).to_pylist(),
            repeat(seed),
        )
    )
    start, stride = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    hashes = start + stride * np.arange(num_probes, dtype=np.uint64)[:, None]
    hashes = (hashes ^ hashes >> 32) * 0x9E3779B97F4A7C15
    bit_positions = ((hashes ^ hashes >> 32) % (64 * num_words)).astype(np.int64)
    return bit_positions >> 6, 1 << (bit_positions & 63)
