"""Near-duplicate document detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment differs
by at most one bit. Each distinct segment is indexed by its variants with one bit masked as a wildcard, and an
equi-join on those variants finds its neighbours. A variant matches only two segments, so this join has no hot keys.
Candidate fingerprints with equal or neighbouring segments are then verified in pairs of blocks, and each pair emits a
spanning forest instead of all its edges.

Both sides of every join grow with the corpus, so all joins use sort-merge hints. Without them, Spark estimates
exploded rows to be no larger than their compressed source table and collects millions of rows for a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.errors import UsageError
from feedloom.graph.components import connected_components
from feedloom.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    spanning_forest_edges,
)
from feedloom.llm.frames import document_key, collect_blocks, temp_column_name
from feedloom.operators.skew import join_skewed, materialize_with_hot_keys
from feedloom.sources.scratch import materialize, releases_scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_SIZE = 256

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 1 << 15
_COMPARISONS_PER_CHUNK = 1 << 20


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a ``bigint``.

    ASCII letters are lowercased and words are split on ASCII whitespace. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all words if there are fewer. A bit is set if it is set in the XXH64 hash of more than
    half the shingles, counting duplicates. Null texts and texts with no words return 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(data.as_py() or b"", shingle_words) for data in texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "bigint")(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``. See ``group_fingerprints``."""
    fingerprints = docs.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance, block_size)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls first) in each group from ``find_near_duplicate_groups``.

    Rows are returned unchanged. Texts with no words form one group. Ties on both ID and text are broken arbitrarily.
    """
    fingerprints = docs.select(
        document_key().alias("doc_id"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    key_col = temp_column_name()
    canonical_keys = (
        group_fingerprints(fingerprints, max_distance)
        .select(F.col("component_id").alias(key_col))
        .distinct()
    )
    return (
        docs.join(canonical_keys.hint("merge"), document_key() == F.col(key_col))
        .dropDuplicates([key_col])
        .drop(key_col)
    )


@releases_scratch
def group_fingerprints(
    prints: DataFrame, max_distance: int = MAX_DISTANCE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Group fingerprints into connected components, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    ``component_id`` is the smallest non-null ID in the component. Fingerprints are connected if their Hamming distance
    is at most ``max_distance``, with no false negatives. ``block_size`` limits the size of each block comparison and
    does not affect the result.
    """
    if not 0 <= max_distance < 64:
        raise UsageError("the distance between fingerprints must be from 0 to 63 bits")
    prints, hot_fingerprints = materialize_with_hot_keys(
        prints.select("doc_id", "fingerprint"), "fingerprint"
    )
    distinct = materialize(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    components = connected_components(
        _build_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, block_size
        )
    )
    grouped = distinct.join(
        components.hint("merge"), F.col("fingerprint") == F.col("node"), "left"
    )
    grouped = grouped.select(
        "fingerprint", "doc_id", F.coalesce("group", "fingerprint").alias("group")
    )
    grouped, hot_groups = materialize_with_hot_keys(grouped, "group")
    component_ids = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    component_lookup = join_skewed(
        grouped.drop("doc_id"), component_ids.hint("merge"), "group", hot=hot_groups
    ).drop("group")
    labelled = join_skewed(
        prints, component_lookup.hint("merge"), "fingerprint", hot=hot_fingerprints
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def _build_near_duplicate_edges(
    prints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return enough (``source``, ``target``) edges between distinct fingerprints to preserve connected components."""
    num_parts = max_distance // 2 + 1
    segment_bits = [
        list(range(64 * part // num_parts, 64 * (part + 1) // num_parts))
        for part in range(num_parts)
    ]
    masks = (
        np.array([sum(1 << bit for bit in part) for part in segment_bits], np.uint64)
        .view(np.int64)
        .tolist()
    )
    segment_cols = F.posexplode(
        F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    ).alias("part", "segment")
    blocks = collect_blocks(
        prints.select(segment_cols, "fingerprint"), ["segment", "part"], block_size
    )
    blocks = blocks.withColumn("members", F.col("members.fingerprint"))

    segments = blocks.groupBy("part", "segment").agg(
        F.sum(F.size("members")).alias("size")
    )
    self_pairs = segments.filter("size > 1").select(
        "part", "segment", F.col("segment").alias("other_segment")
    )
    segment_pairs = _find_adjacent_segments(
        segments.drop("size"), segment_bits
    ).unionByName(self_pairs)

    # Pair block IDs first and join their members last to distribute a large segment's work across all tasks.
    other_blocks = blocks.select(
        "part",
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("segment", "block", "members")
        ),
    )
    block_pairs = (
        segment_pairs.join(blocks.drop("members").hint("merge"), ["part", "segment"])
        .join(
            other_blocks.drop("other_members").hint("merge"), ["part", "other_segment"]
        )
        .filter("segment <> other_segment OR block <= other_block")
        .join(blocks.hint("merge"), ["part", "segment", "block"])
        .join(other_blocks.hint("merge"), ["part", "other_segment", "other_block"])
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return block_pairs.select("members", "other_members").mapInArrow(
        verify, "source bigint, target bigint"
    )


def _find_adjacent_segments(
    segments: DataFrame, segment_bits: list[list[int]]
) -> DataFrame:
    """Find all (``segment``, ``other_segment``) pairs within the same ``part`` that differ by exactly one bit."""
    wildcards = segments.withColumn(
        "wildcard", F.explode(F.lit(segment_bits)[F.col("part")])
    )
    variants = wildcards.selectExpr(
        "part",
        "wildcard",
        "segment & ~shiftleft(1L, wildcard) AS variant",
        "getbit(segment, wildcard) AS hidden",
    )
    bit_unset, bit_set = (
        variants.filter(F.col("hidden") == bit).drop("hidden") for bit in (0, 1)
    )
    matched = bit_unset.join(
        bit_set.drop("part").hint("merge"), ["variant", "wildcard"], "left_semi"
    )
    return matched.selectExpr(
        "part",
        "variant AS segment",
        "variant | shiftleft(1L, wildcard) AS other_segment",
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pair_counts = np.multiply(
            *(
                block.value_lengths().to_numpy().astype(np.int64)
                for block in batch.columns
            )
        )
        chunk_starts = np.flatnonzero(
            is_run_start(lengths_to_offsets(pair_counts)[:-1] // _COMPARISONS_PER_CHUNK)
        ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield _verify_blocks(*batch[start:end].columns, max_distance)


def _verify_blocks(
    left: pa.ListArray, right: pa.ListArray, max_distance: int
) -> pa.RecordBatch:
    left_sizes = left.value_lengths().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    fingerprints, nodes = np.unique(
        np.concatenate([left.flatten(), right.flatten()]), return_inverse=True
    )
    left_nodes, right_nodes = np.split(nodes, [left_sizes.sum()])
    pair_counts = np.repeat(right_sizes, left_sizes)
    left_idx = np.repeat(left_nodes, pair_counts)
    right_idx = right_nodes[
        concat_ranges(
            np.repeat(lengths_to_offsets(right_sizes)[:-1], left_sizes), pair_counts
        )
    ]
    is_match = (
        np.bitwise_count(
            (fingerprints[left_idx] ^ fingerprints[right_idx]).view(np.uint64)
        )
        <= max_distance
    )
    sources, targets = spanning_forest_edges(
        left_idx[is_match], right_idx[is_match], len(fingerprints)
    )
    return pa.record_batch(
        {"source": fingerprints[sources], "target": fingerprints[targets]}
    )


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])
