"""Exact substring deduplication using suffix arrays over content-partitioned shards.

A *window* is a substring of ``min_length`` bytes. A suffix array of the whole corpus does not fit in one task, so
identical windows are first co-located in the same shard:

1. A window's *anchor* is its minimizer (the substring with the smallest hash), so identical windows have the same
   anchor. Consecutive windows that share an anchor form a *piece*. Pieces with a unique anchor cannot contain a
   repeat and are filtered out.
2. Identical pieces are deduplicated and counted. Anchors that still have too many pieces (hot keys) are recursively
   split by their surrounding bytes, keeping identical windows together.
3. Each shard builds a suffix array of its window start positions using two-stage sorting. Adjacent suffixes with a
   common prefix of at least ``min_length`` bytes are the repeated windows.

Anchor hashes only determine where bytes are compared. Collisions add work but do not affect the result.

Repeated word sequences are found by running the same search on texts encoded as fixed-width word codes. That search
skips anchors whose pieces all lie within repeated byte spans, since those are already marked for removal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.errors import UsageError
from feedloom.llm.arrays import (
    flatten_to_bytes,
    merge_spans,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    slice_rows_by_bytes,
)
from feedloom.llm.frames import content_digest, document_key, temp_column_name
from feedloom.llm.suffix_arrays import adjacent_common_prefixes, two_stage_suffix_array
from feedloom.llm.word_codes import find_word_bounds, hash_words
from feedloom.operators.deltas import MAX_BROADCAST_KEYS, broadcast_if_small
from feedloom.operators.skew import join_skewed, materialize_with_hot_keys
from feedloom.operators.stored import union_all
from feedloom.session import get_shuffle_partitions
from feedloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releases_scratch,
)

MIN_LENGTH = 400
MIN_WORDS = 51
MAX_PIECES_PER_KEY = 256

_WINDOWS_PER_CHUNK = 1 << 14
_SCAN_BYTES = 1 << 16
_SHARD_BYTES = 1 << 17
_SPLIT_FACTOR = 8
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_CODE_BYTES = 8


def mark_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_pieces: int = MAX_PIECES_PER_KEY,
    name: str = "repeats",
) -> DataFrame:
    """Add or replace column ``name`` with the sorted, maximal (``start``, ``end``) byte spans covered by repeats.

    A byte of ``text`` is covered if it is part of a ``min_length``-byte substring that also occurs elsewhere, in the
    same document or another. All occurrences are marked, including overlapping ones, and matches never cross document
    boundaries. Null and short texts have no spans. Each row is a separate document regardless of ``doc_id``, so
    duplicate rows count as repeats. ``max_pieces`` limits how many pieces one key adds to a shard and does not affect
    the result.
    """
    if min_length < 1:
        raise UsageError("a repeat needs a length of at least one byte")
    return _with_spans(
        docs,
        _find_repeats_by_document(_to_keyed_bytes(docs), min_length, max_pieces),
        name,
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text``, along with any multi-byte characters they split.

    Rows whose entire text is removed are dropped. Rows whose text was already null or empty are kept.
    """
    spans_col = temp_column_name()
    text = remaining_bytes(F.col("text"), F.col(spans_col), whole_characters=True).cast(
        "string"
    )
    cleaned = mark_repeats(docs, min_length, name=spans_col).withColumn("text", text)
    return cleaned.filter((F.size(spans_col) == 0) | (F.col("text") != "")).drop(
        spans_col
    )


def mark_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    min_length: int = MIN_LENGTH,
    spans: str = "repeats",
    runs: str = "runs",
) -> DataFrame:
    """Add column ``spans`` from ``mark_repeats`` and column ``runs`` with the repeated word sequences it misses.

    A run has at least ``min_words`` words, regardless of its byte length. Words are split on ASCII whitespace, so line
    wrapping does not affect matching, and are compared by 64-bit hash. As with byte repeats, all occurrences are
    marked. Both searches use the original texts. Runs are spans over the word codes, for use with ``remaining_text``.
    """
    if min_words < 1:
        raise UsageError("a passage needs at least one word")
    marked = mark_repeats(docs, min_length, name=spans)
    texts = _to_keyed_bytes(marked, F.col(spans).alias("spans"))
    word_repeats = _find_repeats_by_document(
        texts, min_words * _CODE_BYTES, MAX_PIECES_PER_KEY, by_words=True
    )
    return _with_spans(marked, word_repeats, runs)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Like ``remove_repeats``, but also remove repeated runs of ``min_words`` words, regardless of byte length.

    Runs come from ``mark_repeated_passages``. Adjacent runs are merged, so the whitespace between them is removed too.
    """
    spans_col = temp_column_name()
    runs_col = temp_column_name()
    marked = mark_repeated_passages(docs, min_words, min_length, spans_col, runs_col)
    cleaned = marked.withColumn(
        "text", remaining_text(F.col("text"), F.col(spans_col), F.col(runs_col))
    )
    return cleaned.filter(
        (F.size(spans_col) + F.size(runs_col) == 0) | (F.col("text") != "")
    ).drop(spans_col, runs_col)


def remaining_bytes(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of ``text`` outside the ``mark_repeats`` spans. ``whole_characters`` ensures valid UTF-8."""
    return _transform_marked_bytes(
        partial(_remove_spans, whole_characters=whole_characters), text, spans
    )


def remaining_text(text: Column, spans: Column, runs: Column) -> Column:
    """Return ``text`` without the spans and runs from ``mark_repeated_passages`` or any characters they split."""
    return _transform_marked_bytes(_remove_passages, text, spans, runs).cast("string")


def _transform_marked_bytes(
    transform: Callable[..., bytes], text: Column, *span_cols: Column
) -> Column:
    """Apply ``transform`` to the bytes of ``text`` and ``span_cols``. Rows with no spans pass through unchanged."""

    def transform_batch(texts: pa.Array, *span_arrays: pa.Array) -> pa.Array:
        has_spans = pa.array(
            sum(array.value_lengths().fill_null(0).to_numpy() for array in span_arrays)
            > 0
        )
        columns = (
            column.filter(has_spans).to_pylist() for column in (texts, *span_arrays)
        )
        return pc.replace_with_mask(
            texts, has_spans, pa.array(map(transform, *columns), texts.type)
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    return F.arrow_udf(transform_batch, "binary").asNondeterministic()(
        text.cast("binary"), *span_cols
    )


def _to_keyed_bytes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        document_key().alias("doc"),
        F.col("text").cast("binary").alias("bytes"),
        *extra_cols,
    )


def _with_spans(docs: DataFrame, doc_spans: DataFrame, name: str) -> DataFrame:
    size_bytes = (
        doc_spans.agg(
            F.sum(F.octet_length(F.to_json(F.struct("doc", "spans"))))
        ).first()[0]
        or 0
    )
    key_col = temp_column_name()
    spans_col = temp_column_name()
    marked = docs.join(
        broadcast_if_small(doc_spans.toDF(key_col, spans_col), size_bytes),
        document_key() == F.col(key_col),
        "left",
    )
    return marked.withColumn(name, F.coalesce(spans_col, F.array())).drop(
        key_col, spans_col
    )


@releases_scratch
def _find_repeats_by_document(
    texts: DataFrame, length: int, max_pieces: int, by_words: bool = False
) -> DataFrame:
    pieces, levels = _spread_crowded_keys(
        _extract_candidate_pieces(texts, length, by_words), length, max_pieces
    )
    shards = (
        _deduplicate_pieces(pieces)
        .repartition(get_shuffle_partitions(texts.sparkSession), "key")
        .withColumn("with_key", F.sum("copies").over(Window.partitionBy("key")))
        .filter("with_key > 1")
        .sortWithinPartitions("key")
    )
    search = partial(_search_shards, length=length, step=_CODE_BYTES if by_words else 1)
    piece_spans = materialize(
        shards.mapInArrow(search, "digest string, low int, high int")
    )

    def map_spans_to_parents(level: DataFrame, spans: DataFrame) -> DataFrame:
        joined = join_skewed(
            level.select("digest", "owner", "start", "tandem"), spans, "digest", "inner"
        )
        return joined.selectExpr("owner", "start + low", "start + high + tandem")

    spans = piece_spans
    for level in reversed(levels[1:]):
        spans = piece_spans.union(map_spans_to_parents(level, spans))
    return _merge_document_spans(
        map_spans_to_parents(levels[0], spans).toDF("doc", "start", "end")
    )


def _extract_candidate_pieces(
    texts: DataFrame, length: int, by_words: bool = False
) -> DataFrame:
    """Return the ``bytes``, source document (``owner``) and ``start`` offset of each piece with a repeated anchor.

    ``key`` is the anchor's hash and ``lead`` is its byte offset in the piece. ``copies`` counts consecutive identical
    pieces, as found in periodic text, which extend ``tandem`` bytes past the first copy. With ``by_words``, pieces are
    extracted from the word codes, and an anchor is skipped if the texts' ``spans`` cover all of its pieces.
    """
    position_schema = f"doc {dict(texts.dtypes)['doc']}, offset int"
    step = _CODE_BYTES if by_words else 1
    anchor_schema = (
        f"{position_schema}, key bigint, lead int, first int, windows int, copies int"
    )
    # Split long texts into chunks to bound row size. Chunks overlap by one window minus one step.
    if by_words:
        anchors = texts.mapInArrow(
            partial(_find_word_anchors, length=length),
            f"{anchor_schema}, covered boolean",
        )
        anchors = materialize(_filter_repeated_anchors(anchors, F.col("covered")))
        doc_keys = anchors.select("doc").distinct()
        doc_keys, [size_bytes] = materialize_with_metrics(
            doc_keys, F.sum(F.octet_length(F.to_json("doc")))
        )
        texts = texts.join(
            broadcast_if_small(doc_keys, size_bytes or 0), "doc", "left_semi"
        ).drop("spans")
        chunks = texts.mapInArrow(
            partial(_encode_word_batches, length=length),
            f"{position_schema}, bytes binary",
        )
    else:
        offsets = F.explode(
            F.sequence(F.lit(0), F.length("bytes") - length, F.lit(_WINDOWS_PER_CHUNK))
        )
        chunks = texts.filter(F.length("bytes") >= length).withColumn("offset", offsets)
        chunks = chunks.withColumn(
            "bytes",
            _slice_bytes(F.col("offset"), F.lit(_WINDOWS_PER_CHUNK + length - 1)),
        )
        anchors = _filter_repeated_anchors(
            chunks.mapInArrow(
                partial(_find_anchors, length=length, step=step), anchor_schema
            ),
            F.lit(False),
        )

    return (
        _with_doc_hash(chunks)
        .join(_with_doc_hash(anchors), ["doc_hash", "doc", "offset"])
        .select(
            F.col("doc").alias("owner"),
            (F.col("offset") + F.col("first")).alias("start"),
            ((F.col("copies") - 1) * F.col("windows")).alias("tandem"),
            "copies",
            "key",
            "lead",
            _slice_bytes(F.col("first"), F.col("windows") + length - step).alias(
                "bytes"
            ),
        )
    )


def _filter_repeated_anchors(anchors: DataFrame, is_covered: Column) -> DataFrame:
    anchors, hot_keys = materialize_with_hot_keys(anchors, "key")
    key_stats = anchors.groupBy("key").agg(
        F.sum("copies").alias("copies"), F.bool_and(is_covered).alias("covered")
    )
    return join_skewed(
        anchors,
        key_stats.filter("copies > 1 AND NOT covered").select("key"),
        "key",
        "left_semi",
        hot_keys,
    )


def _with_doc_hash(rows: DataFrame) -> DataFrame:
    """Add a hash of ``doc`` to use as the leading sort key, since struct comparisons are slow."""
    return rows.withColumn("doc_hash", F.xxhash64("doc"))


def _spread_crowded_keys(
    pieces: DataFrame, length: int, max_pieces: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split hot keys until no key has more than ``max_pieces`` distinct pieces, preserving all windows.

    Return the final pieces and the pieces at each split level. Pieces are identified by ``digest``. Each level after
    the first contains slices of the previous level's pieces.
    """
    completed = []
    levels = []
    band_width = length - _anchor_length(length) + 1
    while True:
        levels.append(
            materialize(pieces.withColumn("digest", content_digest(F.col("bytes"))))
        )
        pieces = levels[-1].drop("owner", "start", "tandem")
        key_counts = pieces.groupBy("key").agg(F.count_distinct("digest").alias("size"))
        hot_keys, [num_hot_keys] = materialize_with_metrics(
            key_counts.filter(F.col("size") > max_pieces).select("key"), F.count("*")
        )
        if not num_hot_keys or band_width == 1:
            return union_all([*completed, pieces]), levels
        if num_hot_keys <= MAX_BROADCAST_KEYS:
            cold_pieces, hot_pieces = (
                pieces.join(F.broadcast(hot_keys), "key", how)
                for how in ("left_anti", "left_semi")
            )
        else:
            cold_pieces, hot_pieces = (
                join_skewed(pieces, hot_keys, "key", how)
                for how in ("left_anti", "left_semi")
            )
        completed.append(cold_pieces)
        band_width = -(-band_width // _SPLIT_FACTOR)
        pieces = _split_by_context(_deduplicate_pieces(hot_pieces), length, band_width)


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("key", "digest", "lead", "bytes").agg(
        F.sum("copies").alias("copies")
    )


def _split_by_context(pieces: DataFrame, length: int, band_width: int) -> DataFrame:
    """Split pieces into bands of windows, bucketed by the anchor's offset within each window.

    All windows in a band share ``length - band_width + 1`` bytes, which are hashed into the new key. Identical windows
    have the same anchor offset, so they fall into the same band and get the same key.
    """
    first_lead = F.col("lead")
    last_lead = F.col("lead") - (F.length("bytes") - length)
    bands = pieces.withColumn(
        "floor",
        F.explode(
            F.sequence(
                last_lead - last_lead % band_width, first_lead, F.lit(band_width)
            )
        ),
    )
    band_start = F.col("floor")
    max_lead = F.least(first_lead, band_start + band_width - 1)
    min_lead = F.greatest(last_lead, band_start)
    return bands.select(
        F.col("digest").alias("owner"),
        (first_lead - max_lead).alias("start"),
        F.lit(0).alias("tandem"),
        "copies",
        F.xxhash64(
            "key",
            band_start,
            _slice_bytes(first_lead - band_start, F.lit(length - band_width + 1)),
        ).alias("key"),
        max_lead.alias("lead"),
        _slice_bytes(first_lead - max_lead, max_lead - min_lead + length).alias(
            "bytes"
        ),
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_hash", "doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = _with_doc_hash(spans).withColumn("after_gap", F.col("start") > prev_max_end)
    runs = gaps.withColumn("run", F.count_if("after_gap").over(doc_window)).groupBy(
        "doc_hash", "doc", "run"
    )
    merged = runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).groupBy(
        "doc_hash", "doc"
    )
    return merged.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    ).drop("doc_hash")


def _slice_bytes(start: Column, size: Column) -> Column:
    return F.substring("bytes", start + 1, size)


def _anchor_length(length: int) -> int:
    """Return the largest power of two up to a third of the window length (at least 1).

    This makes anchors long enough to be rare, but short enough to be shared by many windows.
    """
    return 1 << max(length // 3, 1).bit_length() - 1


def _find_anchors(
    batches: Iterator[pa.RecordBatch], length: int, step: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per piece: anchor hash, anchor offset (``lead``), start offset (``first``) and ``windows`` count.

    For codes of ``step`` bytes, anchors and windows are aligned to code boundaries, and the window count is
    multiplied by ``step``.
    """
    anchor_length = max(_anchor_length(length), step)
    for chunks in (
        batch[rows]
        for batch in batches
        for rows in slice_rows_by_bytes(batch["bytes"], _SCAN_BYTES * step)
    ):
        data, offsets = flatten_to_bytes(chunks["bytes"])
        hashes = _substring_hashes(data, anchor_length, step)
        anchors = _leftmost_minima(hashes, (length - anchor_length) // step + 1)
        offsets, last_starts = offsets // step, (offsets[1:] - length) // step
        is_boundary = np.append(is_run_start(anchors), True)
        is_boundary[offsets[:-1]] = is_boundary[last_starts + 1] = True
        bounds = np.flatnonzero(is_boundary)
        rows = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        in_bounds = bounds[:-1] <= last_starts[rows]
        rows, starts, windows = (
            rows[in_bounds],
            bounds[:-1][in_bounds],
            np.diff(bounds)[in_bounds],
        )
        keys = hashes[anchors[starts]].view(np.int64)
        is_new_key = is_run_start(rows) | is_run_start(keys)
        copies = _count_consecutive_duplicates(
            data.view(f"u{step}"), is_new_key, starts, windows, length // step
        )
        yield pa.record_batch(
            {
                "doc": chunks["doc"].take(rows),
                "offset": chunks["offset"].take(rows),
                "key": keys,
                "lead": (anchors[starts] - starts).astype(np.int32) * step,
                "first": (starts - offsets[rows]).astype(np.int32) * step,
                "windows": windows.astype(np.int32) * step,
                "copies": copies,
            }
        ).filter(copies > 0)


def _count_consecutive_duplicates(
    data: np.ndarray,
    is_new_key: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return a count per piece: the run length for the first of consecutive duplicates, 0 for the rest, otherwise 1."""
    copies = np.ones(len(starts), np.int32)
    continues_run = ~(is_new_key | is_run_start(windows))[1:]
    for first, last in np.flatnonzero(
        np.diff(continues_run, prepend=False, append=False)
    ).reshape(-1, 2):
        period = windows[first]
        run_data = data[starts[first] : starts[last] + period + length - 1]
        if np.array_equal(run_data[:-period], run_data[period:]):
            copies[first], copies[first + 1 : last + 1] = last - first + 1, 0
    return copies


def _substring_hashes(data: np.ndarray, length: int, step: int) -> np.ndarray:
    """Hash ``length`` bytes at every ``step`` by combining the hashes of both halves. ``length`` is a power of two."""
    half_length = min(length, 8)
    hashes = np.ndarray(
        (len(data) - half_length) // step + 1, f"<u{half_length}", data, strides=step
    ).astype(np.uint64)
    while half_length < length:
        hashes = (
            hashes[: -half_length // step] * _ODD_MULTIPLIER
            + hashes[half_length // step :]
        )
        hashes ^= hashes >> 29
        half_length *= 2
    return hashes * _ODD_MULTIPLIER


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _search_shards(
    batches: Iterator[pa.RecordBatch], length: int, step: int
) -> Iterator[pa.RecordBatch]:
    """Split key-sorted pieces into shards at key boundaries and yield the repeated spans of each piece."""
    pending = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        key_starts = np.flatnonzero(is_run_start(pieces["key"].to_numpy()))
        shard_starts = key_starts[
            is_run_start(
                flatten_to_bytes(pieces["bytes"])[1][key_starts] // _SHARD_BYTES
            )
        ].tolist()
        yield from (
            _search_shard(pieces[start:end], length, step)
            for start, end in pairwise(shard_starts)
        )
        pending = [pieces[start:] for start in shard_starts[-1:]]
    yield from (_search_shard(pieces, length, step) for pieces in pending)


def _search_shard(pieces: pa.RecordBatch, length: int, step: int) -> pa.RecordBatch:
    data, offsets = flatten_to_bytes(pieces["bytes"])
    # Append each piece's index as a separator so that comparisons do not continue through the following pieces.
    text = np.insert(
        data,
        np.repeat(offsets[1:], 4),
        np.arange(len(pieces), dtype=np.uint32).view(np.uint8),
    )
    piece_starts = lengths_to_offsets(np.diff(offsets) + 4)[:-1]
    align_offsets = pieces["lead"].to_numpy() % step
    windows = (np.diff(offsets) - align_offsets - length) // step + 1
    window_starts = np.repeat(
        piece_starts + align_offsets, windows
    ) + step * concat_ranges(np.zeros_like(windows), windows)
    copies = np.zeros(len(text), np.uint8)
    copies[window_starts] = np.repeat(
        np.minimum(pieces["copies"].to_numpy(), 2), windows
    )

    suffix_array = two_stage_suffix_array(text, copies > 0)
    group_ids = np.cumsum(adjacent_common_prefixes(text, suffix_array) < length)
    repeat_starts = suffix_array[
        np.bincount(group_ids, copies[suffix_array])[group_ids] > 1
    ]

    starts, ends = merge_spans(repeat_starts, repeat_starts + length)
    rows = np.searchsorted(piece_starts, starts, side="right") - 1
    low, high = (
        (bound - piece_starts[rows]).astype(np.int32) for bound in (starts, ends)
    )
    return pa.record_batch(
        {"digest": pieces["digest"].take(rows), "low": low, "high": high}
    )


def _find_word_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find anchors in word-encoded texts.

    A piece is flagged as ``covered`` if a byte span contains both the piece and its surrounding whitespace.
    """
    for texts in (
        batch[rows]
        for batch in batches
        for rows in slice_rows_by_bytes(batch["bytes"], _SHARD_BYTES)
    ):
        data, text_offsets = flatten_to_bytes(texts["bytes"])
        starts, ends = find_word_bounds(data, text_offsets)
        spans, base_offsets = texts["spans"].flatten(), np.repeat(
            text_offsets[:-1], texts["spans"].value_lengths()
        )
        span_starts, span_ends = (
            spans.field(bound).to_numpy() + base_offsets for bound in ("start", "end")
        )
        # Encode and find anchors in one operator: each Python operator in a task needs its own worker process,
        # which the executor then keeps alive.
        for anchors in _find_anchors(
            [_encode_word_chunks(data, text_offsets, starts, ends, length)],
            length,
            _CODE_BYTES,
        ):
            rows, offset, first, windows, copies = (
                anchors[name].to_numpy()
                for name in ("doc", "offset", "first", "windows", "copies")
            )
            first_word = (
                np.searchsorted(starts, text_offsets)[rows]
                + (offset + first) // _CODE_BYTES
            )
            next_word = first_word + (copies * windows + length) // _CODE_BYTES - 1
            low = np.maximum(np.append(0, ends)[first_word], text_offsets[rows])
            high = np.minimum(
                np.append(starts, len(data))[next_word], text_offsets[rows + 1]
            )
            is_covered = (
                np.append(0, span_ends)[np.searchsorted(span_starts, low, side="right")]
                >= high
            )
            yield anchors.set_column(0, "doc", texts["doc"].take(rows)).append_column(
                "covered", pa.array(is_covered)
            )


def _encode_word_batches(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch[rows]
        for batch in batches
        for rows in slice_rows_by_bytes(batch["bytes"], _SHARD_BYTES)
    ):
        data, text_offsets = flatten_to_bytes(texts["bytes"])
        chunks = _encode_word_chunks(
            data, text_offsets, *find_word_bounds(data, text_offsets), length
        )
        yield chunks.set_column(0, "doc", texts["doc"].take(chunks["doc"]))


def _encode_word_chunks(
    data: np.ndarray,
    text_offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Encode texts as overlapping chunks of word codes, with columns ``doc`` (row index), ``offset`` and ``bytes``."""
    codes = np.split(
        hash_words(data, starts, ends).view(np.uint8),
        np.searchsorted(starts, text_offsets[1:-1]) * _CODE_BYTES,
    )
    chunk_size = _WINDOWS_PER_CHUNK + length - _CODE_BYTES
    chunks = [
        {
            "doc": row,
            "offset": offset,
            "bytes": encoded[offset : offset + chunk_size].tobytes(),
        }
        for row, encoded in enumerate(codes)
        for offset in range(0, len(encoded) - length + 1, _WINDOWS_PER_CHUNK)
    ]
    return pa.RecordBatch.from_pylist(
        chunks, pa.schema({"doc": "int64", "offset": "int32", "bytes": "binary"})
    )


def _remove_passages(data: bytes, spans: list[dict], runs: list[dict]) -> bytes:
    """Remove the byte ``spans`` from a text, along with the words whose codes fall within ``runs``."""
    starts, ends = find_word_bounds(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )
    bounds = [(span["start"], span["end"]) for span in spans]
    bounds += [
        (starts[run["start"] // _CODE_BYTES], ends[run["end"] // _CODE_BYTES - 1])
        for run in runs
    ]
    merged = [
        {"start": start, "end": end}
        for start, end in zip(*merge_spans(*np.transpose(bounds)))
    ]
    return _remove_spans(data, merged, whole_characters=True)


def _remove_spans(data: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    bounds = [
        0,
        *(bound for span in spans for bound in (span["start"], span["end"])),
        len(data),
    ]
    parts = (data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
    return b"".join(
        part.decode(errors="ignore").encode() if whole_characters else part
        for part in parts
    )
