"""Detect benchmark contamination in training documents using word-level suffix arrays.

Each task builds a suffix array per shard of its input documents and binary-searches it for every suffix of every
benchmark item. The documents are not shuffled. The benchmark is broadcast in size-bounded chunks, with one pass over
the documents per chunk.

A word is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    merge_spans,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    slice_rows_by_bytes,
)
from feedloom.llm.frames import (
    split_for_broadcast,
    probe_in_passes,
    share,
    temp_column_name,
)
from feedloom.llm.suffix_arrays import doubling_suffix_array
from feedloom.operators.ranking import get_top_n_per_group
from feedloom.operators.stored import union_all
from feedloom.sources.scratch import materialize

WINDOW_WORDS = 13
MIN_PERCENT_HIT = 5
MAX_BROADCAST_BYTES = 16 << 20

_SHARD_BYTES = 4 << 20
_END_OF_ITEM = -1
_WORD_BYTE_TABLE = np.array(
    [
        ord(bytes([b]).lower()) if b > 127 or bytes([b]).isalnum() else 0
        for b in range(256)
    ],
    "u1",
)
_OVERLAP_SCHEMA = """n_words bigint, hits array<struct<start: bigint, end: bigint>>, item_ids array<string>,
    longest struct<n_words: bigint, doc_word: bigint, item_id: string, item_word: bigint>"""


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT_HIT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    name: str = "overlap",
) -> DataFrame:
    """Add or replace the struct column ``name``, describing the overlap between ``text`` and the benchmark items.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. The struct contains:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a matching window.
    - ``item_ids``: the distinct non-null ids of items with a matching window, sorted as strings.
    - ``longest``: the longest exact match that starts with a window, or null. Holds its length, ``n_words``, and its
      zero-based start: ``doc_word``, ``item_id`` and ``item_word``. Ties are broken by those three, ascending.
    - ``contaminated``: whether ``n_hit`` is non-zero and at least ``min_percent`` percent of ``n_words``.

    Each row is evaluated independently on its full text, so ids and duplicate rows do not affect the result.
    """
    spark = docs.sparkSession
    results_col = temp_column_name()

    def search(chunk: DataFrame) -> Column:
        get_items = share(spark, _BenchmarkItems.of(chunk))

        def find_overlaps(texts: pa.Array) -> pa.Array:
            shards = (
                _SuffixArrayShard(texts[rows], get_items())
                for rows in slice_rows_by_bytes(texts, _SHARD_BYTES)
            )
            return pa.concat_arrays([shard.overlaps(window) for shard in shards])

        # Mark the UDF nondeterministic so that filtering on its result does not run the search twice.
        return F.arrow_udf(find_overlaps, _OVERLAP_SCHEMA).asNondeterministic()("text")

    with_results = probe_in_passes(
        docs, results_col, _split_benchmark(benchmark, max_broadcast_bytes), search
    )
    results = F.col(results_col)
    n_words = results[0]["n_words"]
    n_hit = _span_union_length(F.flatten(results["hits"]))
    by_length = F.transform(
        F.array_compact(results["longest"]),
        lambda m: F.struct(-m["n_words"], m.alias("match")),
    )
    overlap = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(results["item_ids"])))
        ).alias("item_ids"),
        F.array_min(by_length)["match"].alias("longest"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias("contaminated"),
    )
    return with_results.withColumn(name, overlap).drop(results_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT_HIT,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` flags as contaminated and return the rest unchanged."""
    overlap_col = temp_column_name()
    marked = mark_contamination(docs, benchmark, window, min_percent, name=overlap_col)
    return marked.where(~F.col(overlap_col)["contaminated"]).drop(overlap_col)


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find the longest prefix match in the documents for each item suffix, keyed by ``item_id`` and ``item_word``.

    Returns the match length, ``n_words``, and the location of one occurrence, ``doc_id`` and ``doc_word``. Suffixes
    whose first word never occurs are omitted. Items with the same id share output rows.
    """
    texts = docs.select("doc_id", "text")
    schema = f"item_id string, item_word bigint, n_words bigint, doc_id {texts.dtypes[0][1]}, doc_word bigint"

    def search(chunk: DataFrame) -> DataFrame:
        get_items = share(docs.sparkSession, _BenchmarkItems.of(chunk))
        return materialize(
            texts.mapInArrow(
                lambda batches: _find_improved_matches(batches, get_items()), schema
            )
        )

    matches = union_all(
        search(chunk) for chunk in _split_benchmark(benchmark, max_broadcast_bytes)
    )
    longest = get_top_n_per_group(
        matches, ["item_id", "item_word"], [F.desc("n_words"), "doc_id", "doc_word"], 1
    )
    return longest.select(*matches.columns)


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where("text <> ''")
        .distinct()
    )
    return split_for_broadcast(
        items, F.octet_length(F.concat_ws("", "item_id", "text")), max_bytes
    )


def _span_union_length(spans: Column) -> Column:
    """Return the total length of the union of half-open spans."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        size = acc["size"] + end - F.greatest(acc["end"], span["start"])
        return F.struct(size.alias("size"), end.alias("end"))

    return F.aggregate(
        F.sort_array(spans), F.expr("named_struct('size', 0L, 'end', 0L)"), add_span
    )["size"]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of words in order and the word count of each text."""
    data, offsets = flatten_to_bytes(texts)
    normalized = np.insert(_WORD_BYTE_TABLE[data], offsets, 0)
    in_word = normalized != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return (
        to_binary_array(normalized[in_word], lengths_to_offsets(ends - starts)),
        counts,
    )


@dataclass(frozen=True)
class _BenchmarkItems:
    """Benchmark items, sorted by id, as one dictionary-encoded word sequence with a sentinel after each item."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(chunk: DataFrame) -> _BenchmarkItems:
        items = chunk.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")], null_placement="at_start"
        )
        words, counts = _words(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        symbols = np.insert(encoded.indices.to_numpy(), np.cumsum(counts), _END_OF_ITEM)
        return _BenchmarkItems(
            items["item_id"].combine_chunks(),
            encoded.dictionary,
            symbols,
            lengths_to_offsets(counts + 1),
        )

    def opens_window(
        self, suffixes: np.ndarray, match_len: int, window: int
    ) -> np.ndarray:
        """Return whether the first ``match_len`` words of each suffix cover a full window or an entire item."""
        is_full_item = (self.symbols[suffixes - 1] == _END_OF_ITEM) & (
            self.symbols[suffixes + match_len] == _END_OF_ITEM
        )
        return is_full_item | (match_len >= window)


def _locate_positions(
    starts: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map positions in a concatenated word sequence to text indices and word offsets within those texts."""
    rows = np.searchsorted(starts, positions, side="right") - 1
    return rows, positions - starts[rows]


class _SuffixArrayShard:
    """A word-level suffix array over one shard of documents."""

    def __init__(self, texts: pa.Array, items: _BenchmarkItems):
        words, counts = _words(texts)
        word_ids = pc.index_in(words, items.vocabulary).fill_null(-1).to_numpy()
        symbols = np.insert(word_ids, np.cumsum(counts), -1)
        # Matches cannot cross document boundaries or out-of-vocabulary words. A unique sentinel for each breaks ties.
        sentinel_positions = np.flatnonzero(symbols < 0)
        symbols[sentinel_positions] = len(items.vocabulary) + np.arange(
            len(sentinel_positions)
        )
        self.items = items
        self.symbols = symbols
        self.starts = lengths_to_offsets(counts + 1)
        self.order = doubling_suffix_array(symbols)

    def matches(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length (1, 2, ...), the item suffixes that still match, and their suffix array ranges."""
        suffixes = np.flatnonzero(self.items.symbols != _END_OF_ITEM)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        match_len = 0
        while len(suffixes):
            word_ids = self.items.symbols[suffixes + match_len]
            low = self._first_not_below(word_ids, match_len, low, high)
            high = self._first_not_below(word_ids + 1, match_len, low, high)
            has_match, match_len = low < high, match_len + 1
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            yield match_len, suffixes, low, high

    def overlaps(self, window: int) -> pa.Array:
        """Return one ``_OVERLAP_SCHEMA`` struct per document."""
        max_lengths = np.zeros_like(self.order)
        best_suffixes = np.zeros_like(self.order)
        doc_item_pairs = [pd.DataFrame({"row": [], "item": []}, dtype=np.int64)]
        for match_len, *match_arrays in self.matches():
            covers_window = self.items.opens_window(match_arrays[0], match_len, window)
            suffixes, low, high = (column[covers_window] for column in match_arrays)
            # Suffixes with the same prefix share a range, so deduplicate the ranges to scan each only once.
            lows, first_indices = np.unique(low, return_index=True)
            sizes = high[first_indices] - lows
            positions = self.order[concat_ranges(lows, sizes)]
            max_lengths[positions], best_suffixes[positions] = match_len, np.repeat(
                suffixes[first_indices], sizes
            )
            if len(positions) and match_len <= window:
                doc_hits = pd.DataFrame(
                    {
                        "range": np.repeat(lows, sizes),
                        "row": _locate_positions(self.starts, positions)[0],
                    }
                )
                item_hits = pd.DataFrame(
                    {
                        "range": low,
                        "item": _locate_positions(self.items.starts, suffixes)[0],
                    }
                )
                doc_item_pairs.append(
                    doc_hits.drop_duplicates().merge(item_hits.drop_duplicates())[
                        ["row", "item"]
                    ]
                )

        positions = np.flatnonzero(max_lengths)
        starts, ends = merge_spans(positions, positions + max_lengths[positions])
        rows, word_offsets = _locate_positions(self.starts, starts)
        hits = pa.StructArray.from_arrays(
            [word_offsets, word_offsets + ends - starts], ["start", "end"]
        )
        pairs = pd.concat(doc_item_pairs).drop_duplicates().sort_values("row")
        fields = {
            "n_words": np.diff(self.starts) - 1,
            "hits": self._per_document(rows, hits),
            "item_ids": self._per_document(
                pairs["row"].to_numpy(), self.items.ids.take(pairs["item"].to_numpy())
            ),
            "longest": self._longest_per_document(
                positions, max_lengths[positions], best_suffixes[positions]
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def _first_not_below(
        self, word_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized lower-bound binary search over ranges of suffixes that share their first ``depth`` words."""
        low, high = low.copy(), high.copy()
        active = np.arange(len(low))
        while len(active := active[low[active] < high[active]]):
            middle = (low[active] + high[active]) // 2
            below = self.symbols[self.order[middle] + depth] < word_ids[active]
            low[active[below]], high[active[~below]] = middle[below] + 1, middle[~below]
        return low

    def _per_document(self, rows: np.ndarray, values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(self.starts))).astype(np.int32), values
        )

    def _longest_per_document(
        self, positions: np.ndarray, lengths: np.ndarray, suffixes: np.ndarray
    ) -> pa.Array:
        rows, doc_words = _locate_positions(self.starts, positions)
        item_rows, item_words = _locate_positions(self.items.starts, suffixes)
        ranked = np.lexsort((positions, -lengths, rows))
        top_ranked = ranked[is_run_start(rows[ranked])]
        best_indices = np.full(len(self.starts) - 1, -1)
        best_indices[rows[top_ranked]] = top_ranked
        ids = self.items.ids.take(item_rows)
        matches = pa.record_batch(
            {
                "n_words": lengths,
                "doc_word": doc_words,
                "item_id": ids,
                "item_word": item_words,
            }
        )
        return matches.to_struct_array().take(
            pa.array(best_indices, mask=best_indices < 0)
        )


def _find_improved_matches(
    batches: Iterator[pa.RecordBatch], items: _BenchmarkItems
) -> Iterator[pa.RecordBatch]:
    """Yield the matches in each shard that are longer than those found in the task's earlier shards."""
    max_lengths = np.zeros(len(items.symbols), np.int64)
    for docs in (
        batch[rows]
        for batch in batches
        for rows in slice_rows_by_bytes(batch["text"], _SHARD_BYTES)
    ):
        shard = _SuffixArrayShard(docs["text"], items)
        positions = np.full_like(max_lengths, -1)
        for match_len, suffixes, low, _ in shard.matches():
            is_longer = max_lengths[suffixes] < match_len
            max_lengths[suffixes[is_longer]], positions[suffixes[is_longer]] = (
                match_len,
                shard.order[low[is_longer]],
            )
        improved = np.flatnonzero(positions >= 0)
        item_rows, item_words = _locate_positions(items.starts, improved)
        doc_rows, doc_words = _locate_positions(shard.starts, positions[improved])
        yield pa.record_batch(
            {
                "item_id": items.ids.take(item_rows),
                "item_word": item_words,
                "n_words": max_lengths[improved],
                "doc_id": docs["doc_id"].take(doc_rows),
                "doc_word": doc_words,
            }
        )
