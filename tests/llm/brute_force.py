"""Brute-force, in-memory reference implementations of the operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import groupby

import xxhash


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(
                    components[src] | components[dst], components[src] | components[dst]
                )
            )
    return {node: min(component) for node, component in components.items()}


def find_repeated_spans(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by ``length``-byte substrings that repeat in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + length])
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    result = []
    for data in encoded_texts:
        covered = bytearray(len(data))
        spans = []
        start = 0
        for i in range(len(data) - length + 1):
            if counts[hash(data[i : i + length])] > 1:
                covered[i : i + length] = b"\1" * length
        for is_covered, run in groupby(covered):
            end = start + len(list(run))
            spans = spans + [(start, end)] * is_covered
            start = end
        result.append(spans)
    return result


def find_repeated_word_runs(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal word spans covered by ``length``-word n-grams that repeat in the corpus."""
    tokenized_texts = [tuple((text or "").encode().split()) for text in texts]
    counts = Counter(
        words[i : i + length]
        for words in tokenized_texts
        for i in range(len(words) - length + 1)
    )
    result = []
    for words in tokenized_texts:
        spans = []
        for i in range(len(words) - length + 1):
            if counts[words[i : i + length]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        result.append(spans)
    return result


def remove_spans(
    text: str, byte_spans: list[tuple[int, int]], word_spans: list[tuple[int, int]]
) -> str:
    """Remove every character that overlaps any of the given byte spans or word spans."""
    word_offsets = [match.span() for match in re.finditer(rb"\S+", text.encode())]
    byte_spans = byte_spans + [
        (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in word_spans
    ]
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    removed_indices = {i for start, end in byte_spans for i in byte_to_char[start:end]}
    return "".join(char for i, char in enumerate(text) if i not in removed_indices)


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint of a text's three-word shingles."""
    words = re.findall(r"[^\x20\x09-\x0D]+", _lowercase_ascii(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def words_of(text: str | None) -> list[str]:
    """Tokenize a text into the words used for contamination checks."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lowercase_ascii(text))


def overlap(
    text: str | None, items: list[tuple], ngram_size: int = 13
) -> tuple[int, int, list[str], bool]:
    """Return n-gram overlap with benchmark items as (word count, matched word count, item IDs, is contaminated)."""
    words = words_of(text)
    ngram_index = {}
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, words_of(item)) for item_id, item in items):
        for i in range(max(len(item) - ngram_size + 1, 1) if item else 0):
            ngram_index.setdefault(tuple(item[i : i + ngram_size]), set()).add(item_id)
    for size in set(map(len, ngram_index)):
        for i in range(len(words) - size + 1):
            if ids := ngram_index.get(tuple(words[i : i + size])):
                matched_positions.update(range(i, i + size))
                matched_ids |= ids
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def _lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
