"""Pretty-print JSON without decoding it, preserving numbers and strings exactly as written."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_LITERAL_PATTERN = re.compile(
    rb"""(?s)"(?:[^"\\]++|\\.)*+"|'((?:[^'\\]++|\\.)*+)'"""
)
_ESCAPE_OR_QUOTE = re.compile(rb'(?s)\\.|"')
_DOUBLE_QUOTE_REPLACEMENTS = {b"\\'": b"'", b'"': b'\\"'}
_TEXTS_PER_CHUNK = 256


def pretty_print_json(text: Column) -> Column:
    """Format a JSON value as standard JSON, with one field or element per line and two-space indentation.

    ``text`` must be null or valid JSON, though single quotes are allowed. Each chunk is formatted as one byte array.
    """

    def normalize_quotes(literal: re.Match) -> bytes:
        if literal[1] is None and b"\\'" not in literal[0]:
            return literal[0]
        return b'"%s"' % _ESCAPE_OR_QUOTE.sub(
            lambda match: _DOUBLE_QUOTE_REPLACEMENTS.get(match[0], match[0]),
            literal[0][1:-1],
        )

    def format_chunk(texts: list[bytes]) -> list[bytes]:
        # Valid JSON never contains a NUL byte, so it is a safe delimiter.
        joined = b"\0".join(
            (
                _STRING_LITERAL_PATTERN.sub(normalize_quotes, text)
                if b"'" in text
                else text
            )
            for text in [*texts, b""]
        )
        is_quote = np.frombuffer(
            joined.replace(b"\\\\", b"..").replace(b'\\"', b".."), np.uint8
        ) == ord('"')
        data, is_unquoted = np.frombuffer(joined, np.uint8), ~np.logical_xor.accumulate(
            is_quote
        )

        def match_unquoted(chars: bytes) -> np.ndarray:
            return is_unquoted & np.logical_or.reduce([data == char for char in chars])

        keep_mask = ~match_unquoted(b" \t\r\n")
        data, is_unquoted = data[keep_mask], is_unquoted[keep_mask]
        is_open = match_unquoted(b"{[")
        is_close = match_unquoted(b"}]")
        before_close = np.roll(is_close, -1)
        needs_newline = (is_open != before_close) | match_unquoted(b",")
        depth = np.cumsum(is_open.view(np.int8) - is_close.view(np.int8)) - before_close
        widths = 1 + match_unquoted(b":") + needs_newline * (1 + 2 * depth)
        offsets = np.cumsum(widths) - widths
        output = np.full(widths.sum(), ord(" "), np.uint8)
        output[offsets], output[offsets[needs_newline] + 1] = data, ord("\n")
        return output.tobytes().split(b"\0")[:-1]

    def format_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[start : start + _TEXTS_PER_CHUNK]
            for start in range(0, len(texts), _TEXTS_PER_CHUNK)
        )
        results = (
            result
            for chunk in chunks
            for result in format_chunk(chunk.fill_null(b"").to_pylist())
        )
        return pa.array([result or None for result in results], pa.binary())

    return F.arrow_udf(format_batch, "binary")(text.cast("binary")).cast("string")
