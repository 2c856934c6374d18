"""Convert messages that quote each other, such as emails and forum posts, into chat conversations without quotes.

A line's quote *level* is its number of leading ``>`` markers. The text at each level is split into *passages*:
sentences or paragraphs normalized to lowercase letters and digits, so quotes match regardless of wrapping or trimming.
To find reply links, quoted passages are joined by hash to their latest earlier *source*, a message that contains them
unquoted. If a passage has several sources, the next quote level is joined to those sources' own quotes to disambiguate.

No step collects an entire ``conv_id``, so the key can be heavily skewed, as with a large mailing list.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.graph.forest import find_roots
from feedloom.llm.arrays import slice_rows_by_bytes
from feedloom.llm.frames import content_digest
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.ordered import slice_ordered_groups
from feedloom.operators.skew import join_skewed, materialize_with_hot_keys
from feedloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    releases_scratch,
)

MAX_MESSAGES_PER_PART = 64

# Matches an attribution line such as "On Monday, Kim wrote:" in English, German, French or Spanish.
_ATTRIBUTION = re.compile(
    r".{0,200}(wrote|writes|schrieb|a écrit|escribió)[^:]{0,100}:\s*"
)
_PASSAGE_END = re.compile(r"\.\s|!\s|\?\s|。|！|？|\n[ \t\r>]*\n")
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_TEXT_BYTES_PER_CHUNK = 1 << 20
_PASSAGE_COLUMNS = ("level", "hash", "length")
_LINK_COLUMNS = ("conv_id", "node", "turn", "level", "parent", "reply_to")
_PARSED_MESSAGE_TYPE = pa.struct(
    {"text": pa.string(), **dict.fromkeys(_PASSAGE_COLUMNS, pa.list_(pa.int64()))}
)
_CHAT_OPEN = "<|im_start|>"
_CHAT_CLOSE = "<|im_end|>\n"


@releases_scratch
def link_quotations(messages: DataFrame) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to its parent and chain the replies into threads.

    The parent is the message with the same ``conv_id`` and a lower ``turn`` that is quoted at the lowest level. Ties
    are broken by the amount of text quoted, then by how well the candidate's own quotes match the next level, then by
    the latest turn. If a passage or text has several sources, the candidates are the latest one overall and, for each
    passage at the next level, the latest one that quotes it.

    The first reply to a message continues its thread. Later replies, and messages with no matched quote, start new
    threads. Returns the four input columns, with quotes and attribution lines removed from ``text``, plus ``reply_to``
    (the parent's turn), the ``quote_level`` of the match, the ``thread`` and the zero-based ``position`` within it.

    Rows are deduplicated. Null text is treated as empty, and a null ``conv_id`` is a regular key. Messages with the
    same ``turn`` never reply to each other, and messages with a null turn stay unlinked. Invalid UTF-8 becomes U+FFFD.
    """
    columns = ["conv_id", "turn", "role"]
    node_id = content_digest(
        F.to_json(F.struct(*columns, content_digest(F.col("text")).alias("text")))
    )
    parsed = messages.select(
        *columns,
        node_id.alias("node"),
        _parse_message_column(F.col("text")).alias("parts"),
    )
    parsed = materialize(
        first_per_key(parsed.select(*columns, "node", "parts.*"), ["node"], ["node"])
    )

    replies = _find_reply_parents(parsed)
    threads = find_roots(
        first_per_key(replies, ["parent"], ["turn", "node"]).select("node", "parent")
    )
    linked = parsed.join(replies.drop("turn"), "node", "left").join(
        threads, "node", "left"
    )
    return linked.selectExpr(
        *columns,
        "text",
        "reply_to",
        "quote_level",
        "coalesce(root, node) AS thread",
        "coalesce(depth, 0) AS position",
    )


def build_conversations(
    linked: DataFrame, max_messages: int = MAX_MESSAGES_PER_PART
) -> DataFrame:
    """Split the threads from ``link_quotations`` into parts of at most ``max_messages`` messages, in reply order.

    Returns ``conv_id``, ``thread``, a zero-based ``part``, the first message's ``reply_to``, the ``messages`` and
    their ChatML rendering as ``chat``. In ``chat``, null roles default to ``user``, and ChatML markers inside a
    message are escaped by inserting a space. Every message belongs to exactly one part.
    """
    parts = linked.groupBy(
        "conv_id", "thread", F.floor(F.col("position") / max_messages).alias("part")
    )
    message_struct = F.struct(
        "position", "reply_to", F.struct("turn", "role", "text").alias("said")
    )
    return (
        parts.agg(F.sort_array(F.collect_list(message_struct)).alias("members"))
        .selectExpr(
            "conv_id",
            "thread",
            "part",
            "members[0].reply_to AS reply_to",
            "members.said AS messages",
        )
        .withColumn("chat", F.array_join(F.transform("messages", _format_chatml), ""))
    )


def _find_reply_parents(parsed: DataFrame) -> DataFrame:
    """Return the ``node``, ``turn`` and ``parent`` of each reply.

    Replies often quote their full history, so nested quotes are looked up only if the outermost level has no match.
    """
    outermost_level = F.array_min(F.array_remove("level", 0))
    messages = parsed.drop("role", "text").withColumn("outermost", outermost_level)
    direct_links = materialize(
        _select_best_parents(
            _explode_passages(messages).filter("level = outermost"), parsed
        )
    )
    nested = messages.filter(F.array_max("level") > F.col("outermost"))
    unmatched, [count] = materialize_with_metrics(
        nested.select("node").join(direct_links, "node", "left_anti"), F.count("*")
    )
    if not count:
        return direct_links
    nested_quotes = _explode_passages(
        nested.join(unmatched, "node", "left_semi")
    ).filter("level > outermost")
    return direct_links.unionByName(
        materialize(_select_best_parents(nested_quotes, parsed))
    )


def _select_best_parents(quotes: DataFrame, parsed: DataFrame) -> DataFrame:
    """Select the best ``parent`` for each message in ``quotes`` from the earlier sources of its quoted passages."""
    unquoted = _explode_passages(parsed).filter("level = 0")
    ambiguous_passage = F.when(F.col("writers") > 1, F.struct("length", "hash"))
    longest = F.max(ambiguous_passage)
    full_text = F.max(F.when(F.col("length") == 0, ambiguous_passage))
    matches = _find_latest_sources(quotes, unquoted).groupBy(*_LINK_COLUMNS)
    repeated_hashes = F.array_compact(F.array(longest["hash"], full_text["hash"]))
    scored = matches.agg(
        F.sum("length").alias("quoted"),
        F.lit(0).alias("context"),
        repeated_hashes.alias("repeated"),
    )
    scored, [ambiguous_count] = materialize_with_metrics(
        scored, F.count_if(F.size("repeated") > 0)
    )
    if ambiguous_count:
        scored = _add_alternative_sources(scored, unquoted, parsed)
    best = first_per_key(
        scored,
        ["node"],
        ["level", *map(F.desc, ("quoted", "context", "reply_to")), "parent"],
    )
    return best.selectExpr("node", "turn", "parent", "reply_to", "level AS quote_level")


def _find_latest_sources(quotes: DataFrame, unquoted: DataFrame) -> DataFrame:
    """Match ``quotes`` by ``hash`` to earlier sources, adding the latest as ``parent`` and their count as ``writers``.

    Unmatched quotes are dropped. Quotes and sources are sorted together rather than joined pairwise, and hot hashes
    are split into slices.
    """
    columns = ["hash", "conv_id", "turn", "node", "level", "length"]
    is_source = F.col("writes")
    rows = (
        quotes.select(*columns)
        .union(unquoted.select(*columns))
        .filter("turn IS NOT NULL")
    )
    groups = slice_ordered_groups(
        rows.withColumn("writes", F.col("level") == 0),
        "hash",
        ["turn", "writes", "node", "level"],
    )
    source = F.expr("struct(node AS parent, turn AS reply_to, conv_id AS origin)")
    groups = groups.with_previous(
        "writer", F.when(is_source, source)
    ).with_running_total("writers", is_source.cast("int"))
    return groups.rows.filter(
        "NOT writes AND writers > 0 AND writer.origin <=> conv_id"
    ).select(*columns, "writers", "writer.parent", "writer.reply_to")


def _add_alternative_sources(
    scored: DataFrame, unquoted: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Add candidate sources of ``repeated`` passages whose own quotes match the reply's next quote level.

    Up to this point, a repeated passage is credited only to its latest source. All candidates for such a reply are
    therefore rescored by its overlap with their own text (``quoted``) and with their quotes (``context``).
    """
    passages = parsed.select("node", F.arrays_zip(*_PASSAGE_COLUMNS).alias("passages"))
    reply = F.col("passages")
    original = F.col("original")
    level = F.col("level")
    base_level = F.lit(0)

    def hash_with_context(df: DataFrame) -> DataFrame:
        pairs = df.join(passages, "node").withColumn(
            "nested", F.explode(_filter_by_quote_level(reply, level + 1))
        )
        return pairs.withColumns(
            {
                "hash": F.xxhash64("hash", "nested.hash"),
                "length": F.col("nested.length"),
            }
        )

    ambiguous = scored.withColumn("hash", F.explode("repeated"))
    sources = join_skewed(
        unquoted.drop("role", "text"),
        ambiguous.select("hash").distinct(),
        "hash",
        "left_semi",
    )
    alternatives = _find_latest_sources(
        hash_with_context(ambiguous), hash_with_context(sources)
    ).select(*_LINK_COLUMNS)
    existing_links = scored.join(ambiguous.select("node"), "node", "left_semi").select(
        *_LINK_COLUMNS
    )
    links, hot_keys = materialize_with_hot_keys(
        existing_links.union(alternatives).distinct(), "parent"
    )
    candidates = join_skewed(
        links.join(passages, "node"),
        passages.toDF("parent", "original"),
        "parent",
        "inner",
        hot_keys,
    )
    quoted, context = (
        _shared_length(
            _filter_by_quote_level(reply, level + n),
            _filter_by_quote_level(original, base_level + n),
        )
        for n in (0, 1)
    )
    unambiguous = scored.join(ambiguous.select("node"), "node", "left_anti").drop(
        "repeated"
    )
    return unambiguous.unionByName(
        candidates.select(
            *_LINK_COLUMNS, quoted.alias("quoted"), context.alias("context")
        )
    )


def _filter_by_quote_level(passages: Column, level: Column) -> Column:
    return F.filter(passages, lambda passage: passage["level"] == level)


def _shared_length(left: Column, right: Column) -> Column:
    # Use string keys: array_intersect hashes strings but compares structs pairwise.
    keys = (
        F.transform(side, lambda item: F.concat_ws(" ", item["length"], item["hash"]))
        for side in (left, right)
    )
    lengths = F.transform(
        F.array_intersect(*keys),
        lambda key: F.substring_index(key, " ", 1).cast("bigint"),
    )
    return F.aggregate(
        lengths, F.lit(0).cast("bigint"), lambda total, length: total + length
    )


def _explode_passages(parsed: DataFrame) -> DataFrame:
    """Explode messages into one row per passage, with ``conv_id`` included in the ``hash``."""
    other_columns = [name for name in parsed.columns if name not in _PASSAGE_COLUMNS]
    passages = parsed.select(*other_columns, F.inline(F.arrays_zip(*_PASSAGE_COLUMNS)))
    return passages.withColumn("hash", F.xxhash64("conv_id", "hash"))


def _parse_message_column(text: Column) -> Column:
    """Parse a message into its unquoted ``text`` and ``level``, ``hash`` and ``length`` arrays of distinct passages.

    A level with multiple passages gets an extra entry of length 0 that represents all of them combined.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        chunks = (
            texts[rows].to_pylist()
            for rows in slice_rows_by_bytes(texts, _TEXT_BYTES_PER_CHUNK)
        )
        return pa.concat_arrays(
            [
                pa.array(map(_parse_message, chunk), _PARSED_MESSAGE_TYPE)
                for chunk in chunks
            ]
        )

    schema = (
        "text string, level array<bigint>, hash array<bigint>, length array<bigint>"
    )
    return F.arrow_udf(parse_batch, schema)(text.cast("binary"))


def _parse_message(
    message: bytes | None,
) -> tuple[str, list[int], list[int], list[int]]:
    unquoted_blocks = []
    passages_by_level = defaultdict(set)
    for level, lines in groupby(
        _split_quoted_lines((message or b"").decode(errors="replace")), itemgetter(0)
    ):
        text = "\n".join(map(itemgetter(1), lines))
        if level == 0:
            unquoted_blocks.append(text)
        passages_by_level[level].update(_split_passages(text))
    levels, hashes, lengths = [], [], []
    for level, passages in passages_by_level.items():
        entries = {passage: len(passage) for passage in sorted(passages)}
        if len(entries) > 1:
            entries[b" ".join(entries)] = 0
        levels += [level] * len(entries)
        hashes += [xxhash.xxh64_intdigest(entry) - 2**63 for entry in entries]
        lengths += entries.values()
    return "\n".join(unquoted_blocks).strip("\n"), levels, hashes, lengths


def _split_quoted_lines(text: str) -> list[tuple[int, str]]:
    """Return ``(level, line)`` pairs, dropping attribution lines that introduce a deeper quote level."""
    lines = text.replace("\r\n", "\n").split("\n")
    levels = [
        line.count(">", 0, len(line) - len(line.lstrip(" \t>"))) for line in lines
    ]
    nonblank_indices = (
        index for index, line in enumerate(lines) if line.strip(" \t\r>")
    )
    candidates = (
        index
        for index, next_index in pairwise(nonblank_indices)
        if levels[next_index] > levels[index]
    )
    attributions = {
        index for index in candidates if _ATTRIBUTION.fullmatch(lines[index])
    }
    return [
        pair
        for index, pair in enumerate(zip(levels, lines))
        if index not in attributions
    ]


def _split_passages(text: str) -> Iterator[bytes]:
    for sentence in _PASSAGE_END.split(text.lower()):
        cleaned = sentence if sentence.isascii() else _OTHER_SEPARATOR.sub("", sentence)
        if passage := cleaned.encode().translate(None, _ASCII_SEPARATORS):
            yield passage


def _format_chatml(message: Column) -> Column:
    content = F.concat(
        F.coalesce(message["role"], F.lit("user")), F.lit("\n"), message["text"]
    )
    return F.concat(
        F.lit(_CHAT_OPEN),
        F.replace(content, F.lit("<|im_"), F.lit("< |im_")),
        F.lit(_CHAT_CLOSE),
    )
