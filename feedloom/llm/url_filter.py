"""Classify URLs using allow/block rules and a domain blocklist, without joining the pages to either.

Each URL expands to a few lookup keys: its host and parent domains, each alone and with every path prefix whose length
matches a rule's path. The keys of all URLs form the universe for two Bloom filter cascades: one tests whether a key is
listed, and the other whether a listed key blocks or allows. The pages are scanned but not shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import lengths_to_offsets
from feedloom.llm.cascade import BITS_PER_KEY, BloomFilterCascade, build_cascade
from feedloom.llm.frames import (
    split_for_broadcast,
    probe_in_passes,
    share,
    temp_column_name,
)
from feedloom.llm.urls import ascii_lower, extract_host, extract_path
from feedloom.sources.scratch import materialize_with_metrics

# About 100 MB of filters. Longer lists are split into chunks, with one pass over the pages per chunk.
MAX_BROADCAST_KEYS = 20_000_000


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    bits_per_key: int = BITS_PER_KEY,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, matching ``rule`` and ``verdict`` columns for each ``url``.

    ``rules`` has a ``host``, a ``path`` starting with ``/`` and a ``verdict`` of ``allow`` or ``block``. A rule matches
    by path prefix on its host and all subdomains. The longest rule (host plus path) takes precedence, and ties go to
    a blocking rule. If no rule matches, ``rule`` is null and the URL is blocked if its host is a ``domain`` in
    ``blocked_domains`` or a subdomain of one.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Each verdict depends only on the
    row's URL. Rules and domains with a null field or an empty host are ignored.
    """
    entries, [path_lengths, max_labels] = materialize_with_metrics(
        _build_rule_entries(rules, blocked_domains),
        F.collect_set(F.length("path")),
        F.max(F.size(F.split("host", r"\."))),
    )
    parsed = pages.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    keys = _build_lookup_keys(
        F.col("host"), F.col("path"), sorted(path_lengths) or [0], max_labels or 1
    )
    universe = parsed.select(F.explode(keys).alias("key"))

    def probe(chunk: DataFrame) -> Column:
        listed = build_cascade(chunk, universe, bits_per_key)
        blocking = build_cascade(chunk.filter("blocks"), chunk)
        get_cascades = share(pages.sparkSession, (listed, blocking))
        return F.arrow_udf(
            lambda key_lists: _match_listed_keys(key_lists, *get_cascades()),
            "array<struct<blocks: boolean, key: string>>",
        )(keys)

    matches_col = temp_column_name()
    chunks = split_for_broadcast(
        entries.selectExpr("host || path AS key", "blocks"),
        F.lit(1),
        max_broadcast_keys,
    )
    ranked = F.transform(
        F.flatten(matches_col),
        lambda hit: F.struct(
            hit["key"].contains("/"), F.length(hit["key"]), hit.alias("hit")
        ),
    )
    best_match = F.array_max(ranked)["hit"]
    result_columns = {
        "rule": F.when(best_match["key"].contains("/"), best_match["key"]),
        "verdict": F.when(best_match["blocks"], "block").otherwise("allow"),
    }
    return (
        probe_in_passes(parsed, matches_col, chunks, probe)
        .withColumns(result_columns)
        .drop(matches_col)
    )


def _build_rule_entries(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    """Return one (``host``, ``path``, ``blocks``) row per distinct rule or domain. Domains get an empty path."""
    is_valid = F.col("path").startswith("/") & F.col("verdict").isin("allow", "block")
    validation_error = F.raise_error(
        "a rule needs a path that starts with '/' and the verdict 'allow' or 'block'"
    )
    blocks = F.when(is_valid, F.col("verdict") == "block").otherwise(validation_error)
    rule_entries = rules.dropna(subset=["host", "path", "verdict"]).select(
        "host", "path", blocks.alias("blocks")
    )
    entries = rule_entries.union(
        blocked_domains.select("domain", F.lit(""), F.lit(True))
    ).filter("host <> ''")
    return entries.groupBy(ascii_lower(F.col("host")).alias("host"), "path").agg(
        F.max("blocks").alias("blocks")
    )


def _build_lookup_keys(
    host: Column, path: Column, path_lengths: list[int], max_labels: int
) -> Column:
    """Build the array of a URL's lookup keys that could match an entry."""

    def build_domain_keys(domain: Column) -> Column:
        return F.transform(
            F.lit(path_lengths), lambda length: F.concat(domain, F.left(path, length))
        )

    return F.array_distinct(
        F.concat(
            *(
                build_domain_keys(F.substring_index(host, ".", -n))
                for n in range(1, max_labels + 1)
            )
        )
    )


def _match_listed_keys(
    key_lists: pa.ListArray, listed: BloomFilterCascade, blocking: BloomFilterCascade
) -> pa.Array:
    """Filter each key list to the keys in ``listed``, flagging whether each one blocks."""
    keys = key_lists.flatten().dictionary_encode()
    is_listed = listed.holds(keys.dictionary)[keys.indices.to_numpy()]
    hits = keys.filter(is_listed).dictionary_decode()
    offsets = lengths_to_offsets(is_listed)[
        lengths_to_offsets(key_lists.value_lengths().to_numpy())
    ]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        pa.StructArray.from_arrays([blocking.holds(hits), hits], ["blocks", "key"]),
    )
