"""Mix sources to target weights by allocating a token budget over a tree of domains, languages and sources.

Each node splits its budget among its children by weight. Budget that a child cannot fill is redistributed to its
siblings first, and only then to the siblings of its ancestors. Each leaf samples its documents epoch by epoch, in a
seeded order that differs per epoch, until its budget is exhausted.

The size of the tree is bounded by the recipe. Each leaf's cutoff is found by radix selection over histograms of the
sort key, so no leaf is ever sorted and the documents themselves are only filtered.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.errors import UsageError
from feedloom.llm.frames import temp_column_name
from feedloom.llm.tokens import count_tokens
from feedloom.sources.scratch import materialize_in_small_batches

OTHER = "*"
MAX_EPOCHS = 2

# The sort key has 64 bits. Each pass shifts out fewer bits and searches only the previous pass's boundary bucket.
_RADIX_SHIFTS = (54, 44, 0)


@dataclass(frozen=True)
class Domain:
    """Relative weights of a domain, its languages and the sources under each language.

    The ``OTHER`` key matches any language or source that is null or not listed.
    """

    weight: float
    languages: Mapping[str, float]
    sources: Mapping[str, float]


@dataclass(frozen=True)
class Leaf:
    """A (domain, language, source) path, with each node's weight relative to its siblings."""

    path: tuple[str, ...]
    weights: tuple[float, ...]


@dataclass(frozen=True)
class MixturePlan:
    """Each leaf's available tokens, token budget and sort key cutoff for its final, partial epoch."""

    leaves: list[Leaf]
    available: list[int]
    budgets: list[int]
    stops: list[int]
    seed: int

    def select(self, docs: DataFrame) -> DataFrame:
        """Return each document once per epoch that samples it, adding ``domain`` and a zero-based ``epoch``.

        Existing columns with those names are replaced. Selection depends only on ``doc_id``, ``lang`` and ``source``.
        """
        leaf_col = temp_column_name()

        def lookup_by_leaf(values: list) -> Column:
            return F.get(F.lit(values), leaf_col)

        full_epochs = lookup_by_leaf(_count_full_epochs(self.available, self.budgets))
        epochs = full_epochs + (
            epoch_order(self.seed, full_epochs) < lookup_by_leaf(self.stops)
        ).cast("int")
        sampled = docs.withColumn(leaf_col, _leaf_index(self.leaves)).filter(epochs > 0)
        sampled = sampled.withColumn(
            "domain", lookup_by_leaf([leaf.path[0] for leaf in self.leaves])
        )
        return sampled.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), epochs - 1))
        ).drop(leaf_col)


def mix_documents(
    docs: DataFrame,
    recipe: Mapping[str, Domain],
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Count the tokens in ``docs`` with a BPE ``vocabulary``, plan the mixture and return the sampled documents."""
    token_counts = materialize_in_small_batches(
        count_tokens(docs, vocabulary).select("doc_id", "lang", "source", "n_tokens")
    )
    return plan_mixture(token_counts, recipe, budget, max_epochs, seed).select(docs)


def plan_mixture(
    token_counts: DataFrame,
    recipe: Mapping[str, Domain],
    budget: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``budget`` tokens, which defaults to the total available.

    ``token_counts`` needs ``doc_id``, ``lang``, ``source`` and ``n_tokens``. It is scanned several times, so it should
    be materialized.

    No document is sampled more than ``max_epochs`` times. A leaf stops before the first document that would exceed its
    budget, so the shortfall is less than that document's token count. Rows with the same id, or a null id, tie in the
    sort order and are included or excluded together. A null token count is treated as 0, and the row is still sampled
    if it sorts before the cutoff. Rows that match no leaf of the recipe are excluded.
    """
    leaves = flatten_recipe(recipe)
    rows = token_counts.select(
        _leaf_index(leaves).alias("leaf"),
        "doc_id",
        F.coalesce("n_tokens", F.lit(0)).alias("tokens"),
    )
    totals = dict(rows.groupBy("leaf").agg(F.sum("tokens")).collect())
    available = [totals.get(index, 0) for index in range(len(leaves))]
    capacities = {leaf: tokens * max_epochs for leaf, tokens in zip(leaves, available)}
    allocations = allocate_budget(
        sum(available) if budget is None else budget, capacities
    )
    budgets = [allocations.get(leaf, 0) for leaf in leaves]
    return MixturePlan(
        leaves,
        available,
        budgets,
        _find_partial_epoch_cutoffs(rows, available, budgets, seed),
        seed,
    )


def flatten_recipe(recipe: Mapping[str, Domain]) -> list[Leaf]:
    """Return a recipe's leaves. Requires at least one leaf, non-negative weights and only one domain per source."""
    leaves = [
        Leaf((name, language, source), (domain.weight, language_weight, source_weight))
        for name, domain in recipe.items()
        for language, language_weight in domain.languages.items()
        for source, source_weight in domain.sources.items()
    ]
    sources = [source for domain in recipe.values() for source in domain.sources]
    if (
        not leaves
        or len(set(sources)) < len(sources)
        or min(min(leaf.weights) for leaf in leaves) < 0
    ):
        raise UsageError(
            "a recipe needs a leaf, weights that are not negative, and each source in one domain only"
        )
    return leaves


def allocate_budget(
    budget: int, capacities: Mapping[Leaf, int], depth: int = 0
) -> dict[Leaf, int]:
    """Allocate integer token budgets to a node's leaves, summing to ``budget`` or their total capacity if lower."""
    children = defaultdict(dict)
    for leaf, capacity in capacities.items():
        if min(leaf.weights) > 0:
            children[leaf.path[depth], Fraction(leaf.weights[depth])][leaf] = capacity
    allocations = {}
    remaining_weight = sum(weight for _, weight in children)
    # Process the lowest capacity-to-weight ratios first, so unused budget is redistributed to the remaining siblings.
    for (_, weight), subtree in sorted(
        children.items(), key=lambda child: sum(child[1].values()) / child[0][1]
    ):
        quota = min(
            math.ceil(budget * weight / remaining_weight), sum(subtree.values())
        )
        allocations |= (
            allocate_budget(quota, subtree, depth + 1)
            if len(subtree) > 1
            else dict.fromkeys(subtree, quota)
        )
        budget = budget - quota
        remaining_weight = remaining_weight - weight
    return allocations


def epoch_order(seed: int, epoch: Column) -> Column:
    """Return the seeded hash used as a document's sort key within an epoch."""
    return F.xxhash64(F.lit(seed).cast("bigint"), epoch.cast("int"), "doc_id")


def _count_full_epochs(available: list[int], budgets: list[int]) -> list[int]:
    return [budget // max(tokens, 1) for tokens, budget in zip(available, budgets)]


def _find_partial_epoch_cutoffs(
    rows: DataFrame, available: list[int], budgets: list[int], seed: int
) -> list[int]:
    """Return, for each leaf, the sort key of the first document that would exceed the budget in its partial epoch."""
    remainders = [budget % max(tokens, 1) for tokens, budget in zip(available, budgets)]
    sort_key = epoch_order(
        seed, F.get(F.lit(_count_full_epochs(available, budgets)), "leaf")
    )
    rows = rows.select("leaf", "tokens", sort_key.alias("order"))
    candidates = rows.withColumn("left", F.get(F.lit(remainders), "leaf")).filter(
        "`left` > 0"
    )
    for shift in _RADIX_SHIFTS:
        bucket = F.shiftright("order", shift)
        histogram = candidates.groupBy("leaf", "left", bucket.alias("slice")).agg(
            F.sum("tokens").alias("tokens")
        )
        prior_tokens = F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy("slice")
        ) - F.col("tokens")
        boundaries = histogram.withColumn("left", F.col("left") - prior_tokens).filter(
            "`left` >= 0 AND `left` < tokens"
        )
        candidates = rows.join(F.broadcast(boundaries.drop("tokens")), "leaf").filter(
            bucket == F.col("slice")
        )
    cutoffs = dict(boundaries.select("leaf", "slice").collect())
    return [cutoffs.get(index, -(2**63)) for index in range(len(available))]


def _leaf_index(leaves: list[Leaf]) -> Column:
    """Return the index of each row's leaf in ``leaves``, or null if none matches."""
    indices = defaultdict(dict)
    for index, (_, language, source) in enumerate(leaf.path for leaf in leaves):
        indices[source][language] = F.lit(index)
    by_source = _literal_map(
        {source: _literal_map(by_language) for source, by_language in indices.items()}
    )
    return _lookup_with_fallback(_lookup_with_fallback(by_source, "source"), "lang")


def _literal_map(entries: Mapping[str, Column]) -> Column:
    return F.create_map(
        *chain.from_iterable((F.lit(key), value) for key, value in entries.items())
    )


def _lookup_with_fallback(mapping: Column, key_col: str) -> Column:
    return F.coalesce(
        F.try_element_at(mapping, F.col(key_col).cast("string")),
        F.try_element_at(mapping, F.lit(OTHER)),
    )
