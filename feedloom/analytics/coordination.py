"""Detect pairs of accounts that repeatedly retweet the same originals within seconds of each other.

A self-join on the simultaneous retweeters of a viral original is quadratic, and nearly all resulting pairs are
coincidental. Three filters avoid that cost without introducing false negatives.

1. Drop retweets with no nearby retweet from another account, since they cannot be part of a co-occurrence.
2. Apply a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). Order all originals by join cost. If two accounts
   co-occur on ``k`` originals, the cheapest of those is not among either account's ``k - 1`` most expensive ones.
   Those are therefore deferred: candidates are generated from the rest, and only the candidates are then checked
   against the deferred originals.
3. By the same argument, two of the ``k`` lie outside either account's ``k - 2`` most expensive. An account with more
   co-occurring accounts than pairs of visits is therefore joined on two visits at once, so a single chance
   co-occurrence produces no row. All other accounts, including the most active ones, are joined on single visits.

A visit is one account's retweets of one original within one time slot.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.dates import floor_div, to_micros, period_number
from feedloom.operators.dedupe import get_earliest_records
from feedloom.operators.ranking import get_top_n_per_group
from feedloom.operators.skew import HotKeys, join_skewed, materialize_with_hot_keys
from feedloom.sources.scratch import materialize

_MEETING = ["quiet_id", "busy_id", "original_id"]
_MAX_PAIRED_VISITS = 256


def find_coordinated_pairs(
    retweets: DataFrame,
    within: timedelta = timedelta(seconds=10),
    min_originals: int = 3,
) -> DataFrame:
    """Find account pairs whose retweets were at most ``within`` apart on at least ``min_originals`` originals."""
    visits, busy_accounts = materialize_with_hot_keys(
        _build_candidate_visits(retweets, within), "user_id"
    )
    candidates = _candidates(visits, busy_accounts, within, min_originals)
    cooccurrences = candidates.select(*_MEETING).unionByName(
        _find_deferred_cooccurrences(candidates, visits, within)
    )
    pairs = cooccurrences.groupBy(
        F.least("quiet_id", "busy_id").alias("user_a"),
        F.greatest("quiet_id", "busy_id").alias("user_b"),
    )
    return pairs.agg(F.count_distinct("original_id").alias("originals")).filter(
        F.col("originals") >= min_originals
    )


def _build_candidate_visits(retweets: DataFrame, within: timedelta) -> DataFrame:
    """Aggregate retweets into a time ``span`` per account, original and slot, dropping isolated visits.

    Only visits in the same or adjacent slots can co-occur. ``size`` is the slot's retweet count, and ``crowding``
    estimates the original's join cost as the number of pairs it would generate.
    """
    deduped = (
        get_earliest_records(retweets, "user_id", "original_id", "created_at")
        .dropna()
        .drop("id")
    )
    events, hot_keys = materialize_with_hot_keys(
        _with_cell_key(deduped.withColumn("slot", period_number("created_at", within))),
        "cell",
    )
    slot_counts = events.groupBy("original_id", "slot").agg(
        F.count("*").alias("size"),
        (F.min("user_id") != F.max("user_id")).alias("is_shared"),
    )
    # Window partitions hold at most one row per slot of an original's lifetime, regardless of its popularity.
    original_window = Window.partitionBy("original_id").orderBy("slot")
    slot = F.col("slot")
    unbounded_window = original_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_neighbour = (F.lag(slot).over(original_window) == slot - 1) | (
        F.lead(slot).over(original_window) == slot + 1
    )
    slot_stats = slot_counts.withColumns(
        {
            "has_neighbour": has_neighbour,
            "crowding": F.sum(F.pow("size", 2)).over(unbounded_window),
        }
    )
    candidate_cells = _with_cell_key(
        slot_stats.filter("is_shared OR has_neighbour")
    ).select("cell", "size", "crowding")

    created_micros = F.unix_micros("created_at")
    return (
        join_skewed(events, candidate_cells, "cell", "inner", hot_keys)
        .groupBy("original_id", "slot", "user_id", "size", "crowding")
        .agg(
            F.struct(
                F.min(created_micros).alias("first"),
                F.max(created_micros).alias("last"),
            ).alias("span")
        )
    )


def _candidates(
    visits: DataFrame, busy_accounts: HotKeys, within: timedelta, min_originals: int
) -> DataFrame:
    """Return candidate co-occurrences, with the less active account first and both accounts' deferred originals."""
    accounts = _build_candidate_accounts(visits, min_originals)
    enriched_visits = materialize(
        join_skewed(
            visits.drop("size", "crowding"), accounts, "user_id", "inner", busy_accounts
        )
    )
    deferred_rank = F.array_position("set_aside", F.col("original_id"))
    unpaired_matches = _find_unpaired_cooccurrences(
        enriched_visits.filter(deferred_rank == 0), within
    )
    paired_matches = _find_paired_cooccurrences(
        enriched_visits.filter(
            F.col("is_paired") & deferred_rank.isin(0, min_originals - 1)
        ),
        within,
    )
    ordered_pairs = unpaired_matches.unionByName(paired_matches).selectExpr(
        "least(one, other).user_id AS quiet_id",
        "greatest(one, other).user_id AS busy_id",
        "original_id",
        "array_union(one.set_aside, other.set_aside) AS set_aside",
    )
    return materialize(ordered_pairs)


def _build_candidate_accounts(visits: DataFrame, min_originals: int) -> DataFrame:
    """Return accounts with at least ``min_originals`` originals, with their ``visits`` count and ``is_paired`` flag.

    ``set_aside`` lists the account's deferred originals, in descending order of join cost.
    """
    account_originals = visits.select("user_id", "original_id", "crowding").distinct()
    top_originals = get_top_n_per_group(
        account_originals,
        ["user_id"],
        [F.desc("crowding"), "original_id"],
        min_originals,
    )
    ranked_ids = F.sort_array(F.collect_list(F.struct("position", "original_id")))[
        "original_id"
    ]
    eligible_accounts = (
        top_originals.groupBy("user_id")
        .agg(ranked_ids.alias("leading"))
        .filter(F.size("leading") == min_originals)
    )

    count = F.count("*")
    is_paired = (
        F.lit(min_originals > 1)
        & (count <= _MAX_PAIRED_VISITS)
        & (count <= F.avg("size"))
    )
    visit_counts = visits.groupBy("user_id").agg(
        count.alias("visits"), is_paired.alias("is_paired")
    )
    return eligible_accounts.select(
        "user_id", F.slice("leading", 1, min_originals - 1).alias("set_aside")
    ).join(visit_counts, "user_id")


def _find_unpaired_cooccurrences(probes: DataFrame, within: timedelta) -> DataFrame:
    """Find co-occurrences where at least one account (``one``) is unpaired. Hot cells are spread across tasks."""
    unpaired_probes, hot_keys = materialize_with_hot_keys(
        _with_cell_key(probes.filter("NOT is_paired")), "cell"
    )
    left = unpaired_probes.select("cell", "original_id", "span", _account_struct("one"))
    right = _with_cell_key(_with_adjacent_slots(probes)).select(
        "cell", "is_paired", F.col("span").alias("other_span"), _account_struct("other")
    )
    matches = join_skewed(left, right, "cell", "inner", hot_keys).filter(
        _spans_within_gap("span", "other_span", within)
    )
    return matches.filter("is_paired OR one.user_id < other.user_id").select(
        "one", "other", "original_id"
    )


def _find_paired_cooccurrences(probes: DataFrame, within: timedelta) -> DataFrame:
    """Find co-occurrences between ``is_paired`` accounts that match on at least two originals.

    Co-occurring visits overlap once both spans are extended by ``within``, so they share at least one period.
    """
    within_micros = to_micros(within)
    periods = F.sequence(
        floor_div(F.col("span.first"), 2 * within_micros),
        floor_div(F.col("span.last") + within_micros, 2 * within_micros),
    )
    by_account = probes.withColumn("period", F.explode(periods)).groupBy(
        _account_struct("account")
    )
    account_visits = by_account.agg(
        F.collect_list(F.struct("original_id", "period", "span")).alias("places")
    )
    pairs = account_visits.withColumn("a", F.explode("places")).select(
        "account", "a", F.explode("places").alias("b")
    )
    join_key = F.xxhash64("a.original_id", "a.period", "b.original_id", "b.period")
    pairs, hot_keys = materialize_with_hot_keys(
        pairs.filter("a.original_id < b.original_id").withColumn("key", join_key), "key"
    )

    other_pairs = pairs.select("key", F.struct("account", "a", "b").alias("their"))
    matches = join_skewed(pairs, other_pairs, "key", "inner", hot_keys).filter(
        "account.user_id < their.account.user_id"
    )
    for visit_col in ("a", "b"):
        same_original = F.expr(
            f"{visit_col}.original_id = their.{visit_col}.original_id"
        )
        matches = matches.filter(
            same_original
            & _spans_within_gap(f"{visit_col}.span", f"their.{visit_col}.span", within)
        )
    return matches.selectExpr(
        "account AS one",
        "their.account AS other",
        "explode(array(a.original_id, b.original_id)) AS original_id",
    )


def _find_deferred_cooccurrences(
    candidates: DataFrame, visits: DataFrame, within: timedelta
) -> DataFrame:
    """Find each candidate pair's co-occurrences on its deferred originals.

    Joins the less active account's visits first and looks up the other's by slot, so a bot's visits never fan out.
    """
    join_key = F.concat_ws(":", "quiet_id", "original_id")
    lookups = candidates.select(
        "quiet_id", "busy_id", F.explode("set_aside").alias("original_id")
    ).distinct()
    lookups, hot_keys = materialize_with_hot_keys(
        lookups.withColumn("walk", join_key), "walk"
    )
    quiet_visits = visits.withColumnRenamed("user_id", "quiet_id").select(
        join_key.alias("walk"), "slot", "span"
    )
    busy_visits = visits.selectExpr(
        "user_id AS busy_id", "original_id", "slot", "span AS busy_span"
    )
    probes = _with_adjacent_slots(
        join_skewed(lookups, quiet_visits, "walk", "inner", hot_keys)
    )
    matches = probes.join(busy_visits, ["busy_id", "original_id", "slot"]).filter(
        _spans_within_gap("span", "busy_span", within)
    )
    return matches.select(*_MEETING)


def _account_struct(name: str) -> Column:
    return F.struct("visits", "user_id", "set_aside").alias(name)


def _with_cell_key(rows: DataFrame) -> DataFrame:
    """Add ``cell``, a composite join key of ``original_id`` and ``slot``."""
    return rows.withColumn("cell", F.concat_ws(":", "original_id", "slot"))


def _with_adjacent_slots(visits: DataFrame) -> DataFrame:
    return visits.withColumn("slot", F.expr("explode(array(slot - 1, slot, slot + 1))"))


def _spans_within_gap(left: str, right: str, within: timedelta) -> Column:
    return F.expr(
        f"greatest({left}.first - {right}.last, {right}.first - {left}.last)"
    ) <= to_micros(within)
