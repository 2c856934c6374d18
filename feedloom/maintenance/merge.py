"""Idempotently merge new messages into existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.dedupe import (
    first_per_key,
    get_last_per_key,
    get_latest_records,
)
from feedloom.operators.deltas import broadcast_if_few_keys, prefilter_by_delta
from feedloom.operators.messages import parse_topic_records
from feedloom.schemas import ARRIVAL_ORDER, USERS, TableSpec, get_topic
from feedloom.sources.scratch import materialize_with_metrics
from feedloom.sources.tables import Table, Warehouse

USER_PROFILES = TableSpec(
    "user_profile", {**USERS.record_columns, "as_of": "timestamp"}, key=("id",)
)


def find_new_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Return the ``rows`` whose key is not already in the table."""
    key_columns = list(table.spec.key)
    existing_keys = table.create().read().select(*key_columns)
    if existing_keys.isEmpty():
        return rows
    existing_keys, rows = prefilter_by_delta(existing_keys, rows, key_columns)
    return rows.join(existing_keys.distinct(), key_columns, "left_anti")


def insert_missing(table: Table, rows: DataFrame) -> None:
    """Append the ``rows`` whose key is not already in the table."""
    table.append(find_new_rows(table, rows))


def upsert_changes(table: Table, candidates: DataFrame) -> DataFrame:
    """Upsert the candidates with a non-null ``action`` by key, and return them.

    The table is rewritten only if at least one row is ``updated``; insert-only changes are appended.
    """
    key_columns = list(table.spec.key)
    is_update = F.col("action") == "updated"
    pending_changes = candidates.filter(F.isnotnull("action")).select(
        *table.spec.columns, "action"
    )
    changes, [update_count] = materialize_with_metrics(
        pending_changes, F.count_if(is_update)
    )
    if update_count:
        updated_keys = broadcast_if_few_keys(
            changes.filter(is_update).select(*key_columns), update_count
        )
        table.replace(
            table.read()
            .join(updated_keys, key_columns, "left_anti")
            .unionByName(changes.drop("action"))
        )
    else:
        table.append(changes)
    return changes


def with_actions(table: Table, changes: DataFrame) -> DataFrame:
    """Return the table's rows with their ``action`` from ``changes``, defaulting to ``kept``."""
    key_columns = list(table.spec.key)
    return (
        table.read()
        .join(changes.select(*key_columns, "action"), key_columns, "left")
        .fillna({"action": "kept"})
    )


def merge_new_records(
    messages: DataFrame, topic: str, warehouse: Warehouse
) -> DataFrame:
    """Insert the first valid message for each id not yet in the topic's table, and return the new rows."""
    table = warehouse.table(get_topic(topic).table)
    first_records = first_per_key(
        parse_topic_records(messages, get_topic(topic)), ["id"], ARRIVAL_ORDER
    )
    audit_columns = {"inserted_at": F.current_timestamp(), "action": F.lit("inserted")}
    return upsert_changes(
        table, find_new_rows(table, first_records).withColumns(audit_columns)
    )


def seed_profiles(users: DataFrame, warehouse: Warehouse) -> None:
    """Initialize ``user_profile`` from each user's latest-inserted row in a stored users table."""
    warehouse.table(USER_PROFILES).replace(
        get_latest_records(users).withColumnRenamed("inserted_at", "as_of")
    )


def upsert_profiles(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each user's latest valid message if their profile is missing or older, and return the changed rows."""
    profiles = warehouse.table(USER_PROFILES).create()
    latest = get_last_per_key(
        parse_topic_records(messages, USERS), ["id"], ARRIVAL_ORDER
    )
    existing, latest = prefilter_by_delta(
        profiles.read().select("id", "as_of"), latest, ["id"]
    )
    joined = latest.join(existing, "id", "left")
    action = F.when(F.isnull("as_of"), "inserted").when(
        F.col("arrived_at") > F.col("as_of"), "updated"
    )
    return upsert_changes(
        profiles, joined.withColumns({"action": action, "as_of": F.col("arrived_at")})
    )
