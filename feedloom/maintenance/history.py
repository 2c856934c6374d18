"""User profile history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.messages import parse_topic_records
from feedloom.operators.ordered import slice_ordered_groups
from feedloom.schemas import ARRIVAL_ORDER, USERS, TableSpec, pick_columns
from feedloom.sources.tables import Table, Warehouse

_PROFILE_COLUMNS = ("name", "screen_name", "location", "url", "description", "verified")

PROFILE_HISTORY = TableSpec(
    "user_profile_history",
    {
        "id": "bigint",
        "version": "int",
        **pick_columns(USERS.record_columns, *_PROFILE_COLUMNS),
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    key=("id", "version"),
)


def write_profile_history(messages: DataFrame, warehouse: Warehouse) -> Table:
    """Rebuild ``user_profile_history`` from the users topic, and return it.

    A user's first message and each subsequent profile change start a new version; counter columns are not tracked.
    Each version is valid until the next one starts, and the current version has a null ``valid_to``.
    """
    profile = F.struct(*_PROFILE_COLUMNS)
    snapshots = slice_ordered_groups(
        parse_topic_records(messages, USERS, *_PROFILE_COLUMNS), "id", ARRIVAL_ORDER
    )
    changes = (
        snapshots.with_previous("before", profile)
        .rows.filter(~profile.eqNullSafe(F.col("before")))
        .drop("before")
    )
    numbered = slice_ordered_groups(changes, "id", ARRIVAL_ORDER).with_running_total(
        "version", F.lit(1)
    )
    versions = numbered.with_next("valid_to", F.col("arrived_at")).rows

    history = warehouse.table(PROFILE_HISTORY)
    history.replace(versions.withColumnRenamed("arrived_at", "valid_from"))
    return history
