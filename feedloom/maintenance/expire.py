"""Move expired rows to archive tables while preserving referential integrity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import utc_day
from feedloom.operators.skew import join_skewed
from feedloom.operators.stored import union_all
from feedloom.schemas import RETWEET, TOPICS, TWEET, USERS, TableSpec, Topic
from feedloom.sources.scratch import materialize_with_metrics
from feedloom.sources.tables import Catalog, Warehouse


def archive_table_spec(topic: Topic) -> TableSpec:
    """Return the spec for ``<topic>_archive``, which preserves exact duplicates from the topic's table."""
    return TableSpec(
        f"{topic.name}_archive", topic.table.columns, key=("id", "inserted_at")
    )


def expire_rows(catalog: Catalog, warehouse: Warehouse, cutoff: datetime) -> None:
    """Rewrite the retweet, tweet and users tables in ``warehouse``, moving expired rows to each table's archive.

    Rows inserted at or after ``cutoff`` are retained, as are older tweets referenced by a retained retweet and older
    users who authored a retained tweet or retweet. Rows are never modified, and the job is idempotent.
    """
    retweets = _expire_table(catalog, RETWEET, warehouse, cutoff, referred_to=None)
    tweets = _expire_table(
        catalog, TWEET, warehouse, cutoff, retweets.select("original_id")
    )
    _expire_table(
        catalog,
        USERS,
        warehouse,
        cutoff,
        retweets.select("user_id").union(tweets.select("user_id")),
    )


def build_retention_report(warehouse: Warehouse) -> DataFrame:
    """Count the ``kept`` and ``archived`` rows per topic and UTC insertion date."""
    df = union_all(
        warehouse.table(spec)
        .read()
        .select(
            F.lit(name).alias("topic"), "inserted_at", F.lit(retained).alias("stays")
        )
        for name, topic in TOPICS.items()
        for spec, retained in ((topic.table, True), (archive_table_spec(topic), False))
    )
    per_day = df.groupBy("topic", utc_day("inserted_at").alias("day"))
    return per_day.agg(
        F.count_if("stays").alias("kept"), F.count_if(~F.col("stays")).alias("archived")
    )


def _expire_table(
    catalog: Catalog,
    topic: Topic,
    warehouse: Warehouse,
    cutoff: datetime,
    referred_to: DataFrame | None,
) -> DataFrame:
    """Archive a table's expired rows and return the rest. Only rows before ``cutoff`` are joined to ``referred_to``."""
    df = catalog.table(topic.table).read()
    is_old = F.col("inserted_at") < F.lit(cutoff)
    old_rows = df.filter(is_old)
    if referred_to is None:
        flagged = old_rows.withColumn("is_needed", F.lit(False))
    else:
        referenced_ids = (
            referred_to.toDF("id").distinct().withColumn("is_needed", F.lit(True))
        )
        flagged = join_skewed(old_rows, referenced_ids, "id").fillna(
            {"is_needed": False}
        )

    # Derive the load id from the content, so a retry after a failure between the two writes does not archive it twice.
    row_hash = F.when(
        ~F.col("is_needed"), F.xxhash64(*df.columns).cast("decimal(38, 0)")
    )
    flagged, [count, checksum] = materialize_with_metrics(
        flagged, F.count(row_hash), F.sum(row_hash)
    )
    archive = warehouse.table(archive_table_spec(topic)).create()
    table = warehouse.table(topic.table)
    if count:
        archive.append(
            flagged.filter("NOT is_needed"),
            load=f"{count}-{int(checksum) % 2**64:016x}",
        )
    table.replace(
        df.filter(~is_old).unionByName(flagged.filter("is_needed").drop("is_needed"))
    )
    return table.read()
