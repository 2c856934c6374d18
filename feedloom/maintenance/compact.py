"""Remove the duplicate rows that restarts and retried batches leave in a stored table."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedloom.operators.dedupe import get_earliest_records
from feedloom.schemas import get_topic
from feedloom.sources.tables import Catalog, Table, Warehouse


def compact_table(stored: Catalog, topic: str, warehouse: Warehouse) -> Table:
    """Rewrite a topic's table, keeping only the earliest-inserted row per id, and return it.

    Rows with a null id are first moved to ``<topic>_quarantine``. ``stored`` and ``warehouse`` may be the same.
    """
    spec = get_topic(topic).table
    df = stored.table(spec).read()
    quarantine = warehouse.table(spec.sibling("quarantine")).create()
    # A run that failed before replacing the table may have already quarantined some of these rows.
    null_id_rows = df.filter(F.isnull("id"))
    quarantined = quarantine.read()
    quarantine.append(
        null_id_rows if quarantined.isEmpty() else null_id_rows.exceptAll(quarantined)
    )
    compacted = warehouse.table(spec)
    compacted.replace(get_earliest_records(df))
    return compacted
