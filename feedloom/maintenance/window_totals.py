"""Incrementally maintain a table of 15-minute window counts across batch runs, counting each id only once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.maintenance.merge import find_new_rows
from feedloom.operators.dedupe import first_per_key, get_earliest_records
from feedloom.operators.messages import parse_topic_records
from feedloom.operators.stored import union_all
from feedloom.operators.windows import count_per_window
from feedloom.schemas import ARRIVAL_ORDER, WINDOW_COUNT_COLUMNS, TableSpec, get_topic
from feedloom.sources.tables import Warehouse


class WindowTotals:
    """Maintains ``<topic>_window_total`` and a state table of the ids already counted.

    Each run records its new ids under the next run number, then adds all ids with that number to the totals.
    If it fails between the two steps, the next run reuses the number and picks up those ids too.
    """

    def __init__(self, warehouse: Warehouse, topic: str):
        self._topic = get_topic(topic)
        counted_schema = {"id": "bigint", "created_at": "timestamp", "run_no": "int"}
        totals_schema = {**WINDOW_COUNT_COLUMNS, "added": "bigint", "run_no": "int"}
        self._counted = warehouse.table(
            TableSpec(f"{topic}_counted", counted_schema, key=("id",))
        ).create()
        self._totals = warehouse.table(
            TableSpec(f"{topic}_window_total", totals_schema, key=("window_start",))
        ).create()

    def read(self) -> DataFrame:
        """Return each window's total ``count`` and the number ``added`` by the latest run."""
        return self._totals.read().drop("run_no")

    def add_stored(self, df: DataFrame) -> None:
        """Count a stored table's new ids, using the ``created_at`` of each id's earliest-inserted row."""
        self._add(get_earliest_records(df, "created_at"))

    def add_messages(self, messages: DataFrame) -> None:
        """Count the topic's new ids, using the ``created_at`` of each id's first valid message."""
        self._add(
            first_per_key(
                parse_topic_records(messages, self._topic, "created_at"),
                ["id"],
                ARRIVAL_ORDER,
            )
        )

    def _add(self, records: DataFrame) -> None:
        previous_totals = self._totals.read()
        run_no = F.lit((previous_totals.agg(F.max("run_no")).first()[0] or 0) + 1)
        self._counted.append(
            find_new_rows(self._counted, records).withColumn("run_no", run_no)
        )

        increments = count_per_window(
            self._counted.read().filter(F.col("run_no") == run_no)
        )
        combined = union_all(
            [
                previous_totals.drop("added", "run_no"),
                increments.withColumn("added", F.col("count")),
            ]
        )
        updated_totals = combined.groupBy("window_start", "window_end").agg(
            F.sum("count").alias("count"), F.zeroifnull(F.sum("added")).alias("added")
        )
        self._totals.replace(updated_totals.withColumn("run_no", run_no))
