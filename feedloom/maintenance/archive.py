"""Archive a stored table, partitioned by creation date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.dates import utc_day
from feedloom.operators.dedupe import get_earliest_records
from feedloom.schemas import to_schema_ddl, get_topic
from feedloom.sources.files import Folder, write_parquet


@dataclass(frozen=True)
class DailyArchive:
    """A Parquet archive under ``<root>/day=<yyyy-MM-dd>/``, deduplicated by id. Undated rows go to ``day=unknown``."""

    spark: SparkSession
    root: str
    topic: str

    def read(self) -> DataFrame:
        """Read the archived rows, with their ``day`` partition and the ``load_no`` that added them."""
        columns = {
            **get_topic(self.topic).table.columns,
            "load_no": "int",
            "day": "string",
        }
        return self.spark.read.schema(to_schema_ddl(columns)).parquet(self.root)

    def load(self, rows: DataFrame, load_no: int) -> None:
        """Append the earliest-inserted row for each id not yet archived. Loads should run in insertion order.

        Only partitions with new rows get new files. Loads are idempotent: a rerun or retry adds only the missing rows.
        """
        Folder(self.spark, self.root).create()
        new_rows = get_earliest_records(rows).join(
            self.read().select("id"), "id", "left_anti"
        )
        day = F.coalesce(utc_day("created_at").cast("string"), F.lit("unknown"))
        # Rebalance so that small partitions get a single file while large ones are still split across writers.
        by_day = new_rows.withColumns({"load_no": F.lit(load_no), "day": day}).hint(
            "rebalance", "day"
        )
        write_parquet(by_day, self.root, by="day")

    def summary(self, load_no: int) -> DataFrame:
        """Return each day's total ``rows``, the number ``added`` by the given load, and the id range."""
        per_day = self.read().groupBy("day")
        return per_day.agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("load_no") == load_no).alias("added"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
