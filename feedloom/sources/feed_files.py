"""Read a folder of JSON Lines files and assign line numbers.

Spark splits a large file into blocks read by separate tasks and does not track line numbers. This module derives them
without moving a whole file into one task: a line's number is its position in its block plus the line count of the
file's preceding blocks. Block boundaries depend on the number of cores available at read time, so the files are
scanned once, and both the per-block counts and the lines come from that scan.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import cached
from feedloom.sources.files import Folder
from feedloom.sources.hidden_files import list_hidden_files, read_blocks
from feedloom.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_BLOCK_KEY = ["file_name", "block_start"]
_MAX_BROADCAST_BLOCKS = 1_000_000


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as ``FEED_LINE_COLUMNS`` rows, materialized in a compressed scratch table."""
    return _assign_line_numbers(
        materialize(_with_row_ids(scan_feed_files(spark, folder)))
    ).drop("file_no")


def scan_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all files under ``folder`` without assigning line numbers. ``file_name`` is relative to ``folder``."""
    lines = _select_lines_with_metadata(
        spark.read.text(folder, recursiveFileLookup=True), folder
    )
    root = Folder(spark, folder)
    hidden_files = list_hidden_files(root)
    return (
        lines.unionByName(read_blocks(root, hidden_files))
        if len(hidden_files)
        else lines
    )


def stream_feed_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines from files as they arrive under ``folder``, with the same schema as ``scan_feed_files``.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits the micro-batch size, and the oldest
    files are processed first. In a watched folder, a hidden name indicates an in-progress upload, so hidden files
    are skipped with a warning.
    """
    # By default, Spark ignores a new file whose modification time is a week older than that of the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d").options(**options)
    lines = _select_lines_with_metadata(
        reader.text(folder, recursiveFileLookup=True), folder
    )
    report_hidden_files(spark, folder)
    return lines


def report_hidden_files(spark: SparkSession, folder: str) -> None:
    """Log a warning for each non-empty hidden file that is skipped when streaming ``folder``."""
    for name in list_hidden_files(Folder(spark, folder))["name"].to_pylist():
        log.warning(
            "%s is not read while its name, or that of its folder, is hidden", name
        )


@contextmanager
def numbered(lines: DataFrame) -> Iterator[DataFrame]:
    """Cache scanned lines until the context exits, adding a 1-based, per-file ``line_no`` if it is missing.

    Also adds a 1-based ``file_no``, ordered by file name.
    The input must not be filtered or shuffled, but it may be parsed first, which greatly reduces the cache size.
    """
    if "line_no" in lines.columns:
        with cached(lines) as cached_lines:
            files = (
                cached_lines.select("file_name")
                .distinct()
                .withColumn("file_no", _file_number())
            )
            files, [file_count] = materialize_with_metrics(files, F.count("*"))
            yield cached_lines.join(
                F.broadcast(files) if file_count <= _MAX_BROADCAST_BLOCKS else files,
                "file_name",
            )
    else:
        with cached(_with_row_ids(lines)) as cached_lines:
            yield _assign_line_numbers(cached_lines)


def _with_row_ids(lines: DataFrame) -> DataFrame:
    return lines.withColumn("row_id", F.monotonically_increasing_id())


def _assign_line_numbers(lines: DataFrame) -> DataFrame:
    block_stats = lines.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("lines"), F.max("row_id").alias("last_row_id")
    )
    offset = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    ) - F.col("last_row_id")
    offsets = block_stats.withColumn("file_no", _file_number()).select(
        *_BLOCK_KEY, "file_no", offset.alias("shift")
    )
    offsets, [block_count] = materialize_with_metrics(offsets, F.count("*"))
    joined = lines.join(
        F.broadcast(offsets) if block_count <= _MAX_BROADCAST_BLOCKS else offsets,
        _BLOCK_KEY,
    )
    return joined.withColumn("line_no", F.col("row_id") + F.col("shift")).drop(
        "block_start", "row_id", "shift"
    )


def _file_number() -> Column:
    """Rank file names in a single task. It gets one row per file or block, no more than Spark lists to plan a scan."""
    return F.dense_rank().over(Window.orderBy("file_name"))


def _select_lines_with_metadata(raw_lines: DataFrame, folder: str) -> DataFrame:
    return raw_lines.select(
        _relative_path(
            F.col("_metadata.file_path"), Folder(raw_lines.sparkSession, folder)
        ).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("value").alias("line"),
    )


def _relative_path(uri: Column, folder: Folder) -> Column:
    encoded_path = F.regexp_replace(uri, r"^[^/]*(//[^/]*)?", "")
    # A plus sign in a path is literal, so escape it to keep it from being decoded as a space.
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(folder.absolute_path().rstrip("/")) + 2))
