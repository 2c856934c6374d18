"""Read hidden files that Spark's readers skip, such as ``_part`` or ``.feed``, using Arrow on the executors."""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import get_shuffle_partitions
from feedloom.sources.files import Folder

BLOCK_BYTES = 128 << 20

_BYTES_PER_BATCH = 4 << 20
# Matches paths that Spark skips. Underscore-prefixed partition names, such as "_day=1", are not skipped.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|$))|\._COPYING_(/|$)")
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst)$"


def list_hidden_files(folder: Folder) -> pa.Table:
    """Filter ``Folder.files`` to non-empty files that Spark skips because of a hidden file or folder name."""
    files = folder.files()
    is_hidden = [
        file["size"] > 0 and bool(_HIDDEN_PATH_PATTERN.search(file["name"]))
        for file in files.to_pylist()
    ]
    return files.filter(pa.array(is_hidden, pa.bool_()))


def read_blocks(
    folder: Folder, files: pa.Table, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read ``files`` into ``file_name``, ``block_start``, ``file_time`` and ``line``, splitting lines as Spark does.

    Each line belongs to the block it starts in. A compressed file is read as a single block.
    """
    location = folder.location()

    def read_block_lines(
        file_name: str, start: int, end: int | None
    ) -> Iterator[list[bytes]]:
        fs, root = FileSystem.from_uri(location)
        open_file = fs.open_input_stream if end is None else fs.open_input_file
        with io.BufferedReader(open_file(f"{root}/{file_name}"), 1 << 20) as file:
            if start:
                start = file.seek(start - 1) + len(file.readline())
            while data := file.read(
                _BYTES_PER_BATCH
                if end is None
                else min(_BYTES_PER_BATCH, max(end - start, 0))
            ):
                data += b"" if data.endswith(b"\n") else file.readline()
                yield (
                    data if start else data.removeprefix(codecs.BOM_UTF8)
                ).splitlines()
                start += len(data)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            for lines in read_block_lines(
                block["file_name"], block["block_start"], block.pop("block_end")
            ):
                metadata_columns = {
                    name: pa.repeat(value, len(lines)) for name, value in block.items()
                }
                yield pa.record_batch(
                    {**metadata_columns, "line": pa.array(lines, pa.binary())}
                )

    is_uncompressed = ~F.col("name").rlike(_COMPRESSED_SUFFIX_PATTERN)
    block_starts = F.sequence(
        F.lit(0),
        F.when(is_uncompressed, F.col("size") - 1).otherwise(0),
        F.lit(block_bytes),
    )
    blocks = folder.spark.createDataFrame(files).withColumn(
        "block_start", F.explode(block_starts)
    )
    blocks = blocks.select(
        F.col("name").alias("file_name"),
        "block_start",
        F.when(is_uncompressed, F.col("block_start") + block_bytes).alias("block_end"),
        F.unix_micros("modified").alias("file_time"),
    )
    output_schema = (
        "file_name string, block_start bigint, file_time bigint, line binary"
    )
    lines = blocks.repartition(get_shuffle_partitions(folder.spark)).mapInArrow(
        read_partition, output_schema
    )
    return lines.withColumns(
        {
            "file_time": F.timestamp_micros("file_time"),
            "line": F.col("line").cast("string"),
        }
    )
