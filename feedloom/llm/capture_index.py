"""A two-level index that maps URLs to their capture locations in a set of web archives.

Captures are sorted by SURT (reversed-host) key and range-partitioned into shards. Each shard is a file of compressed
CDXJ blocks, plus a sparse index (``directory``) of each block's first key. A lookup binary-searches the shard bounds,
then the sparse index, and reads only the blocks that may contain its keys. Only the bounds, two keys per shard, are
broadcast.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.frames import share
from feedloom.llm.task_files import GzipMemberReader, GzipMemberWriter
from feedloom.llm.urls import ascii_lower, reverse_host, surt_key
from feedloom.sources.files import Folder

LINES_PER_BLOCK = 1000
CAPTURE_COLUMNS = """url string, page_id bigint, timestamp string, record_type string, digest string,
    refers_to_url string, file string, offset bigint, length bigint"""

_SHARD_COLUMNS = "first_key binary, last_key binary, blocks string, directory string, directory_length bigint"


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in ``folder``. Lookups return rows with the ``CAPTURE_COLUMNS`` schema."""

    spark: SparkSession
    folder: str

    def write(
        self, captures: DataFrame, lines_per_block: int = LINES_PER_BLOCK
    ) -> None:
        """Build the index from ``CAPTURE_COLUMNS`` rows. The folder must not already contain an index.

        Captures of a frequently fetched URL can span multiple blocks and shards. The shard manifest is committed
        last, so orphaned files from failed tasks are never read.
        """
        sort_cols = [F.col("key"), F.col("file"), F.col("offset")]
        keyed = captures.withColumn("key", surt_key(F.col("url")))
        line = F.concat_ws(
            " ", "key", "timestamp", F.to_json(F.struct(*captures.columns))
        ).cast("binary")
        lines = (
            keyed.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .select(line.alias("line"))
        )
        write_shard = partial(
            _write_shard, location=self._location(), lines_per_block=lines_per_block
        )
        Folder(self.spark, self.folder).create()
        lines.mapInArrow(write_shard, _SHARD_COLUMNS).write.parquet(
            f"{self.folder}/shards"
        )

    def find(self, pages: DataFrame) -> DataFrame:
        """Return each capture whose key matches a ``url`` in ``pages`` once. Null and malformed URLs share one key."""
        low = surt_key(F.col("url"))
        return self._search(
            pages.select(low.alias("low"), F.concat(low, F.lit("!")).alias("high"))
        )

    def under(self, domain: str) -> DataFrame:
        """Return the captures of a domain and its subdomains by scanning two reversed-host key ranges."""
        prefix = reverse_host(ascii_lower(F.lit(domain)))
        # In a key, ")" ends the host and "," precedes a subdomain. "*" and "-" are their exclusive upper bounds.
        bounds = F.stack(
            F.lit(2), *(F.concat(prefix, F.lit(char)) for char in ")*,-")
        ).alias("low", "high")
        return self._search(self.spark.range(1).select(bounds))

    def _search(self, ranges: DataFrame) -> DataFrame:
        """Return the captures whose keys fall in the half-open ranges ``[low, high)``."""
        manifest = (
            self.spark.read.schema(_SHARD_COLUMNS)
            .parquet(f"{self.folder}/shards")
            .toArrow()
            .to_pylist()
        )
        shards = share(
            self.spark, sorted(manifest, key=itemgetter("first_key", "last_key"))
        )
        location = self._location()

        def find_overlapping_shards(lows: pa.Array, highs: pa.Array) -> pa.Array:
            starts = (
                bisect_left(shards(), low, key=itemgetter("last_key"))
                for low in lows.to_pylist()
            )
            ends = (
                bisect_left(shards(), high, key=itemgetter("first_key"))
                for high in highs.to_pylist()
            )
            return pa.array(map(range, starts, ends), pa.list_(pa.int32()))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lines in batched(
                _read_matching_lines(batches, shards(), GzipMemberReader(location)),
                LINES_PER_BLOCK,
            ):
                yield pa.record_batch(
                    {
                        "capture": pa.array(
                            [line.split(b" ", 2)[2] for line in lines], pa.string()
                        )
                    }
                )

        ranges = ranges.distinct().select(
            F.col("low").cast("binary"), F.col("high").cast("binary")
        )
        shard_ids_udf = F.arrow_udf(find_overlapping_shards, "array<int>")
        lookups = ranges.withColumn("shard", F.explode(shard_ids_udf("low", "high")))
        matches = (
            lookups.repartition("shard")
            .sortWithinPartitions("shard", "low")
            .mapInArrow(search, "capture string")
        )
        return matches.select(
            F.from_json("capture", CAPTURE_COLUMNS).alias("capture")
        ).select("capture.*")

    def _location(self) -> str:
        return Folder(self.spark, self.folder).location()


def _write_shard(
    batches: Iterator[pa.RecordBatch], location: str, lines_per_block: int
) -> Iterator[pa.RecordBatch]:
    block_writer, entries = None, []
    for lines in batched(
        (line for batch in batches for line in batch["line"].to_pylist()),
        lines_per_block,
    ):
        block_writer = block_writer or GzipMemberWriter(location)
        entries.append(
            (
                _extract_line_key(lines[0]).decode(),
                *block_writer.append(b"\n".join([*lines, b""])),
            )
        )
        last_key = _extract_line_key(lines[-1])
    if block_writer:
        index_writer = GzipMemberWriter(location)
        _, length = index_writer.append(json.dumps(entries).encode())
        bounds = {"first_key": entries[0][0].encode(), "last_key": last_key}
        files = {
            "blocks": block_writer.finish("cdxj"),
            "directory": index_writer.finish("json"),
            "directory_length": length,
        }
        yield pa.RecordBatch.from_pylist([bounds | files])


def _read_matching_lines(
    batches: Iterator[pa.RecordBatch], shards: list[dict], reader: GzipMemberReader
) -> Iterator[bytes]:
    """Yield the lines in each key range. Lookups are sorted by shard and key so that a shared block is read once."""
    for shard_id, lookups in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    ):
        shard = shards[shard_id]
        entries = json.loads(
            reader.read(shard["directory"], 0, shard["directory_length"])
        )
        first_keys = [key.encode() for key, _, _ in entries]
        cached_block = None
        for low, high in map(itemgetter("low", "high"), lookups):
            for block in range(
                max(bisect_left(first_keys, low) - 1, 0), bisect_left(first_keys, high)
            ):
                if block != cached_block:
                    cached_block = block
                    lines = reader.read(
                        shard["blocks"], *entries[block][1:]
                    ).splitlines()
                # A space sorts before any key character, so comparing whole lines is equivalent to comparing keys.
                yield from lines[bisect_left(lines, low) : bisect_left(lines, high)]


def _extract_line_key(line: bytes) -> bytes:
    return line.partition(b" ")[0]
