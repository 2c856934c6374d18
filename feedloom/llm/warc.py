"""Write web pages to WARC 1.1 archives with deduplicated payloads, and read them back through the capture index.

An archive folder contains ``warc/``, with one gzip member per record, and ``index/``.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.llm.arrays import slice_rows_by_bytes
from feedloom.llm.capture_index import CAPTURE_COLUMNS, LINES_PER_BLOCK, CaptureIndex
from feedloom.llm.task_files import GzipMemberReader, GzipMemberWriter
from feedloom.operators.deltas import broadcast_if_small
from feedloom.operators.skew import join_skewed, materialize_with_hot_keys
from feedloom.session import get_shuffle_partitions
from feedloom.sources.files import Folder
from feedloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_scratch,
)

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 256 << 20
RECORD_COLUMNS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)

_BYTES_PER_CHUNK = 4 << 20
# Bounds memory use: a task buffers a file's index entries until the file is finished.
_MAX_RECORDS_PER_FILE = 100_000
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class WebArchive:
    """A WARC archive stored in ``folder``, which must be accessible from all executors."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> CaptureIndex:
        """The capture index, which maps URLs to record locations."""
        return CaptureIndex(self.spark, f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        max_file_bytes: int = MAX_FILE_BYTES,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> None:
        """Write and index a new archive with one record per (``page_id``, ``url``, ``html``) row.

        The payload is the UTF-8 encoded HTML, or empty if null. Among rows sharing a payload of at least
        ``min_revisit_bytes``, those with the lowest non-null id become response records and the rest become revisit
        records. All other rows are responses. Records are dated ``captured_at``, which defaults to the current time.
        A null URL is recorded as ``about:blank``.
        """
        payloads = pages.select(
            F.col("page_id").cast("bigint"),
            "url",
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        ).withColumn("digest", F.sha2("payload", 256))
        write_files = partial(
            _write_files,
            location=self._records().create().location(),
            when=(captured_at or datetime.now(UTC)).astimezone(UTC),
            max_bytes=max_file_bytes,
            schema=_arrow_schema(CAPTURE_COLUMNS),
        )
        with temporary_scratch(self.spark):
            captures = _with_revisit_targets(payloads, min_revisit_bytes).mapInArrow(
                write_files, CAPTURE_COLUMNS
            )
            self.index.write(materialize(captures), lines_per_block)

    def read(self, captures: DataFrame) -> DataFrame:
        """Fetch the record for each index lookup result using range reads, with schema ``RECORD_COLUMNS``.

        A revisit record gets the payload of the response it ``refers_to``. Every payload is verified against the
        digest in its record.
        """
        captures, hot_keys = materialize_with_hot_keys(captures, "digest")
        targets = self.index.find(
            captures.where("record_type = 'revisit'").selectExpr("refers_to_url AS url")
        )
        byte_range = F.struct("file", "offset", "length")
        responses = (
            targets.where("record_type = 'response'")
            .groupBy("digest")
            .agg(F.min(byte_range).alias("response"))
        )
        requests = join_skewed(
            captures.select("digest", "url", byte_range.alias("record")),
            responses,
            "digest",
            hot=hot_keys,
        )

        # Co-locate adjacent records. Pin the partition count, since these rows are far smaller than the data they read.
        partition_keys = [
            F.col("record.file"),
            F.floor(F.col("record.offset") / (1 << 20)),
        ]
        requests = requests.repartition(
            get_shuffle_partitions(self.spark), *partition_keys
        ).sortWithinPartitions("record")
        read_records = partial(
            _read_records,
            location=self._records().location(),
            schema=_arrow_schema(RECORD_COLUMNS),
        )
        return requests.mapInArrow(read_records, RECORD_COLUMNS)

    def _records(self) -> Folder:
        return Folder(self.spark, self.folder) / "warc"


def _with_revisit_targets(df: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` page's id and URL to each row with a duplicated payload of at least ``min_bytes``."""
    sizes, hot_keys = materialize_with_hot_keys(
        df.withColumn("payload", F.length("payload")), "digest"
    )
    eligible = sizes.where(F.col("payload") >= min_bytes)
    first_page = F.min(F.when(F.isnotnull("page_id"), F.struct("page_id", "url")))
    per_digest = eligible.groupBy("digest").agg(
        first_page.alias("original"), F.count("*").alias("copies")
    )
    size_metric = F.sum(F.octet_length(F.concat_ws("", "digest", "original.url")))
    originals, [total_bytes] = materialize_with_metrics(
        per_digest.where("copies > 1").drop("copies"), size_metric
    )
    return join_skewed(
        df, broadcast_if_small(originals, total_bytes or 0), "digest", hot=hot_keys
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    location: str,
    when: datetime,
    max_bytes: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows]
        for batch in batches
        for rows in slice_rows_by_bytes(batch["payload"], _BYTES_PER_CHUNK)
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    date = f"{when:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{when:%Y%m%d%H%M%S}"
    for first_page in pages:
        writer, captures = GzipMemberWriter(location), []
        for page in chain([first_page], pages):
            original = (
                page["original"]
                if page["original"] and page["original"]["page_id"] != page["page_id"]
                else None
            )
            offset, length = writer.append(_format_record(page, original, date))
            dedup_fields = (
                ("revisit", page["digest"], original["url"])
                if original
                else ("response", page["digest"], None)
            )
            captures.append(
                (page["url"], page["page_id"], timestamp, *dedup_fields, offset, length)
            )
            if writer.size >= max_bytes or len(captures) == _MAX_RECORDS_PER_FILE:
                break
        *metadata, offsets, lengths = zip(*captures)
        yield pa.record_batch(
            [*metadata, [writer.finish("warc")] * len(captures), offsets, lengths],
            schema,
        )


def _format_record(page: dict, original: dict | None, date: str) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else page["payload"])
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"], date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, page["digest"], date),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _escape_header_url(url: str | None) -> str:
    return _UNSAFE_IN_HEADER.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _read_records(
    batches: Iterator[pa.RecordBatch], location: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    reader = GzipMemberReader(location)
    records = []
    buffered_bytes = 0
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        fields, payload = _parse_record(reader.read(**request["record"]))
        if fields["WARC-Type"] == "revisit":
            _, payload = _parse_record(reader.read(**request["response"]))
        if (
            fields["WARC-Payload-Digest"]
            != f"sha256:{hashlib.sha256(payload).hexdigest()}"
        ):
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        page_id, refers_to = (
            fields.get(name) and int(fields[name])
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        records.append(
            (page_id, request["url"], fields["WARC-Type"], refers_to, payload)
        )
        if (
            buffered_bytes := buffered_bytes
            + request["record"]["length"]
            + len(payload)
        ) >= _BYTES_PER_CHUNK:
            yield pa.record_batch(list(zip(*records)), schema)
            records, buffered_bytes = [], 0
    if records:
        yield pa.record_batch(list(zip(*records)), schema)


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP message body."""
    header, _, rest = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
