"""Data profiling for raw feed files."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import parse_feed_date
from feedloom.functions.layout import pretty_print_json
from feedloom.operators.dedupe import first_per_key
from feedloom.operators.statuses import parse_lines, statuses
from feedloom.schemas import FEED_ORDER, ID_STRUCT, LINK_COLUMNS, to_schema_ddl
from feedloom.sources.scratch import materialize_in_small_batches

# Maps decoded Python types to JSON type names.
_JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def first_statuses(lines: DataFrame) -> DataFrame:
    """Return each file's first status in full as pretty-printed JSON, as a sample of its collector's output."""
    candidates = statuses(lines, {}).select(*FEED_ORDER, "status.id", "line")
    first_per_file = first_per_key(candidates, ["file_name"], ["line_no"])
    return first_per_file.select(
        *FEED_ORDER, "id", pretty_print_json(F.col("line")).alias("pretty")
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count lines per field and JSON type, and report the first file containing each combination.

    Covers the top-level, ``user`` and ``retweeted_status`` fields of every line that is a JSON object.
    Spark can only determine a field's type by building a variant, which is several times slower than decoding the
    line in Python. There are few distinct object schemas, so tasks count by schema before expanding to fields.
    Lines are read in small batches and decoded one at a time. The result is materialized to scratch storage.
    """
    columns = {
        **dict.fromkeys(["file_name", "parent", "member", "json_type"], "string"),
        "lines": "bigint",
    }

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def infer_schemas(line: str, decoder: json.JSONDecoder) -> list[tuple]:
        try:
            status = decoder.decode(line)
        except (ValueError, RecursionError):
            return []
        if not isinstance(status, dict):
            return []
        parents = [
            ("status", status),
            *((name, status.get(name)) for name in LINK_COLUMNS),
        ]
        return [
            (name, tuple(obj), tuple(map(type, obj.values())))
            for name, obj in parents
            if isinstance(obj, dict)
        ]

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
        for batch in batches:
            rows = zip(
                batch["file_name"].to_pylist(), (line.as_py() for line in batch["line"])
            )
            schema_counts = Counter(
                (file_name, *schema)
                for file_name, line in rows
                for schema in infer_schemas(line, decoder)
            )
            field_counts: Counter[tuple] = Counter()
            for (file_name, parent, names, value_types), count in schema_counts.items():
                for name, value_type in zip(names, value_types):
                    field_counts[
                        file_name, parent, name, _JSON_TYPES[value_type]
                    ] += count
            if field_counts:
                key_columns = [
                    [text.encode(errors="replace").decode() for text in column]
                    for column in zip(*field_counts)
                ]
                yield pa.record_batch(
                    [*key_columns, list(field_counts.values())], names=list(columns)
                )

    partial_counts = lines.select("file_name", "line").mapInArrow(
        count_fields, to_schema_ddl(columns)
    )
    profile = partial_counts.groupBy("parent", "member", "json_type").agg(
        F.sum("lines").alias("lines"), F.min("file_name").alias("first_file")
    )
    return materialize_in_small_batches(profile)


def build_file_report(lines: DataFrame) -> DataFrame:
    """Return line counts by category and the creation time range for each file.

    A line is ``unusable`` if it is not a status, and a duplicate (``repeats``) if an earlier line in any file has the
    same id. Otherwise it is a retweet or a post.
    """
    parsed = parse_lines(
        lines, {"created_at": "string", "retweeted_status": ID_STRUCT}
    ).select(
        "file_name",
        "status.id",
        F.col("status.id").isNull().alias("is_unusable"),
        F.when(
            F.col("status.id").isNotNull(), parse_feed_date(F.col("status.created_at"))
        ).alias("created_at"),
        F.struct(
            *FEED_ORDER,
            F.col("status.retweeted_status").isNotNull().alias("is_retweet"),
        ).alias("occurrence"),
    )
    # Compute per-file totals and each id's first occurrence from a single parse. Per-id rows have a null file_name.
    groups = parsed.groupingSets([["file_name"], ["id"]], "file_name", "id").agg(
        F.count("*").alias("lines"),
        F.count_if("is_unusable").alias("unusable"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.min("occurrence").alias("first"),
    )

    def get_file_metric(name: str) -> Column:
        return F.max(F.when(F.col("file_name").isNotNull(), F.col(name))).alias(name)

    has_id = F.col("id").isNotNull()
    report = groups.groupBy(F.col("first.file_name").alias("file")).agg(
        *map(
            get_file_metric,
            ["lines", "unusable", "first_created_at", "last_created_at"],
        ),
        F.count_if(has_id & F.col("first.is_retweet")).alias("retweets"),
        F.count_if(has_id & ~F.col("first.is_retweet")).alias("posts"),
    )
    return report.select(
        F.col("file").alias("file_name"),
        "lines",
        "unusable",
        (F.col("lines") - F.col("unusable") - F.col("retweets") - F.col("posts")).alias(
            "repeats"
        ),
        "retweets",
        "posts",
        "first_created_at",
        "last_created_at",
    )
