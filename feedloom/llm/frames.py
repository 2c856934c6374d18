"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Sequence
from typing import TypeVar
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.operators.skew import SALT, HotKeys
from feedloom.sources.scratch import materialize

Model = TypeVar("Model")
Block = TypeVar("Block")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and a text hash, to distinguish documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def content_digest(content: Column) -> Column:
    """Return a hex SHA-256 digest truncated to 128 bits, for equality comparisons of text or binary content."""
    return F.substring(F.sha2(content, 256), 1, 32)


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast an object of bounded size along with its class definition, and return a getter for use in tasks."""
    broadcast = spark.sparkContext.broadcast(_PickleByValue(model))
    return lambda: broadcast.value


class _PickleByValue:
    """Unpickles as the wrapped object. A plain broadcast would pickle its class by reference instead of by value."""

    def __init__(self, model: object):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


def bounded_sample(df: DataFrame, total: int, limit: int) -> DataFrame:
    """Return a deterministic sample of ``limit`` out of ``total`` rows, or all rows if ``total <= limit``."""
    uniform_hash = F.pmod(F.xxhash64(*df.columns), F.lit(2**53)) / 2**53
    return (
        df.filter(uniform_hash < (2 * limit + 100) / max(total, 1))
        .orderBy(uniform_hash, *df.columns)
        .limit(limit)
    )


def split_for_broadcast(df: DataFrame, row_size: Column, limit: int) -> list[DataFrame]:
    """Split distinct rows into chunks whose total ``row_size`` is at most ``limit`` plus the largest row's size."""
    max_chunk_size, max_row_size = (
        value or 0 for value in df.agg(F.sum(row_size), F.max(row_size)).first()
    )
    num_chunks, chunk_id = 1, F.lit(0)
    while max_chunk_size > limit + max_row_size:
        num_chunks = max(num_chunks + 1, num_chunks * max_chunk_size // limit)
        chunk_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_chunks))
        max_chunk_size = (
            df.groupBy(chunk_id)
            .agg(F.sum(row_size).alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )
    return [df.filter(chunk_id == index) for index in range(num_chunks)]


def probe_in_passes(
    df: DataFrame, name: str, chunks: Iterable[Block], probe: Callable[[Block], Column]
) -> DataFrame:
    """Add the array column ``name`` with one ``probe`` result per chunk of a dataset too large to broadcast at once.

    The DataFrame is materialized between passes so that an executor holds only one chunk at a time. A single chunk
    needs no materialization.
    """
    for index, chunk in enumerate(chunks):
        if index:
            df = materialize(df).withColumn(name, F.array_append(name, probe(chunk)))
        else:
            df = df.withColumn(name, F.array(probe(chunk)))
    return df


def collect_blocks(df: DataFrame, keys: Sequence[str], block_size: int) -> DataFrame:
    """Group rows by ``keys`` into blocks with a ``block`` id and up to ``block_size`` ``members`` each.

    Members are structs of the non-key columns. Hot keys are salted so that no single task sorts a large group;
    detecting them evaluates ``df`` a second time. The blocks are materialized to scratch storage because the
    assignment of rows to blocks may change when a task is retried.
    """
    member = F.struct(*(name for name in df.columns if name not in keys))
    hash_col = temp_column_name()
    df = df.withColumn(hash_col, F.xxhash64(*keys))
    row_index = F.row_number().over(Window.partitionBy(*keys, SALT).orderBy(SALT)) - 1
    salted = (
        HotKeys.of(df, hash_col)
        .scatter(df, hash_col)
        .withColumn("block", F.floor(row_index / block_size))
    )
    blocks = salted.groupBy(*keys, SALT, "block").agg(
        F.collect_list(member).alias("members")
    )
    return materialize(
        blocks.select(
            *keys, (F.shiftleft("block", 32) + F.col(SALT)).alias("block"), "members"
        )
    )
