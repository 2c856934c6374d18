"""Streaming deduplication that keeps the earliest record for each key.

``dropDuplicates`` tracks keys cheaply across micro-batches. Within a micro-batch, however, it keeps whichever
duplicate the shuffle delivers first, and it sends every duplicate of a viral tweet to the same task. Each micro-batch
is therefore ranked first, as in a batch job. This removes duplicates before the shuffle, using sorts that can spill,
and leaves the rows partitioned as the state store requires. It takes a single shuffle and no Python UDFs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from feedloom.operators.dedupe import first_per_key
from feedloom.operators.messages import parse_topic_records
from feedloom.schemas import ARRIVAL_ORDER, Topic


def deduplicate_topic_records(
    messages: DataFrame, topic: Topic, *columns: str
) -> DataFrame:
    """Parse a topic's messages with ``parse_topic_records`` and keep the first valid record for each id."""
    return deduplicate_stream(
        parse_topic_records(messages, topic, *columns), ["id"], ARRIVAL_ORDER
    )


def deduplicate_stream(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep each key's first row by ``order_by`` from the first micro-batch containing it. State holds only the keys."""
    return deduplicate_within_batch(rows, keys, order_by).dropDuplicates(list(keys))


def deduplicate_within_batch(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep each key's first row by ``order_by`` per micro-batch. The stream must be started with ``Run.launch``."""
    return first_per_key(rows, keys, order_by)
