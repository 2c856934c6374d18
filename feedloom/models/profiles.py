"""Model features derived from profile counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.schemas import USERS

PROFILE_COUNTERS = tuple(name for name in USERS.members if name.endswith("_count"))


def log_count(counter: str) -> Column:
    """Return ``ln(1 + counter)`` to compress the heavy tail. Null and negative values are treated as 0."""
    return F.log1p(F.greatest(counter, F.lit(0)))
