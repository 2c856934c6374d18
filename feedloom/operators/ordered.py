"""Running totals and lag/lead values within groups that may be too large for one task.

A window partitioned by key sorts a hot key in a single task. Instead, rows with hot keys are range-partitioned by key
and sort order, splitting each large group into consecutive, evenly sized slices; every other group is one slice.
Window functions run within each slice, and values from the rest of the group are carried in from per-slice summaries.
The summaries are broadcast, since their number depends on the task count rather than the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.operators.skew import materialize_with_hot_keys
from feedloom.sources.scratch import materialize

_SLICE = "_slice"
_SUMMARY = "_summary"
_CARRY_IN = "_carried"


def slice_ordered_groups(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> OrderedGroups:
    """Split the groups of ``df`` into slices. ``key`` must be non-null, and ``order_by`` unique within each group."""
    df, hot_keys = materialize_with_hot_keys(df, key)
    single_slice = df.withColumn(_SLICE, F.lit(0))
    if not hot_keys.pieces:
        return OrderedGroups(single_slice, None, key, tuple(order_by))
    is_hot = hot_keys.holds(key)
    range_partitioned = df.filter(is_hot).repartitionByRange(
        sum(hot_keys.pieces.values()), key, *order_by
    )
    # Range bounds come from a random sample. Materialize the slices so the summaries and rows use the same bounds.
    hot_slices = materialize(
        range_partitioned.withColumn(_SLICE, F.spark_partition_id())
    )
    return OrderedGroups(
        single_slice.filter(~is_hot).unionByName(hot_slices),
        hot_slices,
        key,
        tuple(order_by),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Groups split into ordered slices. Each ``with_`` method adds a column computed from the original columns."""

    _sliced: DataFrame
    _hot_slices: DataFrame | None
    _key: str
    _order: tuple[str, ...]

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._sliced.drop(_SLICE)

    def with_running_total(self, name: str, amount: Column) -> OrderedGroups:
        """Add the cumulative sum of a non-null ``amount`` within the group, including the current row."""
        carry_in = F.sum(_SUMMARY).over(_before(self._across_slices()))
        slice_running_total = F.sum(amount).over(
            self._within_slice().rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._add(
            name,
            F.sum(amount),
            carry_in,
            slice_running_total + F.coalesce(_CARRY_IN, F.lit(0)),
        )

    def with_total(self, name: str, amount: Column) -> OrderedGroups:
        """Add the sum of ``amount`` over all rows of the group."""
        carry_in = F.sum(_SUMMARY).over(_with_unbounded_frame(self._across_slices()))
        slice_total = F.sum(amount).over(_with_unbounded_frame(self._within_slice()))
        return self._add(
            name, F.sum(amount), carry_in, F.coalesce(_CARRY_IN, slice_total)
        )

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null ``value`` from the group's preceding rows."""
        summary = F.max_by(value, F.when(value.isNotNull(), F.struct(*self._order)))
        carry_in = F.last(_SUMMARY, ignorenulls=True).over(
            _before(self._across_slices())
        )
        previous_in_slice = F.last(value, ignorenulls=True).over(
            _before(self._within_slice())
        )
        return self._add(
            name, summary, carry_in, F.coalesce(previous_in_slice, _CARRY_IN)
        )

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value``, which must not be null; the group's last row gets null."""
        carry_in = F.lead(_SUMMARY).over(self._across_slices())
        next_in_slice = F.lead(value).over(self._within_slice())
        return self._add(
            name,
            F.min_by(value, F.struct(*self._order)),
            carry_in,
            F.coalesce(next_in_slice, _CARRY_IN),
        )

    def _add(
        self, name: str, summary: Column, carry_in: Column, result: Column
    ) -> OrderedGroups:
        if self._hot_slices is None:
            with_carry_in = self._sliced.withColumn(_CARRY_IN, F.lit(None))
        else:
            slice_keys = [self._key, _SLICE]
            summaries = self._hot_slices.groupBy(*slice_keys).agg(
                summary.alias(_SUMMARY)
            )
            with_carry_in = self._sliced.join(
                F.broadcast(summaries.select(*slice_keys, carry_in.alias(_CARRY_IN))),
                slice_keys,
                "left",
            )
        return replace(
            self, _sliced=with_carry_in.withColumn(name, result).drop(_CARRY_IN)
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(self._key).orderBy(_SLICE)

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(self._key, _SLICE).orderBy(*self._order)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
