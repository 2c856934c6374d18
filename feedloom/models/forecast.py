"""Forecast one day's 15-minute counts from the daily seasonality of the preceding days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.dates import (
    DAY,
    QUARTER_HOUR,
    period_number,
    start_of_period,
    utc_day,
)
from feedloom.operators.dedupe import get_earliest_records
from feedloom.sources.scratch import materialize

_WINDOWS_PER_DAY = DAY // QUARTER_HOUR
_NEIGHBOUR_WINDOWS = 2
_TRIM_FRACTION = 0.15
_SATURDAY = 5


def forecast_day(df: DataFrame, day: date, history_days: int = 14) -> DataFrame:
    """Return the ``forecast`` and ``actual`` id counts for each 15-minute window of a UTC day.

    A window's forecast is the trimmed mean of the same and adjacent times of day over ``history_days`` days,
    scaled to the weekday or weekend level. Trimming excludes bursts and outages. Records created on or after
    ``day`` do not affect the forecast.
    """
    first_window = (day - date(1970, 1, 1)) // QUARTER_HOUR
    window_number = period_number("created_at", QUARTER_HOUR).alias("number")
    counts = get_earliest_records(df, "created_at").groupBy(window_number).count()
    time_spine = df.sparkSession.range(
        first_window - history_days * _WINDOWS_PER_DAY, first_window + _WINDOWS_PER_DAY
    )
    windows = materialize(
        time_spine.toDF("number").join(counts, "number", "left").fillna(0)
    )
    history = windows.filter(F.col("number") < first_window)
    target = windows.filter(F.col("number") >= first_window)

    window_start = start_of_period(F.col("number"), QUARTER_HOUR)
    is_same_day_type = (F.weekday(utc_day(window_start)) >= _SATURDAY) == (
        day.weekday() >= _SATURDAY
    )
    day_type_factor = history.agg(
        F.try_divide(F.avg(F.when(is_same_day_type, F.col("count"))), F.avg("count"))
    ).scalar()
    return target.join(
        _compute_daily_seasonality(history),
        _time_of_day(F.col("number")) == F.col("time_of_day"),
    ).select(
        window_start.alias("window_start"),
        F.col("count").alias("actual"),
        (F.col("typical") * F.coalesce(day_type_factor, F.lit(1.0))).alias("forecast"),
    )


def _compute_daily_seasonality(history: DataFrame) -> DataFrame:
    neighbours = F.explode(
        F.sequence(
            F.col("number") - _NEIGHBOUR_WINDOWS, F.col("number") + _NEIGHBOUR_WINDOWS
        )
    )
    by_time_of_day = history.withColumn("nearby", neighbours).groupBy(
        _time_of_day(F.col("nearby")).alias("time_of_day")
    )
    samples = by_time_of_day.agg(F.sort_array(F.collect_list("count")).alias("counts"))
    trim_size = F.floor(F.size("counts") * _TRIM_FRACTION).cast("int")
    trimmed_counts = F.slice("counts", trim_size + 1, F.size("counts") - 2 * trim_size)
    trimmed_mean = F.aggregate(
        trimmed_counts, F.lit(0.0), lambda total, count: total + count
    ) / F.size(trimmed_counts)
    return samples.select("time_of_day", trimmed_mean.alias("typical"))


def _time_of_day(window_number: Column) -> Column:
    return F.pmod(window_number, F.lit(_WINDOWS_PER_DAY))
