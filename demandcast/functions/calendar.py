"""Day-grain calendar helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def weekday(c: Column | str) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(F.col(c) if isinstance(c, str) else c)


def parse_day(value: str | dt.date) -> dt.date:
    """A day given as a date, ``YYYY-MM-DD`` or ``YYYY-MM-DD 00:00:00``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = value.strip()
    if len(text) == 19 and text.endswith(" 00:00:00"):
        text = text[:10]
    return dt.date.fromisoformat(text)


def shift(day: str | dt.date, days: int) -> dt.date:
    return parse_day(day) + dt.timedelta(days=days)


def calendar_days(spark: SparkSession, first: str | dt.date, last: str | dt.date,
                  name: str = "date") -> DataFrame:
    """Every day from ``first`` to ``last``, both included, as one ``DATE`` column."""
    first, last = parse_day(first), parse_day(last)
    if last < first:
        raise ValueError(f"empty calendar: {first} .. {last}")
    return spark.range(0, (last - first).days + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))
