"""Store weekday weights from daily transaction counts.

A store's weight for a weekday is that weekday's transaction total divided by the mean of the
store's weekday totals, so a store's weights average 1.  Totals are sums over all the store's
days of that weekday, not daily means: a weekday with more recorded days weighs more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import weekday


def weekday_totals(traffic: DataFrame, before: dt.date | None = None) -> DataFrame:
    """Transactions summed per store and weekday; exact repeats count once and NULL counts 0."""
    if before is not None:
        traffic = traffic.where(F.col("date") < F.lit(before))
    return (traffic.select("date", "store_nbr", "transactions").distinct()
            .groupBy("store_nbr", weekday("date").alias("weekday"))
            .agg(F.sum(F.coalesce(F.col("transactions"), F.lit(0))).cast("bigint").alias("transactions_total")))


def weights_from_totals(totals: DataFrame) -> DataFrame:
    """``weight = total / mean of the store's totals``; NULL when that mean is 0."""
    store_mean = F.avg("transactions_total").over(Window.partitionBy("store_nbr"))
    return totals.select("store_nbr", "weekday", "transactions_total",
                         F.try_divide(F.col("transactions_total").cast("double"), store_mean).alias("weight"))


def weekday_weights(traffic: DataFrame, before: dt.date | None = None) -> DataFrame:
    """``store_nbr, weekday, transactions_total, weight`` per store and weekday with rows."""
    return weights_from_totals(weekday_totals(traffic, before))
