"""The weekday-weighted moving-average forecast.

forecast = (e^m - 1) x weight, where m is the median of a series' six trailing mean log sales
(0 for a series whose store or item has no means row) and weight is the store's weekday
weight.  A missing weight makes the forecast NULL rather than guessing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import weekday
from demandcast.functions.stats import middle_median
from demandcast.operators.sizing import broadcast_if_small
from demandcast.operators.trailing import HORIZONS, mean_columns
from demandcast.schemas import SERIES_KEY


def moving_average_terms(requests: DataFrame, means: DataFrame, weights: DataFrame,
                         horizons=HORIZONS) -> DataFrame:
    """Requests with their six means, median, weekday, weight and forecast.

    ``requests`` need ``date, store_nbr, item_nbr``; other columns are carried.  The weights
    table has one row per store and weekday, so it is broadcast after a size check.
    """
    columns = mean_columns(horizons)
    with_means = requests.join(means, SERIES_KEY, "left")
    median = F.coalesce(middle_median(*columns), F.lit(0.0))
    with_terms = with_means.withColumn("median", median).withColumn("weekday", weekday("date"))
    w = broadcast_if_small(weights.select("store_nbr", "weekday", "weight"))
    out = with_terms.join(w, ["store_nbr", "weekday"], "left")
    return out.withColumn("unit_sales", F.expm1(F.col("median")) * F.col("weight"))


def forecast(requests: DataFrame, means: DataFrame, weights: DataFrame, horizons=HORIZONS) -> DataFrame:
    """``moving_average_terms`` without the intermediate columns."""
    terms = moving_average_terms(requests, means, weights, horizons)
    drop = mean_columns(horizons) + ["median", "weekday", "weight"]
    return terms.drop(*drop)
