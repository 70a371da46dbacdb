"""Autocorrelation of every daily series at every lag.

``r(h) = sum_{t=1..n-h} (x_t - m)(x_{t+h} - m) / sum_{t=1..n} (x_t - m)^2`` with ``m`` the
series mean; both sides are centred on the same mean (unlike a Pearson correlation of the
shifted series).  Each series is one fixed-length array, so all lags are computed inside one
row, without a self-join that would pair every day with every other day of its series.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.operators.grid import series_arrays
from demandcast.schemas import SERIES_KEY


def daily_values(cells: DataFrame, first: dt.date, n_days: int, value: str = "unit_sales") -> DataFrame:
    """One array of ``n_days`` values per series with at least one cell; empty days are 0."""
    maps = series_arrays(cells, first, n_days, {"x": F.coalesce(F.col(value), F.lit(0.0))}, "cells")
    x = F.transform(F.sequence(F.lit(0), F.lit(n_days - 1)),
                    lambda d: F.coalesce(F.try_element_at(F.col("cells"), d).getField("x"), F.lit(0.0)))
    return maps.select(*SERIES_KEY, x.alias("x"))


def _lag_ratios(n_days: int):
    """Arrow-batched NumPy kernel: for a batch of series arrays, all lag autocorrelations."""

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def ratios(x: pd.Series) -> pd.Series:
        values = np.vstack(x.to_numpy()) if len(x) else np.zeros((0, n_days))
        dev = values - values.mean(axis=1, keepdims=True)
        denom = np.einsum("ij,ij->i", dev, dev)
        flat = values.min(axis=1) == values.max(axis=1)
        out = np.empty((len(values), n_days - 1))
        for h in range(1, n_days):
            out[:, h - 1] = np.einsum("ij,ij->i", dev[:, :-h], dev[:, h:])
        with np.errstate(divide="ignore", invalid="ignore"):
            out = out / denom[:, None]
        out[flat] = np.nan
        return pd.Series([None if f else list(r) for r, f in zip(out, flat)])

    return ratios


def autocorrelations(series: DataFrame, n_days: int) -> DataFrame:
    """``store_nbr, item_nbr, lag, autocorrelation`` for lags 1 .. n-1; NULL for a constant series.

    The lag sums are a NumPy kernel over Arrow batches of series arrays; Spark partitions the
    series and explodes the lags afterwards.
    """
    ratios = _lag_ratios(n_days)(F.col("x"))
    filled = F.coalesce(ratios, F.array_repeat(F.lit(None).cast("double"), n_days - 1))
    return (series.select(*SERIES_KEY, F.posexplode(filled).alias("_p", "autocorrelation"))
            .select(*SERIES_KEY, (F.col("_p") + 1).cast("int").alias("lag"), "autocorrelation"))
