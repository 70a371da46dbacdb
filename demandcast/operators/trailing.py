"""Zero-filled trailing means of log sales per series.

For an anchor day A (the latest input date) and a horizon h, the window is A - h < d <= A.
The mean of a series over the window divides its summed log sales by n_h, the number of days
in the window on which any series has an input row, exactly as if the panel had been
densified over the observed days and zero-filled.  Filled zeros add nothing to a sum, so the
dense panel is never built: one conditional aggregation per series computes all horizons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.operators.grid import distinct_values, series_grid
from demandcast.schemas import SERIES_KEY

# Trailing horizons of the moving-average model, in days.
HORIZONS = (3, 7, 14, 28, 56, 112)


def mean_columns(horizons=HORIZONS) -> list[str]:
    return [f"ma{h}" for h in horizons]


def anchor_and_divisors(cells: DataFrame, horizons=HORIZONS) -> tuple[dt.date | None, dict[int, int]]:
    """The anchor day and the count of observed days inside each horizon (two small actions)."""
    anchor = cells.agg(F.max("date")).first()[0]
    if anchor is None:
        return None, {h: 0 for h in horizons}
    recent = cells.where(F.col("date") > F.lit(anchor - dt.timedelta(days=max(horizons))))
    counts = recent.select("date").distinct().agg(*[
        F.count(F.when(F.col("date") > F.lit(anchor - dt.timedelta(days=h)), 1)).alias(f"n{h}")
        for h in horizons]).first()
    return anchor, {h: int(counts[f"n{h}"]) for h in horizons}


def trailing_means(cells: DataFrame, horizons=HORIZONS, all_pairs: bool = True) -> DataFrame:
    """``store_nbr, item_nbr, ma<h>...`` for every observed store x observed item.

    Without ``all_pairs``, only pairs with rows in the longest window are returned; forecasts take
    0 for the others anyway, so they need no grid of all stores and items.

    ``cells`` are winning log cells (one per date, store and item) of the whole input.  Pairs
    without rows in a window get 0.  The anchor and the divisors are scalars computed first,
    so the window filter reaches the scan as a literal date bound.
    """
    anchor, divisors = anchor_and_divisors(cells, horizons)
    columns = mean_columns(horizons)
    if anchor is None:
        return cells.select(*SERIES_KEY, *[F.lit(None).cast("double").alias(c) for c in columns])
    recent = cells.where(F.col("date") > F.lit(anchor - dt.timedelta(days=max(horizons))))
    sums = recent.groupBy(*SERIES_KEY).agg(*[
        F.sum(F.when(F.col("date") > F.lit(anchor - dt.timedelta(days=h)), F.col("log_sales"))
              .otherwise(F.lit(0.0))).alias(f"s{h}") for h in horizons])
    if all_pairs:
        grid = series_grid(distinct_values(cells, "store_nbr"), distinct_values(cells, "item_nbr"))
        sums = grid.join(sums, SERIES_KEY, "left")
    return sums.select(
        *SERIES_KEY,
        *[(F.coalesce(F.col(f"s{h}"), F.lit(0.0)) / F.lit(float(divisors[h]))).alias(f"ma{h}")
          for h in horizons])
