"""Moving-average backtests at many forecast origins in one plan.

Every sales and traffic row is tagged with each origin whose training window (or holdout
window) contains it, through a join to the small table of origins.  All later steps group by
the origin as well as their usual keys, so the anchors, divisors, trailing means, weights,
holdout grids and scores of all origins come out of the same aggregations instead of one job
per origin.  A row belongs to at most ``ceil((train_days + horizon_days) / spacing)`` origins,
which bounds the extra shuffle volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.calendar import weekday
from demandcast.functions.scaling import clean_units, to_log_scale
from demandcast.functions.stats import middle_median
from demandcast.operators.sales import cell_winners
from demandcast.operators.scoring import score_aggregates, with_error_terms
from demandcast.operators.sizing import broadcast_if_small
from demandcast.operators.trailing import HORIZONS
from demandcast.schemas import SERIES_KEY

ORIGIN = "cutoff"


def origins_frame(spark: SparkSession, origins, train_days: int, horizon_days: int) -> DataFrame:
    rows = [(c, c - dt.timedelta(days=train_days), c - dt.timedelta(days=1),
             c + dt.timedelta(days=horizon_days - 1)) for c in origins]
    return spark.createDataFrame(rows, f"{ORIGIN} date, train_first date, train_last date, horizon_last date")


def _tag(rows: DataFrame, origins: DataFrame, lo: str, hi: str | None) -> DataFrame:
    """Rows joined to every origin with ``lo <= date <= hi`` (``hi`` None: ``date < cutoff``)."""
    cond = F.col("date") >= F.col(lo) if lo else F.lit(True)
    cond = cond & ((F.col("date") <= F.col(hi)) if hi else (F.col("date") < F.col(ORIGIN)))
    return rows.join(F.broadcast(origins), cond, "inner")


def rolling_trailing_means(cells: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Trailing means per origin: ``cutoff, store_nbr, item_nbr, ma<h>...`` for every series with
    training rows; others forecast 0.  ``cells`` are origin-tagged winning cells."""
    anchors = cells.groupBy(ORIGIN).agg(F.max("date").alias("_anchor"))
    days = cells.select(ORIGIN, "date").distinct().join(F.broadcast(anchors), ORIGIN)
    divisors = days.groupBy(ORIGIN).agg(*[
        F.count(F.when(F.col("date") > F.date_sub("_anchor", h), 1)).alias(f"_n{h}") for h in horizons])
    with_anchor = cells.join(F.broadcast(anchors), ORIGIN)
    sums = with_anchor.groupBy(ORIGIN, *SERIES_KEY).agg(*[
        F.sum(F.when(F.col("date") > F.date_sub("_anchor", h), F.col("log_sales")).otherwise(F.lit(0.0)))
        .alias(f"_s{h}") for h in horizons])
    return (sums.join(F.broadcast(divisors), ORIGIN)
            .select(ORIGIN, *SERIES_KEY, *[
                (F.col(f"_s{h}") / F.col(f"_n{h}").cast("double")).alias(f"ma{h}")
                for h in horizons]))


def rolling_weights(traffic: DataFrame, origins: DataFrame) -> DataFrame:
    """Weekday weights per origin from the traffic dated before it."""
    tagged = _tag(traffic.select("date", "store_nbr", "transactions").distinct(), origins, None, None)
    totals = tagged.groupBy(ORIGIN, "store_nbr", weekday("date").alias("weekday")).agg(
        F.sum(F.coalesce(F.col("transactions"), F.lit(0))).cast("bigint").alias("_total"))
    mean = F.avg("_total").over(Window.partitionBy(ORIGIN, "store_nbr"))
    return totals.select(ORIGIN, "store_nbr", "weekday",
                         F.try_divide(F.col("_total").cast("double"), mean).alias("weight"))


def rolling_holdout_grid(cells: DataFrame, products: DataFrame, horizon_days: int) -> DataFrame:
    """Per origin, the dense grid of the horizon days x stores with sales then x catalog items,
    with ids (0 for empty cells), clipped actuals and perishable flags."""
    offset = F.datediff("date", ORIGIN)
    entry = F.struct(offset.alias("k"), F.struct("id", F.col("units").alias("u")).alias("v"))
    maps = (cells.groupBy(ORIGIN, *SERIES_KEY)
            .agg(F.map_from_entries(F.collect_list(entry)).alias("cells")))
    stores = broadcast_if_small(cells.select(ORIGIN, "store_nbr").distinct())
    grid = (products.select("item_nbr", "perishable").crossJoin(stores)
            .join(maps, [ORIGIN, *SERIES_KEY], "left"))
    day = F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1))).alias("_d")
    cell = F.try_element_at(F.col("cells"), F.col("_d"))
    return (grid.select(ORIGIN, *SERIES_KEY, "perishable", "cells", day)
            .select(ORIGIN, F.coalesce(cell.getField("id"), F.lit(0).cast("bigint")).alias("id"),
                    F.date_add(ORIGIN, F.col("_d")).alias("date"), *SERIES_KEY,
                    F.coalesce(cell.getField("u"), F.lit(0.0)).alias("actual_unit_sales"), "perishable"))


def rolling_backtest_scores(sales: DataFrame, products: DataFrame, traffic: DataFrame, origins,
                            train_days: int, horizon_days: int) -> DataFrame:
    """``cutoff, n_rows, n_invalid, score, score_valid`` of the moving-average backtest at each
    origin, from one scan of the sales covering all training and holdout windows."""
    spark = sales.sparkSession
    table = origins_frame(spark, origins, train_days, horizon_days)
    first = min(origins) - dt.timedelta(days=train_days)
    last = max(origins) + dt.timedelta(days=horizon_days - 1)
    span = sales.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
    winners = cell_winners(span)
    units = clean_units("unit_sales")
    cells = winners.select("date", *SERIES_KEY, "id", units.alias("units"), to_log_scale(units).alias("log_sales"))
    training = _tag(cells, table, "train_first", "train_last").drop("train_first", "train_last", "horizon_last")
    holdout = _tag(cells, table, ORIGIN, "horizon_last").drop("train_first", "train_last", "horizon_last")
    means = rolling_trailing_means(training)
    weights = rolling_weights(traffic, table.select(ORIGIN))
    grid = rolling_holdout_grid(holdout, products, horizon_days)
    columns = [f"ma{h}" for h in HORIZONS]
    forecast = (grid.join(means, [ORIGIN, *SERIES_KEY], "left")
                .withColumn("weekday", weekday("date"))
                .join(broadcast_if_small(weights), [ORIGIN, "store_nbr", "weekday"], "left")
                .withColumn("unit_sales", F.expm1(F.coalesce(middle_median(*columns), F.lit(0.0))) * F.col("weight")))
    scored = with_error_terms(forecast).groupBy(ORIGIN).agg(*score_aggregates())
    return table.select(ORIGIN).join(scored, ORIGIN, "left").select(
        ORIGIN, F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_invalid", F.lit(0)).alias("n_invalid"),
        "score", "score_valid")
