"""Jobs that tune the forecasting models and choose between them by backtest."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.calendar import weekday
from demandcast.functions.stats import middle_median
from demandcast.operators.grid import holdout_grid
from demandcast.operators.sales import between_days, log_cells
from demandcast.operators.scoring import score_aggregates, with_error_terms
from demandcast.operators.trailing import HORIZONS
from demandcast.operators.weights import weekday_weights
from demandcast.plans.common import (HOLDOUT_FIRST, HOLDOUT_LAST, TRAIN_FIRST, TRAIN_LAST, open_store, open_tables, report)
from demandcast.plans.moving_average import backtest_forecasts, forecast_each_request, history_means
from demandcast.plans.pca_regression import fit_model, panel_windows
from demandcast.schemas import SERIES_KEY
from demandcast.sources import TableStore

# The regression replaces the moving average for an item only if its error is below this share.
CLEARLY_BETTER = 0.999999


def tune_trailing_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving-average model with every combination of its trailing horizons.

    All combinations share one training pass and one grid: each series gets the median of every
    combination of its six means, and each grid row is scored once for each of them.
    """
    tables = open_tables(spark, data_dir)
    sales = tables.store_sales()
    chosen = [c for size in range(1, len(HORIZONS) + 1) for c in combinations(HORIZONS, size)]
    names = [",".join(map(str, c)) for c in chosen]
    medians = F.array(*[middle_median(*[f"ma{h}" for h in c]) for c in chosen])
    levels = history_means(sales, TRAIN_LAST, TRAIN_FIRST, all_pairs=False).select(*SERIES_KEY, medians.alias("levels"))
    weights = weekday_weights(tables.store_traffic(), HOLDOUT_FIRST).select("store_nbr", "weekday", "weight")
    grid = holdout_grid(log_cells(between_days(sales, HOLDOUT_FIRST, HOLDOUT_LAST)), tables.products(), HOLDOUT_FIRST, HOLDOUT_LAST)
    rows = (grid.join(levels, SERIES_KEY, "left").withColumn("weekday", weekday("date"))
            .join(weights, ["store_nbr", "weekday"], "left")
            .select("actual_unit_sales", "perishable", "weight",
                    F.posexplode(F.coalesce("levels", F.array_repeat(F.lit(0.0), len(chosen)))).alias("combination", "level")))
    rows = rows.select("combination", "actual_unit_sales", "perishable", (F.expm1("level") * F.col("weight")).alias("unit_sales"))
    scored = with_error_terms(rows).groupBy("combination").agg(*score_aggregates())
    listed = spark.createDataFrame(list(enumerate(names)), "combination int, horizons string")
    zero = F.lit(0).cast("bigint")
    found = listed.join(scored, "combination", "left").select(
        "horizons", F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_invalid", zero).alias("n_invalid"), "score_valid").collect()
    best = min((r for r in found if r.score_valid is not None), key=lambda r: r.score_valid, default=None)
    if best:
        report(f"Least error: {best.score_valid} with the trailing horizons {best.horizons}")
    return spark.createDataFrame(found, "horizons string, n_rows bigint, n_invalid bigint, score_valid double")


def forecast_requests_best_model(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                                 results_table: str = "best_model", choices_table: str = "model_choices") -> DataFrame:
    """Forecast every request with the model that predicted its item better in the backtest.

    Both models forecast the same grid rows, so their errors are paired.  Each item's choice is
    stored with both scores in ``choices_table``.
    """
    tables = open_tables(spark, data_dir)
    store = open_store(spark, store)
    sales, products = tables.store_sales(), tables.products()

    grid = backtest_forecasts(sales, products, tables.store_traffic()).withColumnRenamed("unit_sales", "moving_average")
    both = fit_model(panel_windows(sales, products)).forecast(grid).withColumnRenamed("unit_sales", "pca_regression")
    both = both.where("moving_average is not null and pca_regression is not null")
    models = ("moving_average", "pca_regression")
    scored = both.select("item_nbr", "actual_unit_sales", "perishable", F.explode(F.create_map(
        *[x for m in models for x in (F.lit(m), F.col(m))])).alias("model", "unit_sales"))
    scores = with_error_terms(scored).groupBy("item_nbr", "model").agg(*score_aggregates())
    wide = scores.groupBy("item_nbr").agg(*[F.max(F.when(F.col("model") == m, F.col("score"))).alias(m) for m in models])
    better = F.coalesce(F.col("pca_regression") < CLEARLY_BETTER * F.col("moving_average"), F.lit(False))
    store.replace(choices_table, products.select("item_nbr").join(wide, "item_nbr", "left").select(
        "item_nbr", F.when(better, models[1]).otherwise(models[0]).alias("model"), *models))

    requests = forecast_each_request(tables, sales).withColumnRenamed("unit_sales", "moving_average")
    forecasts = fit_model(panel_windows(sales, products, dt.date(2017, 8, 16))).forecast(requests)
    out = forecasts.join(store.read(choices_table).select("item_nbr", "model"), "item_nbr", "left").select(
        "id", F.coalesce("model", F.lit(models[0])).alias("model"), "moving_average", "unit_sales")
    out = out.select("id", "model", F.when(F.col("model") == models[1], F.col("unit_sales")).otherwise(F.col("moving_average")).alias("unit_sales"))
    store.replace(f"{results_table}_by_model", out)
    stored = store.read(f"{results_table}_by_model")
    store.replace(results_table, stored.select("id", "unit_sales"))
    return stored
