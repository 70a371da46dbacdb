"""Jobs that evaluate stored forecast runs: results view, scores, slices and exports."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.formatting import format_fixed
from demandcast.operators.scoring import (perishable_weight, results_rows, score_aggregates,
                                          squared_log_error, with_error_terms)
from demandcast.plans.common import open_store, open_tables
from demandcast.schemas import INPUT_SCHEMAS
from demandcast.sources import TableStore

DEFAULT_RUN = "backtest_pca_w42_k10"
SUBMISSION_RUN = "dow_weight_by_store"

# Selections of the results view that are scored unless the caller names others.
DEFAULT_SELECTIONS = {
    "day": "SELECT * FROM results_view WHERE date = '2017-08-13 00:00:00'",
    "family": "SELECT * FROM results_view WHERE item_nbr IN (SELECT item_nbr FROM products WHERE family = 'BEVERAGES')",
    "store_type": "SELECT * FROM results_view WHERE store_nbr IN (SELECT store_nbr FROM stores WHERE type = 'A')",
}
SCORED_COLUMNS = ("unit_sales", "actual_unit_sales", "perishable")


def run_results(spark: SparkSession, data_dir: str, run_name: str | None = DEFAULT_RUN) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return results_rows(tables.submitted_forecasts(), tables.store_sales(), tables.products(), run_name)


def publish_results_view(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                         run_name: str = DEFAULT_RUN, view: str = "results_view") -> DataFrame:
    """Publish ``results_view`` joining a run's forecasts to their sales rows and the catalog.

    The view is defined over the stored input tables, so it always reflects their current
    contents; it replaces an older view of the same name.
    """
    store = open_store(spark, store)
    tables = open_tables(spark, data_dir)
    f, s, p = (f"parquet.`{tables.path(n)}`" for n in ("submitted_forecasts", "store_sales", "products"))
    run = run_name.replace("'", "''")
    store.publish_view(view, f"""
        WITH f AS (SELECT id, unit_sales FROM {f} WHERE run_name = '{run}' AND id <> 0),
             s AS (SELECT id, first(date) AS date, first(store_nbr) AS store_nbr,
                          first(item_nbr) AS item_nbr, first(unit_sales) AS actual_unit_sales,
                          first(onpromotion) AS onpromotion
                   FROM {s} LEFT SEMI JOIN (SELECT DISTINCT id FROM f) w USING (id) GROUP BY id)
        SELECT s.date, s.store_nbr, s.item_nbr, s.onpromotion, f.id, p.perishable,
               s.actual_unit_sales, f.unit_sales, p.class, p.family
        FROM f JOIN s ON s.id = f.id JOIN {p} p ON p.item_nbr = s.item_nbr""")
    return store.read(view)


def score_slices(rows: DataFrame, slices: dict[str, Column]) -> DataFrame:
    """Score named, possibly overlapping, slices of results rows in one aggregation.

    Each row is tagged with the names of the slices it belongs to and exploded; every slice
    gets an output row, empty slices included.
    """
    spark = rows.sparkSession
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in slices.items()]))
    tagged = with_error_terms(rows).withColumn("slice", F.explode(tags))
    scored = tagged.groupBy("slice").agg(*score_aggregates())
    names = spark.createDataFrame([(n,) for n in slices], "slice string")
    return names.join(scored, "slice", "left").select(
        "slice", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_invalid", F.lit(0)).alias("n_invalid"), "score", "score_valid")


def score_results_slice(spark: SparkSession, data_dir: str, run_name: str = DEFAULT_RUN,
                        slices: dict[str, Column] | None = None) -> DataFrame:
    """Weighted RMSLE and row count of chosen slices of a run's results rows.

    The default slices are the day 2017-08-13 and the family BEVERAGES (exact text).
    """
    if slices is None:
        slices = {"date=2017-08-13": F.col("date") == F.lit("2017-08-13").cast("date"),
                  "family=BEVERAGES": F.col("family") == F.lit("BEVERAGES")}
    return score_slices(run_results(spark, data_dir, run_name), slices)


def score_by(spark: SparkSession, data_dir: str, column: str, run_name: str = DEFAULT_RUN) -> DataFrame:
    rows = with_error_terms(run_results(spark, data_dir, run_name))
    return rows.groupBy(column).agg(*score_aggregates())


def score_by_date(spark: SparkSession, data_dir: str, run_name: str = DEFAULT_RUN) -> DataFrame:
    """A run's weighted RMSLE for every sales date, in one pass."""
    return score_by(spark, data_dir, "date", run_name)


def score_by_family(spark: SparkSession, data_dir: str, run_name: str = DEFAULT_RUN) -> DataFrame:
    """A run's weighted RMSLE for every product family as stored, in one pass."""
    return score_by(spark, data_dir, "family", run_name)


def score_by_store(spark: SparkSession, data_dir: str, run_name: str = DEFAULT_RUN) -> DataFrame:
    """A run's weighted RMSLE for every store, in one pass."""
    return score_by(spark, data_dir, "store_nbr", run_name)


def score_by_promotion(spark: SparkSession, data_dir: str, run_name: str = DEFAULT_RUN) -> DataFrame:
    """A run's weighted RMSLE for every promotion flag value (NULL a group of its own)."""
    return score_by(spark, data_dir, "onpromotion", run_name)


def score_runs(spark: SparkSession, data_dir: str, log_actuals: bool = False) -> DataFrame:
    """Every stored run scored side by side; runs without results rows get ``n_rows`` 0."""
    tables = open_tables(spark, data_dir)
    forecasts = tables.submitted_forecasts()
    rows = with_error_terms(results_rows(forecasts, tables.store_sales(), tables.products()),
                            log_actuals=log_actuals)
    scored = rows.groupBy("run_name").agg(*score_aggregates())
    runs = forecasts.select("run_name").distinct()
    return runs.join(scored, "run_name", "left").select(
        "run_name", F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_invalid", F.lit(0)).alias("n_invalid"), "score", "score_valid")


def compare_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted RMSLE of every stored run against actual sales, to pick the better model."""
    return score_runs(spark, data_dir)


def score_log_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with actuals log-scaled before the score logs them again: the double-log form
    of the backtest score, kept so that numbers printed by earlier backtests can be reproduced."""
    return score_runs(spark, data_dir, log_actuals=True)


def forecast_error_terms(spark: SparkSession, data_dir: str, run_name: str = DEFAULT_RUN) -> DataFrame:
    """Each results row of a run with its squared log error and perishable weight."""
    rows = run_results(spark, data_dir, run_name)
    return rows.select(
        "id", "date", "store_nbr", "item_nbr", "unit_sales", "actual_unit_sales",
        squared_log_error(F.col("unit_sales"), F.col("actual_unit_sales")).alias("error"),
        perishable_weight(F.col("perishable")).alias("weight"))


def score_sql_selections(spark: SparkSession, data_dir: str, selections: dict[str, str] | None = None,
                         store: TableStore | None = None) -> DataFrame:
    """Weighted RMSLE and row count of whatever forecasts the caller's SQL queries select.

    The queries may read ``results_view`` and all input tables by name, and must return the columns
    unit_sales, actual_unit_sales and perishable.  The rows of the view are joined and
    stored once, and all queries read them there.
    """
    store = open_store(spark, store)
    tables = open_tables(spark, data_dir)
    store.replace("results_rows", publish_results_view(spark, data_dir, store))
    for name in INPUT_SCHEMAS:
        if tables.exists(name):
            store.publish_view(name, f"SELECT * FROM parquet.`{tables.path(name)}`")
    selections = DEFAULT_SELECTIONS if selections is None else selections
    store.publish_view("results_view", f"SELECT * FROM {store.qualified('results_rows')}")
    try:
        selected = {name: store.sql(query) for name, query in selections.items()}
    finally:  # the view follows the input tables again
        publish_results_view(spark, data_dir, store)
    scores = []
    for name, rows in selected.items():
        missing = [c for c in SCORED_COLUMNS if c not in rows.columns]
        if missing:
            raise ValueError(f"selection {name!r} lacks the columns {missing}")
        scores.append(with_error_terms(rows.select(*SCORED_COLUMNS)).agg(*score_aggregates())
                      .select(F.lit(name).alias("name"), "n_rows", "n_invalid", "score", "score_valid"))
    none = spark.createDataFrame([], "name string, n_rows bigint, n_invalid bigint, score double, score_valid double")
    return reduce(DataFrame.unionByName, scores, none)


def as_submission(forecasts: DataFrame) -> DataFrame:
    """``id, unit_sales`` with the forecast as fixed three-decimal text."""
    return forecasts.select("id", format_fixed("unit_sales", 3).alias("unit_sales"))


def submission_lines(forecasts: DataFrame, run_name: str) -> DataFrame:
    """``id, unit_sales`` of a run with the forecast as fixed three-decimal text."""
    return as_submission(forecasts.where(F.col("run_name") == F.lit(run_name)))


def write_submission(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write gzip CSV with the header ``id,unit_sales``; part files unless one file is asked for."""
    if single_file:
        lines = lines.coalesce(1)
    (lines.write.mode("errorifexists").option("header", True).option("compression", "gzip")
     .option("emptyValue", "").option("quoteAll", False).csv(path))


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported submission back exactly as written: every line after the header."""
    text = spark.read.text(path)
    body = text.where(F.col("value") != F.lit("id,unit_sales"))
    parts = F.split(F.col("value"), ",", 2)
    return body.select(F.get(parts, 0).cast("bigint").alias("id"), F.get(parts, 1).alias("unit_sales"))


def export_submission(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                      run_name: str = SUBMISSION_RUN, single_file: bool = False,
                      path: str | None = None) -> DataFrame:
    """Export a stored run as a gzip CSV submission and return the lines written."""
    store = open_store(spark, store)
    target = path or f"{store.root}/exports/{run_name}-{uuid.uuid4().hex[:12]}"
    write_submission(submission_lines(open_tables(spark, data_dir).submitted_forecasts(), run_name),
                     target, single_file)
    return read_submission(spark, target)
