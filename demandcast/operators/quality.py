"""Data-quality profiles of sales, traffic and stored forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.operators.sales import distinct_sales
from demandcast.operators.sizing import broadcast_if_small
from demandcast.schemas import CELL_KEY

# The id that a row without one is taken to have: it was loaded before all others.
FIRST_ID = -2**63


def values_differ(c: Column) -> Column:
    """Aggregate: true when the group's values are not all equal, NULL counted as a value.

    Built from min, max and counts so it combines map-side; NaN equals NaN.
    """
    has_null = F.count(F.lit(1)) > F.count(c)
    has_value = F.count(c) > 0
    return (F.min(c) != F.max(c)) | (has_null & has_value)


def key_conflicts(sales: DataFrame) -> DataFrame:
    """Cells held by two or more distinct ids, with id range, row count and whether units differ."""
    per_id = sales.groupBy(*CELL_KEY, "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("unit_sales").alias("_u_min"), F.max("unit_sales").alias("_u_max"),
        F.count("unit_sales").alias("_u_n"))
    # Copies of an id are identical, so one (min, max, has-null) triple per id describes its rows.
    per_cell = per_id.groupBy(*CELL_KEY).agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.min("id").alias("min_id"), F.max("id").alias("max_id"),
        F.min("_u_min").alias("_lo"), F.max("_u_max").alias("_hi"),
        F.sum(F.when(F.col("_u_n") < F.col("_rows"), 1).otherwise(0)).alias("_null_ids"),
        F.sum(F.when(F.col("_u_n") > 0, 1).otherwise(0)).alias("_value_ids"))
    differ = (F.col("_lo") != F.col("_hi")) | ((F.col("_null_ids") > 0) & (F.col("_value_ids") > 0))
    return (per_cell.where(F.col("n_ids") >= 2)
            .select(*CELL_KEY, "n_ids", "n_rows", "min_id", "max_id",
                    F.coalesce(differ, F.lit(False)).alias("units_differ")))


def late_arrivals(ids: DataFrame, rows_per_bucket: int | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Flags ids that arrived late: some row with a smaller id has a later date.

    ``ids`` holds one row per id with its date.  An id is late if it is greater than the first id
    of all later days.  That id is found for each day from the smallest ids of the days, a table
    that grows with the calendar and not with the sales, so the rows are neither sorted nor moved.
    Returns the input columns plus ``late``.

    ``stored`` holds the same ids and dates, maybe several times.  The days are taken from it, so
    that ``ids`` is computed once if it is costly.  ``rows_per_bucket`` has no effect; it is still
    accepted, as earlier versions cut the ids into ranges.
    """
    stored = ids if stored is None else stored
    days = stored.groupBy("date").agg(F.min(F.coalesce("id", F.lit(FIRST_ID))).alias("_first"))
    later_days = Window.orderBy(F.desc_nulls_last("date")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("date", F.min("_first").over(later_days).alias("_first_later"))
    late = F.coalesce(F.col("id") > F.col("_first_later"), F.lit(False))
    return ids.join(F.broadcast(days), "date", "left").select(*ids.columns, late.alias("late"))


def sales_profile(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per store: rows, ids, restated, negative, zero, NULL units, NULL promotion, unlisted
    and late-arriving ids.

    The distinct ids are flagged in place, without joining flags back: restatements with a
    count over the cell, unlisted items with a broadcast semi-flag of the catalog, late
    arrivals through the days of :func:`late_arrivals`; one aggregation per store follows.
    """
    rows = sales.groupBy("store_nbr").agg(F.count(F.lit(1)).alias("n_rows"))
    listed = broadcast_if_small(products.select("item_nbr").distinct().withColumn("_listed", F.lit(True)))
    ids = (distinct_sales(sales)
           .withColumn("_restated", F.count(F.lit(1)).over(Window.partitionBy(*CELL_KEY)) > 1)
           .join(listed, "item_nbr", "left"))
    flagged = late_arrivals(ids, stored=sales)
    per_store = flagged.groupBy("store_nbr").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.when(F.col("_restated"), 1)).alias("n_restated"),
        F.count(F.when(F.col("unit_sales") < 0, 1)).alias("n_negative"),
        F.count(F.when(F.col("unit_sales") == 0, 1)).alias("n_zero"),
        F.count(F.when(F.col("unit_sales").isNull(), 1)).alias("n_null_units"),
        F.count(F.when(F.col("onpromotion").isNull(), 1)).alias("n_null_promo"),
        F.count(F.when(F.col("_listed").isNull(), 1)).alias("n_unlisted"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"))
    return rows.join(per_store, "store_nbr", "left").select(
        "store_nbr", "n_rows", "n_ids", "n_restated", "n_negative", "n_zero", "n_null_units",
        "n_null_promo", "n_unlisted", "n_late")


def traffic_profile(traffic: DataFrame, sales: DataFrame) -> DataFrame:
    """Per store of the traffic table: rows, days, repeats, NULL days, date range, gap days and
    days with sales but no traffic row."""
    days = traffic.groupBy("store_nbr", "date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("transactions").isNull().cast("int")).alias("_null"))
    per_store = days.groupBy("store_nbr").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_days"),
        F.sum("_null").cast("bigint").alias("n_null"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    sales_days = sales.select("store_nbr", "date").distinct()
    uncovered = (sales_days.join(days.select("store_nbr", "date"), ["store_nbr", "date"], "left_anti")
                 .groupBy("store_nbr").agg(F.count(F.lit(1)).alias("n_sales_without_traffic")))
    span = F.datediff("last_date", "first_date") + 1
    return per_store.join(uncovered, "store_nbr", "left").select(
        "store_nbr", "n_rows", "n_days", (F.col("n_rows") - F.col("n_days")).alias("n_repeated"),
        "n_null", "first_date", "last_date", (span - F.col("n_days")).cast("bigint").alias("n_gap_days"),
        F.coalesce("n_sales_without_traffic", F.lit(0)).cast("bigint").alias("n_sales_without_traffic"))


def submission_coverage(forecasts: DataFrame, requests: DataFrame) -> DataFrame:
    """Per stored run: rows, missing request ids, repeated, conflicting, unknown and invalid
    predictions, and whether the run is ready to export.

    Per-(run, id) facts are reduced with map-side combinable aggregates first, so an id that
    repeats very often (id 0 of backtest runs) never forms one large group.
    """
    per_id = forecasts.groupBy("run_name", "id").agg(
        F.count(F.lit(1)).alias("_rows"),
        values_differ(F.col("unit_sales")).alias("_conflict"),
        F.count(F.when(F.col("unit_sales").isNull() | F.isnan("unit_sales") | (F.col("unit_sales") < 0), 1))
        .alias("_invalid"))
    known = requests.select("id").distinct().withColumn("_known", F.lit(True))
    per_id = per_id.join(known, "id", "left")
    per_run = per_id.groupBy("run_name").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("_known"), 1)).alias("_covered"),
        F.count(F.when(F.col("_rows") >= 2, 1)).alias("n_repeated"),
        F.count(F.when(F.coalesce(F.col("_conflict"), F.lit(False)), 1)).alias("n_conflicting"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("n_unknown"),
        F.sum("_invalid").cast("bigint").alias("n_invalid"))
    n_requests = known.agg(F.count(F.lit(1)).alias("_n_requests"))
    out = per_run.crossJoin(n_requests).withColumn("n_missing", F.col("_n_requests") - F.col("_covered"))
    ready = (F.col("n_missing") == 0) & (F.col("n_repeated") == 0) & (F.col("n_unknown") == 0) & (F.col("n_invalid") == 0)
    return out.select("run_name", "n_rows", "n_missing", "n_repeated", "n_conflicting", "n_unknown",
                      "n_invalid", ready.alias("ready"))
