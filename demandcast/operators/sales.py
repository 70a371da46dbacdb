"""Cleaning and de-duplication of sales rows.

Two kinds of repeated rows occur in a sales history:

* copies: rows with the same ``id``, appended twice by a repeated load.  They are identical,
  so one row per id is kept.
* restatements: a later row with another id for the same (date, store, item) cell.  Where a
  model needs one value per cell, the row with the greatest id (the latest load) wins.

Copies are removed after one shuffle by id.  Restatements are resolved by a hash aggregation, which
Spark combines map-side before shuffling.  So a hot store or item never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.scaling import clip_negative, clean_units, to_log_scale
from demandcast.schemas import CELL_KEY, SALES_COLUMNS


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per sales id; copies of an id are identical, so any one of them is kept.

    Few ids repeat, so combining rows before the shuffle would only fill memory and spill to disk.
    The rows are brought together first and reduced where they arrive.  There they are sorted, which
    takes less memory than the two hash tables of all ids that ``dropDuplicates`` would fill.
    """
    copy = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return sales.repartition("id").withColumn("_copy", copy).where(F.col("_copy") == 1).drop("_copy")


def cell_winners(sales: DataFrame, value_columns: tuple[str, ...] = ("unit_sales",)) -> DataFrame:
    """One row per (date, store_nbr, item_nbr): the values of the greatest id of that cell.

    Equal ids are copies, so ``max_by(value, id)`` both removes copies and resolves
    restatements in one aggregation (a NULL value of the greatest id is kept).  Its buffers are
    fixed-width, so Spark plans a hash aggregation with map-side combining.
    """
    return sales.groupBy(*CELL_KEY).agg(
        F.max("id").alias("id"), *[F.max_by(c, "id").alias(c) for c in value_columns])


def clean_sales(sales: DataFrame) -> DataFrame:
    """Every stored row with negative units clipped to 0 and ``log_sales = ln(1 + units)``.

    NULL units stay NULL in both columns; repeated rows are kept.
    """
    clipped = clip_negative("unit_sales")
    return sales.select("id", "date", "store_nbr", "item_nbr",
                        clipped.alias("unit_sales"), to_log_scale(clipped).alias("log_sales"))


def log_cells(sales: DataFrame) -> DataFrame:
    """Winning cell values as model inputs: ``units`` clipped with NULL as 0 and ``log_sales``."""
    winners = cell_winners(sales)
    units = clean_units("unit_sales")
    return winners.select(*CELL_KEY, "id", units.alias("units"), to_log_scale(units).alias("log_sales"))


def between_days(sales: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Rows dated from ``first`` to ``last`` (either bound may be open); pushed to the scan."""
    if first is not None:
        sales = sales.where(F.col("date") >= F.lit(first))
    if last is not None:
        sales = sales.where(F.col("date") <= F.lit(last))
    return sales


def tail_from_id(sales: DataFrame, first_id: int) -> DataFrame:
    """Rows loaded from sequence number ``first_id`` on, as date, store, item and units."""
    return (sales.where(F.col("id") >= F.lit(first_id))
            .select("date", "store_nbr", "item_nbr", "unit_sales"))


def series_rows(sales: DataFrame, store_nbr: int, item_nbr: int) -> DataFrame:
    """The stored history of one store and item, rows kept as stored."""
    return (sales.where((F.col("store_nbr") == F.lit(store_nbr)) & (F.col("item_nbr") == F.lit(item_nbr)))
            .select("date", "store_nbr", "item_nbr", "unit_sales"))


def six_columns(df: DataFrame) -> DataFrame:
    return df.select(*SALES_COLUMNS)
