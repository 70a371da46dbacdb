import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.operators.grid import dense_panel
from demandcast.operators.sales import between_days, log_cells
from demandcast.operators.trailing import trailing_means
from demandcast.operators.weights import weekday_weights
from demandcast.sources import RetailTables


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(r[i] for i in key))


def test_partitioning_and_row_order_change_nothing(spark, odd):
    sales = RetailTables(spark, odd).store_sales()
    shuffled = sales.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    a = _rows(trailing_means(log_cells(sales)), (0, 1))
    b = _rows(trailing_means(log_cells(shuffled)), (0, 1))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:2] == y[:2]
        assert x[2:] == pytest.approx(y[2:], rel=1e-12, abs=1e-12)


def test_store_weights_average_one(spark, odd):
    weights = weekday_weights(RetailTables(spark, odd).store_traffic())
    means = weights.where(F.col("weight").isNotNull()).groupBy("store_nbr").agg(F.avg("weight").alias("m"))
    for r in means.collect():
        assert r["m"] == pytest.approx(1.0, rel=1e-12)


def test_filling_preserves_the_sum(spark, odd):
    tables = RetailTables(spark, odd)
    first, last = dt.date(2017, 5, 1), dt.date(2017, 7, 31)
    cells = log_cells(between_days(tables.store_sales(), first, last))
    listed = cells.join(tables.products().select("item_nbr"), "item_nbr", "left_semi")
    panel = dense_panel(cells, tables.products(), first, last)
    assert panel.agg(F.sum("unit_sales")).first()[0] == pytest.approx(
        listed.agg(F.sum("units")).first()[0], rel=1e-12)


def _with_changed_holdout(spark, sales):
    # Made-up change: every holdout sale is multiplied, which must not move any forecast.
    holdout = (F.col("date") >= F.lit(dt.date(2017, 8, 1)))
    return sales.withColumn("unit_sales", F.when(holdout, F.col("unit_sales") * 5 + 1).otherwise(F.col("unit_sales")))
