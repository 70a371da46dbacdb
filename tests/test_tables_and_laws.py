import datetime as dt
import math

import pytest

from demandcast.operators.grid import dense_panel, holdout_grid
from demandcast.operators.sales import clean_sales, log_cells
from demandcast.operators.weights import weekday_weights
from demandcast.operators.scoring import score_rows
from demandcast.sources import TableStore

SALES_SCHEMA = "id bigint, date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion boolean"


def _x2(spark):
    return spark.createDataFrame(
        [(11, dt.date(2017, 7, 1), 1, 10, 3.0, None), (12, dt.date(2017, 7, 3), 2, 20, 1.0, None),
         (13, dt.date(2017, 7, 3), 1, 99, 7.0, None)], SALES_SCHEMA)


def test_cleaning_example(spark):
    sales = spark.createDataFrame([(i, dt.date(2017, 7, 1), 1, 1, v, None) for i, v in
                                   enumerate([-3.0, 0.0, 1.0, 7.0, None])], SALES_SCHEMA)
    got = {r["id"]: (r["unit_sales"], r["log_sales"]) for r in clean_sales(sales).collect()}
    assert got[0] == (0.0, 0.0) and got[1] == (0.0, 0.0)
    assert got[2][1] == pytest.approx(0.693147, abs=1e-6)
    assert got[3][1] == pytest.approx(2.079442, abs=1e-6)
    assert got[4] == (None, None)


def test_dense_panel_example(spark):
    products = spark.createDataFrame([(10, 0), (20, 0), (30, 1)], "item_nbr bigint, perishable int")
    rows = dense_panel(log_cells(_x2(spark)), products, "2017-07-01", "2017-07-03").collect()
    assert len(rows) == 3 * 2 * 3
    assert sum(r["unit_sales"] for r in rows) == pytest.approx(4.0)
    grid = holdout_grid(log_cells(_x2(spark)), products, "2017-07-01", "2017-07-03").collect()
    assert sum(1 for r in grid if r["id"] == 0) == 16


def test_weekday_weight_example(spark):
    traffic = spark.createDataFrame(
        [(dt.date(2017, 7, 17), 1, 100), (dt.date(2017, 7, 24), 1, 200), (dt.date(2017, 7, 18), 1, 100),
         (dt.date(2017, 7, 18), 1, 100)], "date date, store_nbr bigint, transactions int")
    got = {r["weekday"]: r["weight"] for r in weekday_weights(traffic).collect()}
    assert got == {0: pytest.approx(1.5), 1: pytest.approx(0.5)}


def test_score_example(spark):
    rows = spark.createDataFrame([(1.0, 3.0, 1), (0.0, -2.0, 0), (3.0, 1.0, 0)],
                                 "unit_sales double, actual_unit_sales double, perishable int")
    assert score_rows(rows).first()["score"] == pytest.approx(0.576733, abs=1e-6)
    bad = rows.union(spark.createDataFrame([(-1.0, 1.0, 0)], rows.schema))
    result = score_rows(bad).first()
    assert result["score"] is None and result["score_valid"] == pytest.approx(0.576733, abs=1e-6)
    perfect = spark.createDataFrame([(3.0, 3.0, 0)], rows.schema)
    assert score_rows(perfect).first()["score"] == pytest.approx(0.0)
    assert score_rows(perfect, log_actuals=True).first()["score"] == pytest.approx(0.516553, abs=1e-6)


def test_appends_with_one_load_id_apply_once(spark):
    store = TableStore.fresh(spark, "appendtest")
    df = spark.range(5).withColumnRenamed("id", "x")
    store.append("t", df, load_id="batch-1")
    store.append("t", df, load_id="batch-1")
    store.append("t", df, load_id="batch-2")
    assert store.read("t").count() == 10


def test_late_arrivals_with_id_gaps_and_small_buckets(spark):
    from demandcast.operators.quality import late_arrivals
    # Made-up load order with a large gap in the id space and late rows on both sides of it.
    rows = [(1, dt.date(2017, 1, 5)), (2, dt.date(2017, 1, 3)), (3, dt.date(2017, 1, 6)),
            (4, dt.date(2017, 1, 6)), (10_000_000_000, dt.date(2017, 1, 2)),
            (10_000_000_001, dt.date(2017, 1, 9)), (10_000_000_002, dt.date(2017, 1, 7))]
    ids = spark.createDataFrame(rows, "id bigint, date date")
    expected = {1: False, 2: True, 3: False, 4: False, 10_000_000_000: True,
                10_000_000_001: False, 10_000_000_002: True}
    for per_bucket in (1, 2, 3, 100):
        got = {r["id"]: r["late"] for r in late_arrivals(ids, per_bucket).select("id", "late").collect()}
        assert got == expected
