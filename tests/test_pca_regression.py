import datetime as dt

import numpy as np
import pytest
from demandcast.operators.autocorrelation import autocorrelations, daily_values
from demandcast.plans import  pca_regression_sql
from tests.compare import duckdb_rows


def _numpy_fit(data_dir, k=10):
    _, rows = duckdb_rows(data_dir, pca_regression_sql.SLIDING_WINDOWS_SQL + " ")
    windows = np.array([r[5] for r in rows if r[4]], dtype=float)
    mean = windows.mean(axis=0)
    cov = np.cov(windows, rowvar=False, ddof=1)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    return windows, mean, values[order], vectors[:, order].T, float(np.trace(cov))


def panel_sql_text():
    from demandcast.plans.panel_sql import BUILD_PANEL_SQL
    return BUILD_PANEL_SQL


def _cells(spark, rows):
    return spark.createDataFrame(rows, "date date, store_nbr bigint, item_nbr bigint, id bigint, units double, log_sales double")


def test_autocorrelation_example(spark):
    cells = spark.createDataFrame(
        [(dt.date(2017, 5, 1 + i), 1, 10, float(v)) for i, v in enumerate([1, 2, 3, 4])]
        + [(dt.date(2017, 5, 1 + i), 1, 11, 5.0) for i in range(4)],
        "date date, store_nbr bigint, item_nbr bigint, unit_sales double")
    got = {(r["item_nbr"], r["lag"]): r["autocorrelation"]
           for r in autocorrelations(daily_values(cells, dt.date(2017, 5, 1), 4), 4).collect()}
    assert got[(10, 1)] == pytest.approx(0.25)
    assert got[(10, 2)] == pytest.approx(-0.3)
    assert got[(10, 3)] == pytest.approx(-0.45)
    assert got[(11, 1)] is None
