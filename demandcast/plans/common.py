"""Shared plumbing of the jobs: the model calendar and store handling."""

from __future__ import annotations

import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from demandcast.sources import RetailTables, TableStore

log = logging.getLogger("demandcast")

# Model calendar: training May to July 2017, holdout 1-15 August 2017, requests from 16 August.
TRAIN_FIRST = dt.date(2017, 5, 1)
TRAIN_LAST = dt.date(2017, 7, 31)
HOLDOUT_FIRST = dt.date(2017, 8, 1)
HOLDOUT_LAST = dt.date(2017, 8, 15)
HISTORY_LAST = dt.date(2017, 8, 15)
RECENT_FIRST = dt.date(2016, 1, 1)
# Forecast origins of the rolling backtests.
ROLLING_ORIGINS = (dt.date(2017, 6, 1), dt.date(2017, 6, 16), dt.date(2017, 7, 1),
                   dt.date(2017, 7, 16), dt.date(2017, 8, 1))
TRAIN_DAYS = 92
HOLDOUT_DAYS = 15


def report(text: str) -> None:
    """Show a result that a job must report; standard output stays free for data."""
    print(text, file=sys.stderr)


def open_tables(spark: SparkSession, data_dir: str) -> RetailTables:
    return RetailTables(spark, data_dir)


def open_store(spark: SparkSession, store: TableStore | None) -> TableStore:
    """The given store, or a fresh one for this run."""
    return store if store is not None else TableStore.fresh(spark)


def require_inputs(tables: RetailTables, *names: str) -> None:
    missing = [n for n in names if not tables.exists(n)]
    if missing:
        raise FileNotFoundError(f"missing input tables under {tables.data_dir}: {', '.join(missing)}")
