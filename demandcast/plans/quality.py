"""Data-quality jobs run before modelling or before exporting a submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.operators import quality
from demandcast.plans.common import open_tables


def sales_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-item-day keys carried by more than one sales id."""
    return quality.key_conflicts(open_tables(spark, data_dir).store_sales())


def orphan_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items with sales but no catalog entry, with their id, store and date spans."""
    tables = open_tables(spark, data_dir)
    orphans = tables.store_sales().join(tables.products().select("item_nbr"), "item_nbr", "left_anti")
    return orphans.groupBy("item_nbr").agg(
        F.countDistinct("id").alias("n_sales"),
        F.countDistinct("store_nbr").alias("n_stores"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def sales_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: repeats, restatements, returns, missing values, unlisted items and late arrivals."""
    tables = open_tables(spark, data_dir)
    return quality.sales_profile(tables.store_sales(), tables.products())


def traffic_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: repeated, missing and absent traffic days that would distort weekday weights."""
    tables = open_tables(spark, data_dir)
    return quality.traffic_profile(tables.store_traffic(), tables.store_sales())


def submission_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored run: coverage of the forecast requests and invalid predictions."""
    tables = open_tables(spark, data_dir)
    return quality.submission_coverage(tables.submitted_forecasts(), tables.forecast_requests())
