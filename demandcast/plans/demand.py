"""Jobs that carry the moving-average forecast further: totals, new items and promotions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.scaling import clean_units
from demandcast.functions.stats import middle_median
from demandcast.operators import moving_average as ma
from demandcast.operators.sales import between_days, cell_winners
from demandcast.operators.trailing import mean_columns, trailing_means
from demandcast.operators.weights import weekday_weights
from demandcast.plans.common import HISTORY_LAST, open_store, open_tables
from demandcast.plans.moving_average import forecast_each_request, history_means
from demandcast.schemas import CELL_KEY, SERIES_KEY
from demandcast.sources import TableStore

# Levels of the demand totals, each with the columns it groups by besides the date.
ROLLUP_LEVELS = {"chain": 0, "state": 1, "city": 2, "store": 3, "family": 4}
ROLLUP_COLUMNS = ["state", "city", "store_nbr", "family"]


def family_name(family: Column) -> Column:
    """A product family as it is compared: in upper case, without outer spaces."""
    return F.upper(F.trim(family))


def forecast_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily forecast totals for the chain, states, cities, stores and families within a store.

    All levels come from one aggregation over grouping sets.  Unknown states, cities and families
    form groups of their own, told from the totals by the level.
    """
    tables = open_tables(spark, data_dir)
    rows = (forecast_each_request(tables, tables.store_sales())
            .join(tables.stores().select("store_nbr", "state", "city"), "store_nbr", "left")
            .join(tables.products().select("item_nbr", family_name(F.col("family")).alias("family")), "item_nbr", "left"))
    keys = ["date", *ROLLUP_COLUMNS]
    totals = rows.groupingSets([keys[:n + 1] for n in ROLLUP_LEVELS.values()], *keys).agg(
        F.grouping_id().alias("left_out"), F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("unit_sales").isNull()).alias("n_missing"),
        F.coalesce(F.sum("unit_sales"), F.lit(0.0)).alias("units"))
    # The grouping id has a bit for each column that a row is a total over, the last column lowest.
    level = F.element_at(F.create_map(*[x for name, n in ROLLUP_LEVELS.items()
                                        for x in (F.lit((1 << (len(ROLLUP_COLUMNS) - n)) - 1), F.lit(name))]), F.col("left_out").cast("int"))
    return totals.select("date", level.alias("level"), *ROLLUP_COLUMNS, "n_requests", "n_missing", "units")


def forecast_requests_cold_start(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                                 results_table: str = "cold_start") -> DataFrame:
    """Forecast every request, giving items that never sold the mean level of their family.

    The level is that of the family in the request's store, else in the stores of its cluster, else 0;
    ``source`` says which.  Items with any sales keep their moving-average forecast.
    """
    tables = open_tables(spark, data_dir)
    store = open_store(spark, store)
    sales = between_days(tables.store_sales(), None, HISTORY_LAST)
    families = tables.products().select("item_nbr", family_name(F.col("family")).alias("family"))
    clusters = tables.stores().select("store_nbr", "cluster")
    means = history_means(sales, all_pairs=False)

    # Series that sold long ago have no recent rows and the level 0.
    series = sales.select(*SERIES_KEY).distinct()
    level = F.coalesce(middle_median(*mean_columns()), F.lit(0.0))
    levels = (series.join(means, SERIES_KEY, "left").select(*SERIES_KEY, level.alias("level"))
              .join(families, "item_nbr").join(clusters, "store_nbr", "left").where("family is not null")
              .groupBy("store_nbr", "cluster", "family").agg(F.sum("level").alias("total"), F.count(F.lit(1)).alias("n")))
    in_store = levels.select("store_nbr", "family", (F.col("total") / F.col("n")).alias("in_store"))
    in_cluster = levels.groupBy("cluster", "family").agg((F.sum("total") / F.sum("n")).alias("in_cluster"))

    requests = tables.forecast_requests().select("id", "date", *SERIES_KEY)
    terms = ma.moving_average_terms(requests, means, weekday_weights(tables.store_traffic()))
    sold = series.select("item_nbr").distinct().withColumn("sold", F.lit(True))
    rows = (terms.join(sold, "item_nbr", "left").join(families, "item_nbr", "left").join(clusters, "store_nbr", "left")
            .join(in_store, ["store_nbr", "family"], "left").join(in_cluster, ["cluster", "family"], "left"))
    source = (F.when(F.col("sold"), "history").when(F.col("in_store").isNotNull(), "store_family")
              .when(F.col("in_cluster").isNotNull(), "cluster_family").otherwise("none"))
    similar = F.expm1(F.coalesce("in_store", "in_cluster", F.lit(0.0))) * F.col("weight")
    store.replace(f"{results_table}_by_source", rows.select(
        "id", source.alias("source"), F.when(F.col("sold"), F.col("unit_sales")).otherwise(similar).alias("unit_sales")))
    stored = store.read(f"{results_table}_by_source")
    store.replace(results_table, stored.select("id", "unit_sales"))
    return stored


def uplift_of_items(sales: DataFrame) -> DataFrame:
    """``item_nbr, n_stores, uplift``: how many times as much of an item sells on promotion.

    Days are compared within a store before stores are averaged, so that a large store or one that
    promotes more often does not pass for an effect.
    """
    rows = cell_winners(sales, ("unit_sales", "onpromotion")).where(
        F.col("onpromotion").isNotNull() & F.col("unit_sales").isNotNull() & ~F.isnan("unit_sales"))
    x = F.log1p(F.greatest("unit_sales", F.lit(0.0)))
    per_store = rows.groupBy(*SERIES_KEY).agg((F.avg(F.when(F.col("onpromotion"), x)) - F.avg(F.when(~F.col("onpromotion"), x))).alias("d"))
    return per_store.where("d is not null").groupBy("item_nbr").agg(F.count(F.lit(1)).alias("n_stores"), F.exp(F.avg("d")).alias("uplift"))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more of each item sells on promotion than without, from days in the same stores."""
    return uplift_of_items(open_tables(spark, data_dir).store_sales())


def forecast_requests_promotions(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                                 results_table: str = "promotions") -> DataFrame:
    """Forecast every request with its planned promotion taken into account.

    Promoted sales enter the trailing means at their level without promotion, and the forecast of a
    promoted request is multiplied by the item's uplift.
    """
    tables = open_tables(spark, data_dir)
    store = open_store(spark, store)
    uplift = uplift_of_items(tables.store_sales()).select("item_nbr", "uplift")
    cells = cell_winners(between_days(tables.store_sales(), None, HISTORY_LAST), ("unit_sales", "onpromotion")).join(uplift, "item_nbr", "left")
    usual = F.when(F.col("onpromotion"), F.coalesce("uplift", F.lit(1.0))).otherwise(1.0)
    cells = cells.select(*CELL_KEY, F.log1p(clean_units("unit_sales") / usual).alias("log_sales"))
    requests = tables.forecast_requests().select("id", "date", *SERIES_KEY, "onpromotion")
    rows = ma.forecast(requests, trailing_means(cells, all_pairs=False), weekday_weights(tables.store_traffic()))
    rows = rows.join(uplift, "item_nbr", "left").withColumn("uplift", F.coalesce("uplift", F.lit(1.0)))
    planned = F.when(F.col("onpromotion"), F.col("uplift")).otherwise(1.0)
    store.replace(f"{results_table}_by_request", rows.select("id", "onpromotion", "uplift", (F.col("unit_sales") * planned).alias("unit_sales")))
    stored = store.read(f"{results_table}_by_request")
    store.replace(results_table, stored.select("id", "unit_sales"))
    return stored
