"""Declared schemas of the input and stored tables.

Every reader binds one of these, so a file with a wrong type fails instead of being inferred.
Keys are 64-bit integers throughout; dates are day-grain ``DATE`` values.
"""

from pyspark.sql import types as T

SALES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("item_nbr", T.LongType()),
    T.StructField("unit_sales", T.DoubleType()),
    T.StructField("onpromotion", T.BooleanType()),
])

PRODUCTS = T.StructType([
    T.StructField("item_nbr", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("class", T.IntegerType()),
    T.StructField("perishable", T.IntegerType()),
])

STORES = T.StructType([
    T.StructField("store_nbr", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
])

TRAFFIC = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("transactions", T.IntegerType()),
])

REQUESTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_nbr", T.LongType()),
    T.StructField("item_nbr", T.LongType()),
    T.StructField("onpromotion", T.BooleanType()),
])

FORECASTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("unit_sales", T.DoubleType()),
])

FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RESULTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("unit_sales", T.DoubleType()),
    T.StructField("actual_unit_sales", T.DoubleType()),
    T.StructField("perishable", T.IntegerType()),
])

# Input table name -> declared schema.
INPUT_SCHEMAS = {
    "store_sales": SALES,
    "products": PRODUCTS,
    "stores": STORES,
    "store_traffic": TRAFFIC,
    "forecast_requests": REQUESTS,
    "submitted_forecasts": FORECASTS,
    "sales_feed": FEED,
}

SALES_COLUMNS = [f.name for f in SALES.fields]
SERIES_KEY = ["store_nbr", "item_nbr"]
CELL_KEY = ["date", "store_nbr", "item_nbr"]
