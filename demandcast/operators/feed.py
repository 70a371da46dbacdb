"""Upserting delivered sales lines into a sales table by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.operators.sales import distinct_sales
from demandcast.schemas import SALES_COLUMNS

_VALUES = [c for c in SALES_COLUMNS if c != "id"]


def merge_by_id(sales: DataFrame, delivered: DataFrame, parts: dict[str, Column] | None = None) -> DataFrame:
    """One row per id of either input.

    An id found in ``delivered`` (valid feed rows with ``file_name`` and ``line_no``) takes the
    values of its line with the greatest file name, then the greatest line number; NULLs in the
    winning line replace stored values.  Other ids keep their stored row (copies agree).  One
    aggregation on id maximises a struct led by the priority (source, file name, line number),
    so copies, restatements and delivery order resolve in a single shuffle.  (Measured against
    a de-duplicate + anti-join form and a ``max_by`` form over a numeric priority: both slower.)
    As few ids repeat, rows are only combined behind that shuffle; before it, they would spill.

    ``parts`` are columns computed from the id.  The result has them too, and comes divided by them,
    so that a table partitioned by them is written without another shuffle.
    """
    stored = sales.select(
        "id", F.lit(0).alias("_src"), F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"), *_VALUES)
    fresh = delivered.select("id", F.lit(1).alias("_src"), "file_name", "line_no", *_VALUES)
    best = F.max(F.struct("_src", "file_name", "line_no", *_VALUES)).alias("_w")
    parts = parts or {}
    return (stored.unionByName(fresh).withColumns(parts).repartition(*(parts or ["id"])).groupBy("id", *parts).agg(best)
            .select("id", *[F.col(f"_w.{c}").alias(c) for c in _VALUES], *parts))


def delivery_summary(feed: DataFrame, judged: DataFrame, sales: DataFrame) -> DataFrame:
    """Per delivery file: lines, deliveries, valid and invalid lines, carriage returns, and
    how the ids of its valid lines relate to the stored sales (new, replayed or restated).

    Valid lines are counted with their ids; the other judged lines are invalid, so that no further
    pass over the lines has to find out which ones are."""
    per_file = feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("line_no") == 1, 1)).alias("n_deliveries"),
        F.max(F.col("line").endswith("\r")).alias("has_cr"))
    counts = judged.groupBy("file_name").agg(F.count(F.lit(1)).alias("_judged"))
    valid = judged.where(F.col("reason").isNull()).select("file_name", *SALES_COLUMNS)
    stored = distinct_sales(sales.join(valid.select("id").distinct(), "id", "left_semi")) \
        .select("id", *[F.col(c).alias(f"_s_{c}") for c in _VALUES], F.lit(True).alias("_present"))
    same = F.lit(True)
    for c in _VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    per_id = (valid.join(stored, "id", "left")
              .groupBy("file_name", "id").agg(F.count(F.lit(1)).alias("_lines"),
                                              F.max("_present").alias("_present"),
                                              F.min(same).alias("_same")))
    relation = per_id.groupBy("file_name").agg(
        F.sum("_lines").alias("n_valid"),
        F.count(F.when(F.col("_present").isNull(), 1)).alias("n_new"),
        F.count(F.when(F.col("_present") & F.col("_same"), 1)).alias("n_replayed"),
        F.count(F.when(F.col("_present") & ~F.col("_same"), 1)).alias("n_restated"))
    out = per_file.join(counts, "file_name", "left").join(relation, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    n_valid = F.coalesce("n_valid", zero)
    return out.select(
        "file_name", "n_lines", "n_deliveries",
        n_valid.alias("n_valid"), (F.coalesce("_judged", zero) - n_valid).alias("n_invalid"),
        "has_cr", F.coalesce("n_new", zero).alias("n_new"),
        F.coalesce("n_replayed", zero).alias("n_replayed"), F.coalesce("n_restated", zero).alias("n_restated"))
