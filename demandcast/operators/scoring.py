"""Perishable-weighted RMSLE and the results rows it is computed over.

Per row, ``e = (ln(1 + p) - ln(1 + max(a, 0)))^2`` and ``w = 1 + perishable / 4`` for the
forecast p and the actual a.  A row is invalid when p is NULL, NaN or at most -1, or when a or
perishable is NULL.  ``score = sqrt(sum(w e) / sum(w))`` is NULL when any row is invalid or
no row exists; ``score_valid`` is the same over the valid rows only.  Every piece is a sum or a
count, so scores of many slices come out of one partial/final aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.operators.sales import distinct_sales


def invalid_row(p: Column, a: Column, perishable: Column) -> Column:
    return p.isNull() | F.isnan(p) | (p <= -1) | a.isNull() | perishable.isNull()


def squared_log_error(p: Column, a: Column, log_actuals: bool = False) -> Column:
    """``(ln(1+p) - ln(1+a'))^2`` with ``a' = max(a, 0)``, or ``ln(1 + max(a, 0))`` when
    ``log_actuals`` gives the double-log form of the score.  NULL for an invalid p."""
    actual = F.when(a < 0, F.lit(0.0)).otherwise(a)
    if log_actuals:
        actual = F.log1p(actual)
    ok = p.isNotNull() & ~F.isnan(p) & (p > -1) & a.isNotNull()
    return F.when(ok, F.pow(F.log1p(p) - F.log1p(actual), 2))


def perishable_weight(perishable: Column) -> Column:
    return 1.0 + perishable / 4.0


def with_error_terms(rows: DataFrame, p: str = "unit_sales", a: str = "actual_unit_sales",
                     perishable: str = "perishable", log_actuals: bool = False) -> DataFrame:
    """Adds ``error``, ``weight`` and ``invalid`` columns."""
    pc, ac, wc = F.col(p), F.col(a), F.col(perishable)
    return rows.withColumns({
        "error": squared_log_error(pc, ac, log_actuals),
        "weight": perishable_weight(wc),
        "invalid": invalid_row(pc, ac, wc),
    })


def score_aggregates(matched: Column | None = None) -> list[Column]:
    """Aggregate columns ``n_rows, n_invalid, score, score_valid`` over rows with error terms.

    ``matched`` restricts the counted rows (used when unmatched rows are kept by an outer
    join so that empty groups still produce a row).
    """
    keep = matched if matched is not None else F.lit(True)
    invalid = keep & F.col("invalid")
    valid = keep & ~F.col("invalid")
    n_rows = F.count(F.when(keep, 1))
    n_invalid = F.count(F.when(invalid, 1))
    wsum = F.sum(F.when(valid, F.col("weight") * F.col("error")))
    w = F.sum(F.when(valid, F.col("weight")))
    ratio = F.sqrt(F.try_divide(wsum, w))
    return [
        n_rows.alias("n_rows"),
        n_invalid.alias("n_invalid"),
        F.when((n_invalid == 0) & (n_rows > 0), ratio).alias("score"),
        F.when(F.count(F.when(valid, 1)) > 0, ratio).alias("score_valid"),
    ]


def partial_sums(matched: Column | None = None) -> list[Column]:
    """Additive pieces of a score (``n_rows, n_invalid, n_valid, wsum, wtotal``), so that scores
    of row sets processed separately can be combined by summing."""
    keep = matched if matched is not None else F.lit(True)
    valid = keep & ~F.col("invalid")
    return [
        F.count(F.when(keep, 1)).alias("n_rows"),
        F.count(F.when(keep & F.col("invalid"), 1)).alias("n_invalid"),
        F.count(F.when(valid, 1)).alias("n_valid"),
        F.sum(F.when(valid, F.col("weight") * F.col("error"))).alias("wsum"),
        F.sum(F.when(valid, F.col("weight"))).alias("wtotal"),
    ]


def combined_scores() -> list[Column]:
    """``n_rows, n_invalid, score, score_valid`` from summed :func:`partial_sums` rows."""
    n_rows = F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint")
    n_invalid = F.coalesce(F.sum("n_invalid"), F.lit(0)).cast("bigint")
    ratio = F.sqrt(F.try_divide(F.sum("wsum"), F.sum("wtotal")))
    return [n_rows.alias("n_rows"), n_invalid.alias("n_invalid"),
            F.when((n_invalid == 0) & (n_rows > 0), ratio).alias("score"),
            F.when(F.sum("n_valid") > 0, ratio).alias("score_valid")]


def score_rows(rows: DataFrame, by: list[str] | None = None, log_actuals: bool = False) -> DataFrame:
    """Scores of ``rows`` (with ``unit_sales, actual_unit_sales, perishable``) per group."""
    terms = with_error_terms(rows, log_actuals=log_actuals)
    if by:
        return terms.groupBy(*by).agg(*score_aggregates())
    return terms.agg(*score_aggregates())


def results_rows(forecasts: DataFrame, sales: DataFrame, products: DataFrame,
                 run_name: str | None = None) -> DataFrame:
    """Stored forecasts joined to the sales rows they predict and to the catalog.

    Rows without both matches drop out, id 0 among them; repeated forecast rows all stay; sales
    copies count once.  id 0 marks grid cells without a sales row and may cover a large share of
    a run, so it is filtered before the join instead of forming one hot join key.  Sales are
    reduced to the forecast ids with a semi join before they are de-duplicated.
    """
    if run_name is not None:
        forecasts = forecasts.where(F.col("run_name") == F.lit(run_name))
    forecasts = forecasts.where(F.col("id") != 0)
    wanted = forecasts.select("id").distinct()
    sold = distinct_sales(sales.join(wanted, "id", "left_semi"))
    catalog = products.select("item_nbr", "perishable", "class", "family")
    return (forecasts.join(sold.withColumnRenamed("unit_sales", "actual_unit_sales"), "id", "inner")
            .join(catalog, "item_nbr", "inner"))
