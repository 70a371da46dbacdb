"""Key domains, series grids and dense daily panels.

A dense panel has one row per day x store x item over a calendar, zero-filled where no sale
was recorded.  Shuffling a dense grid would move every filled zero across the network, so the
panel is built the other way round: the sparse cells of each series are gathered into one
fixed-length array per series (bounded by the calendar length, not by the data), the arrays
are joined to the store x item series grid, and the days are exploded locally afterwards.
The shuffle volume is that of the sparse sales plus one row per series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.calendar import parse_day
from demandcast.operators.sizing import broadcast_if_small
from demandcast.schemas import SERIES_KEY


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct()


def series_grid(stores: DataFrame, items: DataFrame) -> DataFrame:
    """Every pair of a store and an item: the series a dense panel covers.

    Item columns other than ``item_nbr`` are carried along.

    The store side is small (one row per store) and is broadcast after a count proves it;
    the item side stays distributed, so the grid is generated in parallel per item partition.
    """
    extra = [c for c in items.columns if c != "item_nbr"]
    return items.crossJoin(broadcast_if_small(stores.select("store_nbr"))) \
        .select(*SERIES_KEY, *extra)


def series_arrays(cells: DataFrame, first: dt.date, n_days: int, values: dict[str, Column],
                  name: str = "cells") -> DataFrame:
    """Gather each series' cells into a map from day offset to a struct of ``values``.

    ``cells`` holds at most one row per (date, store, item).  Rows outside the calendar are
    ignored.  Returns ``store_nbr, item_nbr, <name>`` where ``<name>`` maps the day offset
    (0 = ``first``) to the struct.
    """
    offset = F.datediff(F.col("date"), F.lit(first))
    in_range = cells.where((offset >= 0) & (offset < n_days))
    entry = F.struct(offset.alias("k"), F.struct(*[v.alias(k) for k, v in values.items()]).alias("v"))
    return (in_range.groupBy(*SERIES_KEY)
            .agg(F.map_from_entries(F.collect_list(entry)).alias(name)))


def explode_days(grid_with_maps: DataFrame, first: dt.date, n_days: int, map_column: str) -> DataFrame:
    """One row per series and calendar day, with the day's struct (NULL for an empty cell)."""
    day = F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))).alias("_d")
    return (grid_with_maps.select(*SERIES_KEY, map_column, day)
            .select(F.date_add(F.lit(first), F.col("_d")).alias("date"), *SERIES_KEY,
                    F.try_element_at(F.col(map_column), F.col("_d")).alias("_cell")))


def calendar_length(first: str | dt.date, last: str | dt.date) -> tuple[dt.date, dt.date, int]:
    first, last = parse_day(first), parse_day(last)
    if last < first:
        raise ValueError(f"empty calendar: {first} .. {last}")
    return first, last, (last - first).days + 1


def stores_with_sales(sales: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Stores with at least one stored row dated in the period."""
    period = sales.where((F.col("date") >= F.lit(first)) & (F.col("date") <= F.lit(last)))
    return distinct_values(period, "store_nbr")


def dense_panel(cells: DataFrame, products: DataFrame, first: str | dt.date, last: str | dt.date,
                stores: DataFrame | None = None) -> DataFrame:
    """Zero-filled daily panel over the calendar, the given stores and the whole catalog.

    ``cells`` are winning log cells (see :func:`demandcast.operators.sales.log_cells`).  When
    ``stores`` is omitted the stores with cells in the period are used.  Sales of items missing
    from the catalog are dropped by the grid.  Returns ``date, store_nbr, item_nbr,
    unit_sales, log_sales``.
    """
    first, last, n = calendar_length(first, last)
    if stores is None:
        stores = stores_with_sales(cells, first, last)
    maps = series_arrays(cells, first, n, {"u": F.col("units")}, "cells")
    grid = series_grid(stores, products.select("item_nbr")).join(maps, SERIES_KEY, "left")
    units = F.coalesce(F.col("_cell.u"), F.lit(0.0))
    return (explode_days(grid, first, n, "cells")
            .select("date", *SERIES_KEY, units.alias("unit_sales"), F.log1p(units).alias("log_sales")))


def panel_series(cells: DataFrame, products: DataFrame, first: str | dt.date, last: str | dt.date,
                 stores: DataFrame | None = None) -> DataFrame:
    """The dense panel in series form: one row per store x catalog item with ``log_sales``, an
    array of the calendar's daily log sales, oldest first, zero-filled.
    """
    first, last, n = calendar_length(first, last)
    if stores is None:
        stores = stores_with_sales(cells, first, last)
    maps = series_arrays(cells, first, n, {"l": F.col("log_sales")}, "cells")
    grid = series_grid(stores, products.select("item_nbr")).join(maps, SERIES_KEY, "left")
    values = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                         lambda d: F.coalesce(F.try_element_at(F.col("cells"), d).getField("l"), F.lit(0.0)))
    return grid.select(*SERIES_KEY, values.alias("log_sales"))


def holdout_grid(cells: DataFrame, products: DataFrame, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Dense scoring grid: every day x store with sales in the period x catalog item.

    Returns ``id`` (0 for an empty cell), ``date, store_nbr, item_nbr``, ``actual_unit_sales``
    (clipped, NULL as 0, 0 for an empty cell) and ``perishable`` from the catalog.
    """
    first, last, n = calendar_length(first, last)
    stores = stores_with_sales(cells, first, last)
    maps = series_arrays(cells, first, n, {"id": F.col("id"), "u": F.col("units")}, "cells")
    grid = series_grid(stores, products.select("item_nbr", "perishable")).join(maps, SERIES_KEY, "left")
    cell = F.try_element_at(F.col("cells"), F.col("_d"))
    return (grid.select(*SERIES_KEY, "perishable", "cells",
                        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_d"))
            .select(F.coalesce(cell.getField("id"), F.lit(0).cast("bigint")).alias("id"),
                    F.date_add(F.lit(first), F.col("_d")).alias("date"), *SERIES_KEY,
                    F.coalesce(cell.getField("u"), F.lit(0.0)).alias("actual_unit_sales"),
                    "perishable"))
