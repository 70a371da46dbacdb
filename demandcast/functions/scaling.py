"""Unit and log scales of sales values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip_negative(c: Column | str) -> Column:
    """Negative values become 0; NULL stays NULL (``greatest`` would turn NULL into 0)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double"))


def clean_units(c: Column | str) -> Column:
    """Clipped units with NULL counted as 0, as every model input uses them."""
    return F.coalesce(clip_negative(c), F.lit(0.0))


def to_log_scale(c: Column | str) -> Column:
    """``ln(1 + x)``."""
    return F.log1p(_col(c))


def from_log_scale(c: Column | str) -> Column:
    """``e^x - 1``."""
    return F.expm1(_col(c))
