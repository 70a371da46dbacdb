"""Text formats of exported numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_fixed(c: Column | str, decimals: int = 3) -> Column:
    """A number as plain text with a fixed number of decimals.

    ``round`` works on the value's shortest decimal form and rounds ties away from zero
    (0.0625 gives 0.063); the decimal cast then prints exactly ``decimals`` places with a
    leading ``-`` for negatives and no thousands separator or exponent.  NULL, NaN and values
    that fit no decimal become the empty string.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.round(c, decimals).try_cast(f"decimal(38,{decimals})").cast("string")
    return F.when(c.isNull() | F.isnan(c), F.lit("")).otherwise(F.coalesce(text, F.lit("")))
