"""Row-wise statistics over a handful of columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def middle_median(*cols: Column | str) -> Column:
    """Median of the non-NULL values among the given columns.

    For an even count it is the mean of the two middle values; for six values, the mean of the
    third and fourth smallest.  NULL when every value is NULL.
    """
    values = F.array_sort(F.array_compact(F.array(*[F.col(c) if isinstance(c, str) else c
                                                    for c in cols])))
    n = F.size(values)
    low = F.get(values, F.floor((n - 1) / 2).cast("int"))
    high = F.get(values, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (low + high) / 2.0)
