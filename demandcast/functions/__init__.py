"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from demandcast.functions.scaling import clip_negative, to_log_scale, from_log_scale, clean_units
from demandcast.functions.calendar import weekday, calendar_days, parse_day
from demandcast.functions.stats import middle_median
from demandcast.functions.formatting import format_fixed

__all__ = [
    "clip_negative", "to_log_scale", "from_log_scale", "clean_units",
    "weekday", "calendar_days", "parse_day", "middle_median", "format_fixed",
]
