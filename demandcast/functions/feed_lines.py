"""Parsing raw CSV delivery lines of sales against the sales schema.

A delivery line is one text line of a CSV file whose header is
``id,date,store_nbr,item_nbr,unit_sales,onpromotion``.  The rules:

* one trailing carriage return is removed;
* empty lines and header lines are skipped (neither valid nor invalid);
* the line is split at every comma and must have exactly six fields;
* each field is trimmed of spaces, then of one pair of enclosing double quotes;
* ``id``, ``store_nbr``, ``item_nbr``: optionally signed base-10 integers that fit BIGINT;
* ``date``: ``YYYY-MM-DD``, optionally followed by `` 00:00:00``, and a real calendar day;
* ``unit_sales``: empty (NULL) or an optionally signed decimal with digits and at most one dot;
* ``onpromotion``: empty (NULL), ``True`` or ``False`` in any letter case.

The first failing check names the line's reason, in the order field_count, id, date,
store_nbr, item_nbr, unit_sales, onpromotion.  All checks are built-in expressions, so parsing
runs inside generated code on the executors.

Spark moves a filter on the reason below the columns it is made of and writes their expressions
out wherever they are used.  So each value and check reads the line only once; otherwise selecting
valid lines would split every line dozens of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The header line of a delivery file, as delivered.
HEADER = "id,date,store_nbr,item_nbr,unit_sales,onpromotion"
FIELDS = ["id", "date", "store_nbr", "item_nbr", "unit_sales", "onpromotion"]

_INTEGER = r"[+-]?[0-9]+"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?: 00:00:00)?"
_DECIMAL = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_FLAG = r"(?i:true|false)"
_ANY = r"(?s:.*?)"


def _field(name: str) -> Column:
    """The raw text of a field in a line of six; the last one ends with the carriage return."""
    return F.substring_index(F.substring_index("line", ",", FIELDS.index(name) + 1), ",", -1)


def _rule(name: str, content: str) -> str:
    """Pattern of a raw field: ``content`` (group 2), maybe in double quotes, between spaces."""
    end = r"\r?\z" if name == FIELDS[-1] else r"\z"
    return rf'^ *("?)({content})\1 *{end}'


def _value(name: str, content: str) -> Column:
    """The content of a field, or an empty text if it isn't like ``content``."""
    return F.regexp_extract(_field(name), _rule(name, content), 2)


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """Judge every delivery line.

    Returns ``file_name, line_no, line`` plus the six typed fields and ``reason``: NULL for a
    valid line, else the first failing check.  Empty and header lines are dropped.
    """
    six = F.size(F.split("line", ",", -1)) == len(FIELDS)
    values = {
        "id": _value("id", _INTEGER).try_cast("bigint"),
        "date": F.substring(_value("date", _DAY), 1, 10).try_cast("date"),
        "store_nbr": _value("store_nbr", _INTEGER).try_cast("bigint"),
        "item_nbr": _value("item_nbr", _INTEGER).try_cast("bigint"),
        "unit_sales": _value("unit_sales", _ANY).try_cast("double"),
        "onpromotion": _value("onpromotion", _FLAG).try_cast("boolean")}
    reason = F.when(~six, F.lit("field_count"))
    for name in ("id", "date", "store_nbr", "item_nbr"):
        reason = reason.when(values[name].isNull(), F.lit(name))
    for name, content in (("unit_sales", _DECIMAL), ("onpromotion", _FLAG)):
        reason = reason.when(~_field(name).rlike(_rule(name, f"(?:{content})?")), F.lit(name))
    return (feed.where(~F.col("line").isin("", "\r", HEADER, HEADER + "\r"))
            .select("file_name", "line_no", "line",
                    *[F.when(six, value).alias(name) for name, value in values.items()],
                    reason.alias("reason")))


def valid_feed_rows(feed: DataFrame) -> DataFrame:
    """Valid delivery lines as ``file_name, line_no`` and the six typed sales fields."""
    return (parse_feed_lines(feed).where(F.col("reason").isNull())
            .select("file_name", "line_no", *FIELDS))


def invalid_feed_lines(feed: DataFrame) -> DataFrame:
    """Invalid delivery lines as ``file_name, line_no, line, reason``."""
    return (parse_feed_lines(feed).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "line", "reason"))
