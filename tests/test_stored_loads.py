"""Stored tables stay complete and current; delivery lines follow the field rules exactly."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from demandcast import schemas
from demandcast.functions.feed_lines import HEADER, parse_feed_lines, valid_feed_rows
from demandcast.operators.feed import merge_by_id
from demandcast.operators.quality import late_arrivals, sales_profile
from demandcast.operators.sales import distinct_sales
from demandcast.sources import TableStore


def _feed(spark, lines):
    """Delivery lines made up for the test: (file_name, line_no, line)."""
    return spark.createDataFrame(lines, "file_name string, line_no bigint, line string")


def _no_sales(spark):
    return spark.createDataFrame([], schemas.SALES)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_copies_are_removed_behind_the_shuffle(spark, capsys):
    plan = _plan(distinct_sales(_no_sales(spark)), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan.split("Exchange hashpartitioning")[-1]


def test_copies_are_removed_without_hash_tables_of_all_ids(spark, capsys):
    """Made-up rows: id 1 is stored three times, and two equal rows have no id."""
    first, other, none = (1, dt.date(2017, 8, 1), 1, 7, 1.0, None), (2, dt.date(2017, 8, 1), 1, 7, None, True), (None,) * 6
    sales = distinct_sales(spark.createDataFrame([first, other, first, none, first, none], schemas.SALES))
    assert "Aggregate" not in _plan(sales, capsys)
    assert sales.columns == schemas.SALES_COLUMNS
    assert sorted(map(tuple, sales.collect()), key=repr) == sorted([first, other, none], key=repr)


def test_merged_ranges_need_one_shuffle(spark, capsys):
    fresh = valid_feed_rows(_feed(spark, [("a.csv", 2, "1,2017-08-01,1,7,5.0,True")]))
    plan = _plan(merge_by_id(_no_sales(spark), fresh, {"id_range": F.floor(F.col("id") / 10)}), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Aggregate" not in plan.split("Exchange hashpartitioning")[-1]


def test_the_sales_profile_finds_the_ids_once(spark, capsys):
    """Made-up rows: id 2 is late and stored twice."""
    days = {1: 5, 2: 3, 3: 6}
    sales = spark.createDataFrame([(i, dt.date(2017, 8, days[i]), 1, 7, 1.0, None) for i in (1, 2, 2, 3)], schemas.SALES)
    profile = sales_profile(sales, spark.createDataFrame([(7,)], "item_nbr bigint"))
    assert _plan(profile, capsys).count("Exchange hashpartitioning(id#") == 1
    assert [(r.n_rows, r.n_ids, r.n_late, r.n_unlisted) for r in profile.collect()] == [(4, 3, 1, 0)]


def test_late_ids_are_found_without_moving_the_sales(spark, capsys):
    """Made-up rows: ids 2 and 4 are late; a row without an id counts as the first, one without a day is never late."""
    days = {1: 5, 2: 3, 3: 6, 4: 5, 5: None, 6: 6}
    ids = [(i, day and dt.date(2017, 8, day)) for i, day in days.items()]
    late = late_arrivals(spark.createDataFrame(ids, "id bigint, date date"))
    assert late.columns == ["id", "date", "late"]
    assert {r.id for r in late.collect() if r.late} == {2, 4}
    assert set(re.findall(r"hashpartitioning\((\w+)", _plan(late, capsys))) == {"date"}
    without_id = late_arrivals(spark.createDataFrame([*ids, (None, dt.date(2017, 8, 6))], "id bigint, date date"))
    assert {r.id for r in without_id.collect() if r.late} == {1, 2, 4}


def test_append_after_another_store_replaced_the_table(spark):
    one = TableStore.fresh(spark, "shared")
    other = TableStore(spark, one.database, one.root)
    rows = spark.range(3)
    one.append("t", rows)
    other.replace("t", rows)
    one.append("t", rows)
    assert other.read("t").count() == 6


@pytest.mark.parametrize("line, reason", [
    ("1,2017-08-01,1,7,2.0,True\r", None),
    ("1,2017-08-01,1,7,2.0,True\r\r", "onpromotion"),
    ("12\r,2017-08-01,1,7,2.0,True", "id"),
    ("1,2017-08-01\r,1,7,2.0,True", "date"),
    ("1,2017-08-01,1,7,2.0\n,True", "unit_sales"),
])
def test_line_breaks_inside_fields_are_refused(spark, line, reason):
    judged = parse_feed_lines(_feed(spark, [("a.csv", 1, HEADER), ("a.csv", 2, line)])).collect()
    assert [r.reason for r in judged] == [reason]
