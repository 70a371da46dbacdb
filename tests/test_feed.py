import datetime as dt
import re

import pytest

from demandcast.functions.feed_lines import HEADER, invalid_feed_lines, parse_feed_lines, valid_feed_rows
from demandcast.operators.feed import delivery_summary
from demandcast.schemas import SALES


def test_line_rules(spark):
    # Made-up delivery lines covering each rule.
    lines = [
        ("f", 1, "id,date,store_nbr,item_nbr,unit_sales,onpromotion\r"),
        ("f", 2, "1,2017-08-01,44,10,7.0,True\r"),
        ("f", 3, ""),
        ("f", 4, "\r"),
        ("f", 5, '2,2017-08-01 00:00:00, "45" ,11,,'),
        ("f", 6, "3,2017-08-01,44,10"),
        ("f", 7, "N/A,2017-08-01,44,10,1.0,False"),
        ("f", 8, "4,13/08/2017,44,10,1.0,False"),
        ("f", 9, "5,2017-02-30,44,10,1.0,False"),
        ("f", 10, "6,2017-08-01,S44,10,1.0,False"),
        ("f", 11, "7,2017-08-01,44,99999999999999999999,1.0,False"),
        ("f", 12, "8,2017-08-01,44,10,3,5,False"),
        ("f", 13, "9,2017-08-01,44,10,1.2.3,False"),
        ("f", 14, "10,2017-08-01,44,10,.5,yes"),
        ("f", 15, "+11,2017-08-01,-3,10,-2.,FALSE"),
    ]
    feed = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_feed_lines(feed).collect()}
    assert set(got) == {2, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15}
    assert got[2]["reason"] is None and got[2]["unit_sales"] == 7.0 and got[2]["onpromotion"] is True
    assert got[5]["reason"] is None and got[5]["store_nbr"] == 45 and got[5]["unit_sales"] is None
    assert got[5]["onpromotion"] is None
    assert got[6]["reason"] == "field_count"
    assert got[7]["reason"] == "id"
    assert got[8]["reason"] == "date"
    assert got[9]["reason"] == "date"
    assert got[10]["reason"] == "store_nbr"
    assert got[11]["reason"] == "item_nbr"
    assert got[12]["reason"] == "field_count"
    assert got[13]["reason"] == "unit_sales"
    assert got[14]["reason"] == "onpromotion"
    assert got[15]["reason"] is None and got[15]["id"] == 11 and got[15]["unit_sales"] == -2.0


def test_fields_are_cleaned_once_and_judged_exactly(spark):
    # Made-up delivery lines with odd quotes, spaces and line ends.
    good, day = "1,2017-08-01,44,10,7.0,True", dt.date(2017, 8, 1)
    cases = {
        good + "\r\r": "onpromotion", good + "\n": "onpromotion", good + " \r": None,
        '"1" , "2017-08-01",44,10,"","FALSE"\r': None, '" 1",2017-08-01,44,10,,': "id",
        '""1"",2017-08-01,44,10,,': "id", '1,2017-08-01,44\r,10,,': "store_nbr", '1,2017-08-01,\t44,10,,': "store_nbr",
        "1,2017-08-01 00:00:01,44,10,,": "date", "1,2017-08-01,44,9223372036854775808,,": "item_nbr",
        "1,2017-08-01,44,10,1e5,": "unit_sales", '1,2017-08-01,44,10,",': "unit_sales", ",,,,,": "id", ",": "field_count"}
    lines = [("f", i, line) for i, line in enumerate(cases)] + [("f", 99, None)]
    feed = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r["line"]: r for r in parse_feed_lines(feed).collect()}
    assert {line: r["reason"] for line, r in got.items()} == cases
    # An invalid line keeps the fields that can be read.
    assert got["1,2017-08-01,44,10,1e5,"][3:9] == (1, day, 44, 10, 1e5, None)
    assert got[","][3:9] == (None,) * 6


@pytest.mark.parametrize("select", [valid_feed_rows, invalid_feed_lines])
def test_selecting_lines_does_not_repeat_the_parsing(spark, select):
    feed = spark.createDataFrame([("f", 1, "1,2017-08-01,44,10,7.0,True")], "file_name string, line_no bigint, line string")
    plan = select(feed)._jdf.queryExecution().optimizedPlan().toString()
    # Six fields and eight checks, and a few mentions as a column.
    assert len(re.findall(r"\bline#", plan)) <= 30


def test_delivery_summary_parses_lines_twice_at_most(spark):
    # Made-up deliveries: a file of a header only, one without valid lines, and one with repeated lines.
    replayed, restated, new = "1,2017-08-01,44,10,7.0,True", "2,2017-08-01,44,11,9.0,", "3,2017-08-01,44,12,1.0,"
    files = {"header": [HEADER + "\r"], "bad": [HEADER, "", "x", "x"], "good": [replayed, replayed, restated, new, "y"]}
    lines = [(name, i, line) for name, file in files.items() for i, line in enumerate(file, 1)]
    feed = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    day = dt.date(2017, 8, 1)
    sales = spark.createDataFrame([(1, day, 44, 10, 7.0, True)] * 2 + [(2, day, 44, 11, 8.0, None)], SALES)
    summary = delivery_summary(feed, parse_feed_lines(feed), sales)
    assert {tuple(r) for r in summary.collect()} == {
        ("header", 1, 1, 0, 0, True, 0, 0, 0), ("bad", 4, 1, 0, 2, False, 0, 0, 0), ("good", 5, 1, 4, 1, False, 1, 1, 1)}
    # The last rule of a line is checked for the ids to look up and for the lines to compare.
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(?:(?i:true|false))?") == 2
