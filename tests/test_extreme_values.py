"""Extreme prices and quantities, and lines that hold more than one object."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotewise.functions.json_lines import is_one_object
from quotewise.operators.range_sums import RangeSum, range_sums
from quotewise.operators.rollup import daily_rollup

OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "true", "allowUnquotedFieldNames": "true", "columnNameOfCorruptRecord": "_corrupt"}


def test_only_single_objects_are_accepted(spark):
    lines = {
        "{'a':1}": True,
        ' {"a":{"b":2}} ': True,
        "{a:1}": True,
        "{'a':1} {'a':2}": False,
        "{'a':1} junk}": False,
        "{'a':1}, 'x':{'b':1}": False,
        "{'a':1}], [{'b':1}": False,
        "[{'a':1}]": False,
        "null": False,
        "": False,
    }
    rows = spark.createDataFrame([(x,) for x in lines], "line STRING")
    got = {r.line: r.one for r in rows.select("line", is_one_object(F.col("line"), OPTIONS).alias("one")).collect()}
    assert got == lines


def test_extreme_trades_leave_other_rows_right(spark):
    day = dt.date(2024, 5, 6)
    trades = [(day, "X", 1, 1, 1, 10, 1e13, 1), (day, "Y", 1, 1, 1, 10, 0.12345678, 1), (day, "Z", 1, 1, 1, 9 * 10**18, 1.0, 1), (day, "Z", 1, 1, 1, 9 * 10**18, 1.0, 2)]
    schema = "trade_date DATE, security_id STRING, entity_id BIGINT, trader_id BIGINT, customer_id BIGINT, last_qty BIGINT, last_px DOUBLE, side BIGINT"
    got = {r.security_id: r for r in daily_rollup(spark.createDataFrame(trades, schema)).collect()}
    assert got["X"].notional == 1e14
    assert abs(got["Y"].notional - 1.2345678) < 1e-12
    assert got["Z"].volume is None and got["Z"].buy_volume == 9 * 10**18


def test_sums_over_ranges_hold_extreme_quantities(spark):
    last, this = dt.date(2024, 4, 30), dt.date(2024, 5, 6)
    facts = [("a", last, 9 * 10**18), ("a", last, 9 * 10**18), ("a", this, 5), ("b", last, 7)]
    points = spark.createDataFrame([("a", this), ("b", this), ("a", dt.date(2024, 6, 3))], "k string, as_of date")
    sums = range_sums(spark.createDataFrame(facts, "k string, trade_date date, qty bigint"), points, ["k"], [RangeSum("v", "qty", "previous_month")])
    assert {(r.k, r.as_of.month): r.v for r in sums.collect()} == {("a", 5): None, ("b", 5): 7, ("a", 6): 5}
