"""Plan shape: no Python in the hot path, no pair explosions, pruned scans."""

from __future__ import annotations

import datetime as dt
import re

from quotewise import jobs
from quotewise.operators.numbering import number_within_groups
from quotewise.operators.range_sums import RangeSum, range_sums
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df) -> str:
    """The plan with the whole list of every scan's columns."""
    formatted = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(formatted)


def test_enrich_plan(spark):
    plan = _plan(jobs.rfq_enrich_job(spark, data_dir("sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "CartesianProduct" not in plan
    # the only nested-loop join attaches the one-row overall success share
    assert plan.count("BroadcastNestedLoopJoin") <= 2
    assert "Window" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _scans(jobs.security_vwap_job(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    trade_scans = [s for s in schemas if "last_px" in s or "trade_date" in s]
    assert trade_scans
    for s in trade_scans:
        assert "order_id" not in s and "transact_time" not in s and "msg_type" not in s


def test_filters_reach_the_scan(spark):
    plan = _plan(jobs.entity_ytd_positions_job(spark, data_dir("sf0.001"), as_of="2024-06-30"))
    assert re.search(r"PushedFilters: \[[^\]]*trade_date", plan)


def test_range_sums_read_only_the_dates_they_need(spark):
    trades = spark.read.parquet(f"{data_dir('sf0.001')}/trade_reports.parquet")
    points = spark.createDataFrame([(1, dt.date(2024, 5, 6))], "customer_id bigint, as_of date")
    plan = _scans(range_sums(trades, points, ["customer_id"], [RangeSum("v", "last_qty", "previous_month")]))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(trade_date,.*LessThanOrEqual\(trade_date,", plan)


def test_numbering_a_table_moves_its_rows_once(spark):
    trades = spark.read.parquet(f"{data_dir('sf0.001')}/trade_reports.parquet")
    # the written layout is numbered where it lies; only one small row per partition moves
    numbered = _plan(number_within_groups(trades, [], [trades.transact_time, trades.trade_report_id], name="pos"))
    assert "BroadcastHashJoin" in numbered
    assert "SortMergeJoin" not in numbered and "row_number" not in numbered
