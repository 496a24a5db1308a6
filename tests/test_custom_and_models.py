"""Custom statistics, the success model and customer segments."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotewise import jobs
from quotewise.ml.success_model import held_out_auc, train_and_score
from quotewise.functions.periods import PERIODS, period_bounds
from quotewise.operators.range_statistics import median
from quotewise.plans.enrich import CustomMetric, _metric_table, enrich
from quotewise.plans.enrich_sql import _PERIOD_COLUMNS
from quotewise.session import new_work_dir
from quotewise.sources import tables as T
from quotewise.sources.requests_sql import ACCEPTED_REQUESTS_SQL
from tests.conftest import data_dir, duck

CUSTOM_SQL = f"""
WITH r AS (SELECT *, {_PERIOD_COLUMNS} FROM ({ACCEPTED_REQUESTS_SQL}))
SELECT line_id,
  (SELECT count(*) FROM trade_reports t WHERE t.customer_id = r.customer_id AND t.security_id = r.security_id
     AND t.trade_date BETWEEN r.pm_start AND r.pm_end) AS customer_security_trades_month,
  (SELECT max(last_qty) FROM trade_reports t WHERE t.security_id = r.security_id
     AND t.trade_date BETWEEN r.pw_start AND r.pw_end) AS largest_trade_week
FROM r
"""


def test_custom_metrics_match_sql(spark):
    tables = data_dir("sf0.01")
    got = {r.line_id: (r.customer_security_trades_month, r.largest_trade_week) for r in jobs.custom_metric_job(spark, tables).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck(tables).execute(CUSTOM_SQL).fetchall()}
    assert got == want


def test_custom_metric_rejects_a_clash(spark):
    tables = data_dir("sf0.001")
    req = jobs.rfq_parse_job(spark, tables)
    trades, ok = T.trade_reports(spark, tables), T.successful_trade_reports(spark, tables)
    with pytest.raises(ValueError):
        enrich(req, trades, ok, custom=[CustomMetric("vwap_week", ["security_id"], "today", value=F.lit(1))])


def test_any_statistic_works_over_all_periods(spark):
    """Medians by function and by aggregate, and sums of doubles, against plain
    Python over the range of each request."""
    day = dt.date(2024, 3, 1)
    draw = random.Random(4)
    trades = [(draw.choice(["A", "B", None]), day - dt.timedelta(draw.randint(-20, 800)), draw.choice([0.01, 2.5, 7.25, -3.0, None])) for _ in range(900)]
    trades += [("A", day - dt.timedelta(300), 1e14), ("B", day - dt.timedelta(300), float("nan"))]
    facts = spark.createDataFrame(trades, "security_id STRING, trade_date DATE, last_px DOUBLE")
    points = [(s, day - dt.timedelta(k)) for s in ("A", "B", "C", None) for k in (0, 1, 59, 60, 400)]
    requests = spark.createDataFrame(points, "security_id STRING, as_of DATE")
    bounds = {p: {r.as_of: (r.a, r.b) for r in requests.select("as_of", *[c.alias(n) for c, n in zip(period_bounds(p, F.col("as_of")), "ab")]).distinct().collect()} for p in PERIODS}
    for period in PERIODS:
        by_function, by_aggregate, summed = (
            {(r.security_id, r.as_of): r.m for r in _metric_table(requests, SimpleNamespace(trades=facts, successful=facts), metric).collect()}
            for metric in (
                CustomMetric("m", ["security_id"], period, value=F.col("last_px"), statistic=median),
                CustomMetric("m", ["security_id"], period, aggregate=F.median(F.nanvl("last_px", F.lit(None)))),
                CustomMetric("m", ["security_id"], period, value=F.col("last_px")),
            )
        )
        for security, as_of in points:
            first, last = bounds[period][as_of]
            held = [p for s, d, p in trades if security and s == security and first <= d <= last and p is not None and p == p]
            key = (security, as_of)
            assert by_function.get(key) == by_aggregate.get(key) == (statistics.median(held) if held else None)
            assert summed.get(key) == (math.fsum(held) if held else None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_success_model_quality_and_repeatability(spark, scale):
    tables = data_dir(scale)
    trades, ok = T.trade_reports(spark, tables), T.successful_trade_reports(spark, tables)
    d1, d2 = new_work_dir(spark, "model-test"), new_work_dir(spark, "model-test")
    a = {r.trade_report_id: r.probability for r in train_and_score(trades, ok, d1).collect()}
    b = {r.trade_report_id: r.probability for r in train_and_score(trades, ok, d2).collect()}
    assert held_out_auc(spark, d1) >= 0.65
    later = trades.where(F.col("trade_date") >= F.lit("2024-07-01").cast("date")).select("trade_report_id").distinct().count()
    assert len(a) == later
    assert all(0.0 <= p <= 1.0 for p in a.values())
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_customer_segments(spark):
    seg = jobs.customer_segments_job(spark, data_dir("sf0.01"))
    rows = seg.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
