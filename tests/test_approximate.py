"""Approximate reports against exact answers, within their stated error."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quotewise import jobs
from quotewise.sources import tables as T
from tests.conftest import data_dir


def test_price_quantiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    got = {(r.security_id, r.month_start): r for r in jobs.security_price_quantiles_approx_job(spark, tables).collect()}
    rows = (
        T.trade_reports(spark, tables)
        .where("security_id IS NOT NULL AND trade_date IS NOT NULL AND last_px IS NOT NULL")
        .select("security_id", F.trunc("trade_date", "month").alias("m"), "last_px")
        .collect()
    )
    groups = defaultdict(list)
    for r in rows:
        groups[(r.security_id, r.m)].append(r.last_px)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        r = got[key]
        assert r.prices == n
        allowed = math.ceil(0.01 * n)
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, q, v)
            assert min(abs(k - exact_rank) for k in ranks) <= allowed, (key, q)


def test_distinct_customers_within_error(spark):
    tables = data_dir("sf0.01")
    got = {(r.security_id, r.month_start): r for r in jobs.security_distinct_customers_approx_job(spark, tables).collect()}
    exact = (
        T.trade_reports(spark, tables)
        .where("security_id IS NOT NULL AND trade_date IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy("security_id", F.trunc("trade_date", "month").alias("m"))
        .agg(F.count("*").alias("trades"), F.countDistinct("customer_id").alias("d"))
        .collect()
    )
    ok = 0
    for r in exact:
        g = got[(r.security_id, r.m)]
        assert g.trades == r.trades and 1 <= g.customers <= g.trades
        ok += abs(g.customers - r.d) <= math.ceil(0.05 * r.d)
    assert ok >= 0.95 * len(exact)


def test_heavy_customers_bounds(spark):
    tables = data_dir("sf0.01")
    got = {(r.month_start, r.customer_id): r for r in jobs.rfq_heavy_customers_approx_job(spark, tables).collect()}
    reqs = jobs.rfq_parse_job(spark, tables).select(F.trunc("as_of", "month").alias("m"), "customer_id").collect()
    per = Counter((r.m, r.customer_id) for r in reqs)
    months = Counter(r.m for r in reqs)
    for (m, c), n in per.items():
        if n > 0.01 * months[m]:
            assert (m, c) in got
    for (m, c), r in got.items():
        assert r.requests_in_month == months[m]
        assert per[(m, c)] >= 0.005 * months[m]
        assert abs(r.requests - per[(m, c)]) <= 0.005 * months[m]
