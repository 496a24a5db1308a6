"""The seeded generator and the ordered FIX-style export."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quotewise import jobs
from quotewise.plans.synthetic import synthetic_trades
from quotewise.sinks.trade_reports import numbered_reports
from quotewise.sources import tables as T
from quotewise.sources.static import counterparty_pairs, valid_instruments
from tests.conftest import data_dir, duck

EXPORT_SQL = """
SELECT row_number() OVER (ORDER BY transact_time NULLS LAST, trade_report_id NULLS LAST, previously_reported NULLS LAST) AS pos,
  json_object('TraderId', trader_id, 'EntityId', entity_id, 'MsgType', msg_type, 'TradeReportId', trade_report_id,
    'PreviouslyReported', previously_reported, 'SecurityID', security_id, 'SecurityIdSource', security_id_source,
    'LastQty', last_qty, 'LastPx', last_px, 'TradeDate', strftime(trade_date, '%Y-%m-%d'), 'TransactTime', transact_time,
    'NoSides', no_sides, 'Side', side, 'OrderID', order_id, 'Currency', currency)::VARCHAR AS json
FROM trade_reports
"""


def test_generator_is_seeded_and_in_range(spark):
    tables = data_dir("sf0.001")
    cps = counterparty_pairs(T.counterparties(spark, tables))
    ins = valid_instruments(T.instruments(spark, tables))
    a = synthetic_trades(cps, ins, seed=3, end_time="2025-01-01T00:00:00")
    b = synthetic_trades(cps.repartition(7), ins.repartition(3), seed=3, end_time="2025-01-01T00:00:00")
    c = synthetic_trades(cps, ins, seed=4, end_time="2025-01-01T00:00:00")
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    assert rows_a != sorted(tuple(r) for r in c.collect())
    # with each counterparty and ISIN listed once, every pair has 1 to 14 trades
    single = synthetic_trades(cps.distinct(), ins.dropDuplicates(["isin"]), seed=3, end_time="2025-01-01T00:00:00")
    per_pair = single.groupBy("trader_id", "entity_id", "security_id").count()
    assert tuple(per_pair.agg(F.min("count"), F.max("count")).first()) == (1, 14)
    listed = ins.dropDuplicates(["isin"]).where("price IS NOT NULL").select(F.col("isin").alias("security_id"), "price")
    joined = single.join(listed, "security_id")
    bad = joined.where(
        (F.abs(F.col("last_px") - F.col("price")) > 0.5 + 1e-9)
        | ~F.col("side").isin(1, 2)
        | (F.col("last_qty") % 50000 != 0)
        | (F.col("last_qty") < 50000)
        | (F.col("last_qty") > 500000)
        | (F.col("trade_report_id") < 0)
        | (F.col("transact_time") >= F.lit("2025-01-01").cast("timestamp"))
        | (F.col("transact_time") < F.lit("2024-01-02").cast("timestamp"))
        | (F.to_date("transact_time") != F.col("trade_date"))
    )
    assert bad.count() == 0


def test_generator_shares_the_work_of_short_lists(spark):
    cps = spark.createDataFrame([(k, k % 7) for k in range(200)], "trader_id bigint, entity_id bigint")
    ins = spark.createDataFrame([(f"XS{k:010d}", 100.0) for k in range(300)], "isin string, price double")
    trades = synthetic_trades(cps, ins, seed=3, end_time="2025-01-01T00:00:00")
    per_task = [r["count"] for r in trades.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) == 8
    assert max(per_task) < sum(per_task) / 4


def test_export_matches_sql(spark):
    tables = data_dir("sf0.01")
    got = {r.pos: json.loads(r.json) for r in jobs.trade_report_export_job(spark, tables).collect()}
    want = {pos: json.loads(j) for pos, j in duck(tables).execute(EXPORT_SQL).fetchall()}
    assert got.keys() == want.keys()
    for pos in got:
        g, w = got[pos], want[pos]
        assert list(g) == list(w)
        # rows equal in the sort keys may be numbered either way round
        if g != w:
            assert (g["TransactTime"], g["TradeReportId"], g["PreviouslyReported"]) == (w["TransactTime"], w["TradeReportId"], w["PreviouslyReported"])


def test_export_numbering_is_repeatable(spark):
    tables = data_dir("sf0.001")
    t = T.trade_reports(spark, tables)
    a = sorted(tuple(r) for r in numbered_reports(t).collect())
    b = sorted(tuple(r) for r in numbered_reports(t.repartition(5)).collect())
    assert a == b
