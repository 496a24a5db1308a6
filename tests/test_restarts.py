"""Streams, backfills and table refreshes: restarts and reruns add nothing twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from quotewise.operators.metrics import TradeHistory
from quotewise.plans import backfill
from quotewise.plans.backfill import backfill_enriched, read_backfill
from quotewise.plans.enrich import enrich
from quotewise.plans.rollup_table import read_daily_rollup, refresh_daily_rollup
from quotewise.sources import tables as T
from quotewise.sources.requests import REQUEST_COLUMNS, parse_requests
from quotewise.streaming.rfq import RfqTables, make_batch_handler
from quotewise.streaming.sources import run_until_caught_up, table_stream
from quotewise.streaming.tables import read_rows
from tests.conftest import as_multiset, data_dir


def _rows(df, cols):
    return as_multiset(tuple(r) for r in df.select(*cols).collect())


def test_stream_restarts_equal_batch(spark):
    tables_dir = data_dir("sf0.01")
    lines = T.rfq_lines(spark, tables_dir)
    work = tempfile.mkdtemp(prefix="rfq-stream-")
    landing = os.path.join(work, "landing")
    # Deliver the table in three drops; the second drop repeats part of the first.
    lines.where("line_id % 3 = 0").write.parquet(f"{landing}/drop=1")
    history = TradeHistory(T.trade_reports(spark, tables_dir), T.successful_trade_reports(spark, tables_dir), materialize=True)
    tables = RfqTables(os.path.join(work, "tables"))
    handler = make_batch_handler(tables, history)
    checkpoint = os.path.join(work, "checkpoint")
    schema = lines.schema

    run_until_caught_up(table_stream(spark, landing, schema, max_files_per_trigger=1), handler, checkpoint)
    lines.where("line_id % 3 = 1 OR line_id % 6 = 0").write.parquet(f"{landing}/drop=2")
    run_until_caught_up(table_stream(spark, landing, schema, max_files_per_trigger=1), handler, checkpoint)
    lines.where("line_id % 3 = 2").write.parquet(f"{landing}/drop=3")
    run_until_caught_up(table_stream(spark, landing, schema, max_files_per_trigger=1), handler, checkpoint)

    expected = enrich(parse_requests(lines), history.trades, history.successful)
    got = read_rows(spark, tables.enriched, expected.columns)
    assert got.count() == got.select("line_id").distinct().count()
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    assert _rows(read_rows(spark, tables.requests, REQUEST_COLUMNS), REQUEST_COLUMNS) == _rows(parse_requests(lines), REQUEST_COLUMNS)


def test_batch_rerun_replaces_only_itself(spark):
    tables_dir = data_dir("sf0.001")
    lines = T.rfq_lines(spark, tables_dir)
    tables = RfqTables(tempfile.mkdtemp(prefix="rfq-rerun-"))
    handler = make_batch_handler(tables)
    handler(lines.where("line_id % 2 = 0"), 0)
    handler(lines, 1)
    handler(lines, 1)  # the same batch again, as after a crash before its commit
    stored = read_rows(spark, tables.requests, REQUEST_COLUMNS)
    assert stored.count() == parse_requests(lines).count() == stored.select("line_id").distinct().count()


def test_backfill_rerun_and_resume(spark):
    tables_dir = data_dir("sf0.001")
    requests = parse_requests(T.rfq_lines(spark, tables_dir))
    trades, ok = T.trade_reports(spark, tables_dir), T.successful_trade_reports(spark, tables_dir)
    target = tempfile.mkdtemp(prefix="backfill-")
    run = backfill_enriched(requests, trades, ok, target)
    first = read_backfill(spark, target)
    expected = enrich(requests, trades, ok)
    assert _rows(first, expected.columns) == _rows(expected, expected.columns)
    # resuming a finished run does nothing; rerunning some days replaces them
    backfill_enriched(requests, trades, ok, target, run_id=run)
    some_days = [r.as_of.isoformat() for r in requests.select("as_of").distinct().orderBy("as_of").limit(3).collect()]
    backfill_enriched(requests, trades, ok, target, days=some_days)
    again = read_backfill(spark, target)
    assert _rows(again, expected.columns) == _rows(expected, expected.columns)


def test_backfill_enriches_all_quarters_in_one_pass(spark, monkeypatch):
    tables_dir = data_dir("sf0.001")
    requests = spark.sql("SELECT id AS line_id, add_months(DATE'2024-02-01', 3 * int(id)) AS as_of FROM range(4)")
    passes = []

    def counted(part, *_):
        passes.append(part.count())
        return part

    monkeypatch.setattr(backfill, "enrich_with_history", counted)
    target = tempfile.mkdtemp(prefix="backfill-")
    trades, ok = T.trade_reports(spark, tables_dir), T.successful_trade_reports(spark, tables_dir)
    run = backfill_enriched(requests, trades, ok, target)
    backfill_enriched(requests, trades, ok, target, run_id=run)
    assert passes == [4]
    assert spark.read.parquet(f"{target}/data").count() == 4


def test_rollup_refresh_touches_changed_dates_only(spark):
    tables_dir = data_dir("sf0.001")
    trades = T.trade_reports(spark, tables_dir)
    target = tempfile.mkdtemp(prefix="rollup-")
    first = refresh_daily_rollup(trades, target).collect()
    assert all(r.change == "added" for r in first)
    day = trades.where(F.col("trade_date").isNotNull()).agg(F.max("trade_date")).first()[0]
    changed = trades.where(F.col("trade_date") != day)
    changes = {(r.trade_date, r.change) for r in refresh_daily_rollup(changed, target).collect()}
    assert changes == {(day, "removed")}
    assert read_daily_rollup(spark, target).where(F.col("trade_date") == day).count() == 0
    unchanged = refresh_daily_rollup(changed, target).collect()
    assert unchanged == []


def test_text_stream_source(spark):
    from quotewise.sources.requests import parse_requests as parse
    from quotewise.streaming.intake import make_intake

    lines = T.rfq_lines(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="rfq-text-")
    lines.select(F.col("line").alias("value")).where("value IS NOT NULL").coalesce(2).write.text(f"{work}/in")
    tables = RfqTables(os.path.join(work, "tables"))
    stream = spark.readStream.text(f"{work}/in")
    run_until_caught_up(stream, make_intake(os.path.join(work, "lines"), make_batch_handler(tables)), os.path.join(work, "checkpoint"))
    stored = read_rows(spark, tables.requests, REQUEST_COLUMNS)
    # one request per accepted line; the text source has no line ids, so repeats are separate lines
    expected = lines.where("line IS NOT NULL").join(parse(lines).select("line_id"), "line_id").count()
    assert stored.count() == expected


def test_enrich_from_stored_rollups(spark):
    from quotewise.plans.enrich import enrich_with_history

    tables_dir = data_dir("sf0.001")
    trades, ok = T.trade_reports(spark, tables_dir), T.successful_trade_reports(spark, tables_dir)
    all_dir, ok_dir = tempfile.mkdtemp(prefix="rollup-all-"), tempfile.mkdtemp(prefix="rollup-ok-")
    refresh_daily_rollup(trades, all_dir)
    refresh_daily_rollup(ok, ok_dir)
    history = TradeHistory.from_rollups(trades, ok, read_daily_rollup(spark, all_dir), read_daily_rollup(spark, ok_dir))
    requests = parse_requests(T.rfq_lines(spark, tables_dir))
    expected = enrich(requests, trades, ok)
    got = enrich_with_history(requests, history)
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_history_append_as_a_stream(spark):
    from quotewise.plans.history import make_history_handler, read_history

    lines = T.rfq_lines(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="history-stream-")
    landing, history = os.path.join(work, "landing"), os.path.join(work, "history")
    checkpoint = os.path.join(work, "checkpoint")
    lines.where("line_id % 2 = 0").write.parquet(f"{landing}/drop=1")
    run_until_caught_up(table_stream(spark, landing, lines.schema), make_history_handler(history), checkpoint)
    first = _rows(read_history(spark, history), ["line_id", "received_at", "raw"])
    lines.write.parquet(f"{landing}/drop=2")  # everything again, old lines included
    run_until_caught_up(table_stream(spark, landing, lines.schema), make_history_handler(history), checkpoint)
    stored = read_history(spark, history)
    assert stored.count() == lines.select("line_id").distinct().count()
    # rows stored before are unchanged
    assert first <= _rows(stored, ["line_id", "received_at", "raw"])


def test_batches_without_rejects_or_requests(spark):
    lines = T.rfq_lines(spark, data_dir("sf0.001"))
    tables = RfqTables(tempfile.mkdtemp(prefix="rfq-empty-"))
    tables_dir = data_dir("sf0.001")
    history = TradeHistory(T.trade_reports(spark, tables_dir), T.successful_trade_reports(spark, tables_dir))
    published = tempfile.mkdtemp(prefix="rfq-published-")
    from quotewise.sinks.metadata import json_lines_publisher

    handler = make_batch_handler(tables, history, json_lines_publisher(published))
    accepted = parse_requests(lines).select("line_id")
    handler(lines.where("false"), 0)  # an empty batch first
    handler(lines.join(accepted, "line_id", "left_anti"), 1)  # only rejects
    handler(lines.join(accepted, "line_id", "left_semi"), 2)  # no rejects at all
    assert read_rows(spark, tables.requests, REQUEST_COLUMNS).count() == accepted.count()
