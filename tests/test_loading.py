"""Loads that resume: drop files, the merged history and bare text lines.

All lines and reports here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from quotewise.session import new_work_dir
from quotewise.streaming import intake
from quotewise.streaming.sources import run_until_caught_up


def report_line(report: int, time: str, **more) -> str:
    fields = {"TradeReportId": report, "TransactTime": time, "LastQty": 5, "LastPx": 1.5, "TradeDate": "2024-11-01", "Side": 1} | more
    return str(fields)


def test_lines_keep_their_ids_and_times_when_a_batch_runs_again(spark, tmp_path, monkeypatch):
    source, table = tmp_path / "in", new_work_dir(spark, "intake")
    source.mkdir()
    texts = ["a", "", "a", "  ", "b"]
    (source / "1.txt").write_text("\n".join(texts))
    days = itertools.count()

    class Clock(dt.datetime):
        """Every look at the clock is a day later."""

        @classmethod
        def now(cls, tz=None):
            return dt.datetime(2024, 5, 1, 23, 59, tzinfo=tz) + dt.timedelta(next(days))

    monkeypatch.setattr(intake.dt, "datetime", Clock)
    seen = []

    def stops_once(lines, batch_id):
        seen.append(sorted(map(tuple, lines.collect())))
        if len(seen) == 1:
            raise RuntimeError("stopped")

    stream = lambda: spark.readStream.text(str(source))
    with pytest.raises(Exception):
        run_until_caught_up(stream(), intake.make_intake(table, stops_once), f"{table}/checkpoint")
    run_until_caught_up(stream(), intake.make_intake(table, stops_once), f"{table}/checkpoint")
    assert len(seen) == 2 and seen[0] == seen[1]
    (source / "2.txt").write_text("c")
    run_until_caught_up(stream(), intake.make_intake(table), f"{table}/checkpoint")
    rows = intake.read_lines(spark, table).collect()
    assert sorted(r.line for r in rows) == sorted([*texts, "c"]) and len({r.line_id for r in rows}) == 6
    assert {r.as_of for r in rows} == {dt.date(2024, 5, 1), dt.date(2024, 5, 2)}
