"""Period edges: invented trades around one as-of date, expected values
computed by hand.  Quantities are powers of two, so a wrong sum shows which
trade caused it."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from quotewise.plans.enrich import enrich

AS_OF = dt.date(2024, 3, 13)  # a Wednesday

# (trader, entity, customer, security, date, qty, px, side, successful) — made up for the test
TRADES = [
    (1, 10, 100, "AAA", "2022-12-31", 1, 100.0, 1, True),
    (1, 10, 100, "AAA", "2023-01-01", 2, 100.0, 1, True),
    (1, 10, 100, "AAA", "2023-03-13", 4, 100.0, 1, True),
    (1, 10, 100, "AAA", "2023-03-14", 8, 100.0, 2, True),
    (1, 10, 100, "AAA", "2023-12-31", 16, 100.0, 1, False),
    (1, 10, 100, "AAA", "2024-01-01", 32, 100.0, 1, True),
    (1, 10, 100, "AAA", "2024-02-01", 64, 100.0, 2, True),
    (1, 10, 100, "AAA", "2024-02-29", 128, 100.0, 1, True),
    (1, 10, 100, "AAA", "2024-03-03", 256, 100.0, 1, True),
    (1, 10, 100, "AAA", "2024-03-04", 512, 100.0, 1, True),
    (1, 10, 100, "AAA", "2024-03-10", 1024, 103.0, 2, True),
    (2, 10, 100, "AAA", "2024-03-06", 2048, 101.0, 1, True),
    (3, 20, 200, "AAA", "2024-03-07", 4096, 102.0, 2, True),
    (1, 10, 100, "AAA", "2024-03-13", 8192, 100.0, 1, True),
    (1, 10, 100, "AAA", "2024-03-14", 16384, 100.0, 1, True),
    (1, 10, 100, "BBB", "2024-03-08", 32768, 50.0, 1, False),
    (1, 10, 100, "BBB", "2024-03-13", 65536, 60.0, 2, True),
]

REQUESTS = {"q1": (1, 10, 100, "AAA"), "q2": (2, 10, 100, "AAA"), "q3": (3, 20, 200, "AAA"), "q4": (1, 10, 100, "BBB"), "q5": (9, 90, 900, "ZZZ")}

EXPECTED = {
    "entity_trades_today": [1, 1, 0, 1, 0],
    "entity_trades_week": [2, 2, 1, 2, 0],
    "entity_trades_year": [10, 10, 1, 2, 0],
    "entity_volume_ytd": [12256, 12256, 4096, 98304, 0],
    "security_volume_year": [30, 30, 0, 0, 0],
    "security_volume_month": [192, 192, 0, 0, 0],
    "security_volume_week": [3584, 3584, 4096, 32768, 0],
    "overall_volume_year": [30, 0, 0, 30, 0],
    "overall_volume_month": [192, 0, 0, 192, 0],
    "overall_volume_week": [34304, 2048, 4096, 34304, 0],
    "vwap_week": [101.733333, 101.733333, 101.733333, 50.0, 0.0],
    "bias_month": [2.0, None, None, None, None],
    "bias_month_status": ["two_sided", "no_trades", "no_trades", "no_trades", "no_trades"],
    "bias_week": [0.5, None, 0.0, None, None],
    "bias_week_status": ["two_sided", "buy_only", "sell_only", "no_trades", "no_trades"],
    "success_pct": [88.235294] * 5,
    "customer_success_pct": [81.25, 6.25, 100.0, 81.25, None],
    "liquidity_trades": [3, 3, 3, 1, 0],
    "is_liquid": [True, True, True, False, False],
}

TRADE_SCHEMA = (
    "trader_id bigint, entity_id bigint, customer_id bigint, security_id string, trade_date date, "
    "last_qty bigint, last_px double, side bigint"
)


@pytest.fixture(scope="module")
def enriched(spark):
    rows = [(t, e, c, s, dt.date.fromisoformat(d), q, p, sd) for t, e, c, s, d, q, p, sd, _ in TRADES]
    ok = [(t, e, c, s, dt.date.fromisoformat(d), q, p, sd) for t, e, c, s, d, q, p, sd, good in TRADES if good]
    trades = spark.createDataFrame(rows, TRADE_SCHEMA)
    successful = spark.createDataFrame(ok, TRADE_SCHEMA)
    # q1 twice: duplicate requests keep both rows with identical values
    req_rows = [(name, t, e, c, s, AS_OF) for name, (t, e, c, s) in REQUESTS.items()] + [("q1dup", 1, 10, 100, "AAA", AS_OF)]
    requests = spark.createDataFrame(req_rows, "rfq_id string, trader_id bigint, entity_id bigint, customer_id bigint, security_id string, as_of date")
    return {r.rfq_id: r for r in enrich(requests, trades, successful).collect()}


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_boundary_values(enriched, column):
    for i, name in enumerate(REQUESTS):
        got, want = getattr(enriched[name], column), EXPECTED[column][i]
        if isinstance(want, float):
            assert got is not None and math.isclose(got, want, abs_tol=1e-6), (name, column, got, want)
        else:
            assert got == want, (name, column, got, want)


def test_duplicate_requests_keep_their_rows(enriched):
    assert enriched["q1dup"].asDict() | {"rfq_id": "q1"} == enriched["q1"].asDict()


@pytest.mark.parametrize(
    "as_of, year, month, week",
    [
        ("2024-03-11", 30, 192, 3584),  # Monday: previous week is 4-10 March
        ("2024-03-10", 30, 192, 384),  # Sunday: previous week is 26 Feb - 3 Mar
        ("2024-01-01", 30, 16, 16),  # 1 January: previous year is 2023
        ("2024-02-29", 30, 32, 0),  # 29 February: previous month is January
    ],
)
def test_calendar_edges(spark, as_of, year, month, week):
    rows = [(t, e, c, s, dt.date.fromisoformat(d), q, p, sd) for t, e, c, s, d, q, p, sd, _ in TRADES]
    trades = spark.createDataFrame(rows, TRADE_SCHEMA)
    requests = spark.createDataFrame(
        [("q", 1, 10, 100, "AAA", dt.date.fromisoformat(as_of))],
        "rfq_id string, trader_id bigint, entity_id bigint, customer_id bigint, security_id string, as_of date",
    )
    r = enrich(requests, trades, trades).first()
    assert (r.security_volume_year, r.security_volume_month, r.security_volume_week) == (year, month, week)


@pytest.mark.parametrize("since, q1_volume", [("2024-03-01", 256 + 512 + 1024 + 2048 + 8192), ("2024-04-01", 0), (None, 12256)])
def test_year_to_date_start_can_be_moved(spark, since, q1_volume):
    rows = [(t, e, c, s, dt.date.fromisoformat(d), q, p, sd) for t, e, c, s, d, q, p, sd, _ in TRADES]
    trades = spark.createDataFrame(rows, TRADE_SCHEMA)
    requests = spark.createDataFrame(
        [("q1", 1, 10, 100, "AAA", AS_OF)],
        "rfq_id string, trader_id bigint, entity_id bigint, customer_id bigint, security_id string, as_of date",
    )
    assert enrich(requests, trades, trades, since=since).first().entity_volume_ytd == q1_volume


@pytest.mark.parametrize("threshold, liquid", [(1, [True, True, True, True, False]), (4, [False] * 5)])
def test_liquidity_threshold(spark, threshold, liquid):
    rows = [(t, e, c, s, dt.date.fromisoformat(d), q, p, sd) for t, e, c, s, d, q, p, sd, good in TRADES if good]
    ok = spark.createDataFrame(rows, TRADE_SCHEMA)
    requests = spark.createDataFrame(
        [(name, t, e, c, s, AS_OF) for name, (t, e, c, s) in REQUESTS.items()],
        "rfq_id string, trader_id bigint, entity_id bigint, customer_id bigint, security_id string, as_of date",
    )
    got = {r.rfq_id: r.is_liquid for r in enrich(requests, ok, ok, liquidity_threshold=threshold).collect()}
    assert [got[n] for n in REQUESTS] == liquid
