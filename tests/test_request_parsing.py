"""Lenient request lines: what is accepted, what is rejected and why.

All lines here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from quotewise.sources.requests import classify_lines, parse_requests, reject_requests, side_flags

BIG = 9223372036854775807  # 19 digits, beyond exact double range

LINES = [
    (1, "{'id': 'R1', 'instrumentId': 'XS1', 'traderId': %d, 'entityId': 2, 'qty': 500000, 'price': 101.5, 'side': 'B', 'customerId': 7}" % BIG),
    (2, '{"id": "R2", "instrumentId": "XS1", "traderId": 1, "entityId": 2, "qty": "550000", "price": " 92.778 ", "side": "S", "customerId": 7}'),
    (3, "{id:'R3', instrumentId:'XS1', traderId:1, entityId:2, qty:3, price:1, side:' B', customerId:7}"),
    (4, "{id:'R4', traderId:1, entityId:2, qty:3, price:1, side:B, customerId:7}"),
    (5, "{id: , instrumentId: , traderId: , entityId: , qty: , price: , side: , customerId:40017}"),
    (6, ""),
    (7, "   "),
    (8, "null"),
    (9, "ping"),
    (10, "{"),
    (11, "{'id': 'R11', 'traderId': 1, 'entityId': 2, 'qty': 3, 'price': 1.0, 'side': 'B'}"),
    (12, "{'id': 'R12', 'traderId': 1, 'entityId': 2, 'qty': '1.5', 'price': 1.0, 'customerId': 7}"),
    (13, "{'id': 'R13', 'traderId': 1, 'entityId': 2, 'qty': 9, 'price': 'abc', 'customerId': 7}"),
    (14, "{'id': 5, 'side': 1, 'traderId': 1, 'entityId': 2, 'qty': 10, 'price': 2, 'customerId': 7, 'qty': 11}"),
    (15, "{'id': 'R15', 'traderId': 1, 'entityId': 2, 'qty': 3, 'price': 1.0, 'customerId': null}"),
    (16, "{'id': 'R16', 'traderId': 1, 'entityId': 2, 'qty': 3, 'price': 1.0, 'customerId': 7, 'note': 'a long comment'}"),
    (17, "<rfq/>"),
    (18, "{'id': 'R1', 'instrumentId': 'XS1', 'traderId': 1, 'entityId': 2, 'qty': 5, 'price': 1, 'side': 'b', 'customerId': 7}"),
    (19, "{'id': 'R19', 'traderId': 1, 'entityId': 2, 'qty': 5, 'price': 1, 'customerId': 7} trailing"),
]
EXPECTED_REASON = {
    4: "malformed", 5: "malformed", 6: "malformed", 7: "malformed", 8: "malformed", 9: "malformed",
    10: "malformed", 11: "missing_field", 12: "bad_number", 13: "bad_number", 15: "missing_field", 17: "malformed",
    19: "malformed",
}


@pytest.fixture(scope="module")
def lines(spark):
    ts = dt.datetime(2024, 3, 13, 23, 30)
    rows = [(i, ts, text) for i, text in LINES] + [(1, ts, LINES[0][1])]  # line 1 delivered twice
    return spark.createDataFrame(rows, "line_id bigint, received_at timestamp, line string")


def test_every_line_is_accepted_or_rejected_once(lines):
    c = {r.line_id: r.reason for r in classify_lines(lines).collect()}
    assert {k: v for k, v in c.items() if v} == EXPECTED_REASON


def test_accepted_values(lines):
    got = {r.line_id: r for r in parse_requests(lines).collect()}
    assert set(got) == {i for i, _ in LINES} - set(EXPECTED_REASON)
    assert got[1].trader_id == BIG and got[1].price == 101.5 and got[1].as_of == dt.date(2024, 3, 13)
    assert (got[2].quantity, got[2].price) == (550000, 92.778)
    assert got[3].side == " B"
    assert (got[14].rfq_id, got[14].side, got[14].quantity) == ("5", "1", 11)
    assert got[16].customer_id == 7


def test_rejects_keep_raw_text(lines):
    rej = {r.line_id: (r.reason, r.line) for r in reject_requests(lines).collect()}
    assert rej[7] == ("malformed", "   ")
    assert set(rej) == set(EXPECTED_REASON)


def test_side_flags(lines):
    flags = {r.line_id: (r.is_buy, r.is_sell) for r in side_flags(parse_requests(lines)).collect()}
    assert flags[1] == (True, False)
    assert flags[2] == (False, True)
    assert flags[3] == (False, False)  # padded
    assert flags[14] == (False, False)  # digits
    assert flags[18] == (False, False)  # lower case
    assert flags[16] == (False, False)  # absent
