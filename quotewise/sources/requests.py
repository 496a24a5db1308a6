"""Request-for-quote lines: lenient parsing, rejects and side flags.

Senders write one JSON object per line, with bare or quoted keys, single or
double quotes and numbers that are sometimes quoted.  The line is decoded by
Spark's JSON reader into an all-text struct (so a quoted number survives),
then each numeric field is checked and cast.  Every line gets either typed
request columns or a reject reason, in one pass; nothing is thrown.

A line id delivered twice is one request: both copies are identical, so the
duplicates are dropped after parsing, when the rows are narrow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotewise.functions.json_lines import is_one_object
from quotewise.functions.numbers import strict_double, strict_long
from quotewise.functions.periods import utc_date

# JSON keys of a request, as senders spell them.
REQUEST_KEYS = ["id", "instrumentId", "traderId", "entityId", "qty", "price", "side", "customerId"]
# Keys that must hold a number for the request to be usable.
REQUIRED_KEYS = ["traderId", "entityId", "qty", "price", "customerId"]

_CORRUPT = "_corrupt_record"
_TEXT_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in REQUEST_KEYS] + [T.StructField(_CORRUPT, T.StringType())]
)
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "columnNameOfCorruptRecord": _CORRUPT,
}

REQUEST_COLUMNS = [
    "line_id", "received_at", "as_of", "rfq_id", "security_id", "trader_id",
    "entity_id", "quantity", "price", "side", "customer_id",
]

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line and name why it is rejected (``reason`` null = accepted).

    Keeps the input columns and adds ``as_of`` (UTC date of ``received_at``
    when that column exists), the typed request columns and ``reason``.
    """
    line = F.col(line_col)
    j = F.from_json(line, _TEXT_SCHEMA, _JSON_OPTIONS)
    # The decoded struct comes out of a one-row generator: a later filter on
    # the reason cannot be pushed below it, so each line is decoded once
    # instead of once per field the filter reads.
    parsed = lines.select("*", F.inline(F.array(F.struct(j.alias("_j")))))

    def f(k: str) -> Column:
        return F.col(f"_j.{k}")

    malformed = (
        line.isNull()
        | (F.trim(line) == "")
        | ~is_one_object(line, _JSON_OPTIONS)
        | F.col("_j").isNull()
        | f(_CORRUPT).isNotNull()
    )
    missing = F.lit(False)
    for k in REQUIRED_KEYS:
        missing = missing | f(k).isNull()
    ints = {k: strict_long(f(k)) for k in ("traderId", "entityId", "qty", "customerId")}
    price = strict_double(f("price"))
    bad = price.isNull()
    for c in ints.values():
        bad = bad | c.isNull()

    reason = (
        F.when(malformed, F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(bad, F.lit(BAD_NUMBER))
    )
    extra = []
    if "received_at" in lines.columns:
        extra.append(utc_date(F.col("received_at")).alias("as_of"))
    return parsed.select(
        *[F.col(c) for c in lines.columns],
        *extra,
        f("id").alias("rfq_id"),
        f("instrumentId").alias("security_id"),
        ints["traderId"].alias("trader_id"),
        ints["entityId"].alias("entity_id"),
        ints["qty"].alias("quantity"),
        price.alias("price"),
        f("side").alias("side"),
        ints["customerId"].alias("customer_id"),
        reason.alias("reason"),
    )


def parse_requests(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Accepted requests, one row per distinct line id, typed."""
    c = classify_lines(lines, line_col)
    return c.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS).dropDuplicates(["line_id"])


def reject_requests(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Rejected lines, one row per distinct line id, raw text unchanged."""
    c = classify_lines(lines, line_col)
    return (
        c.where(F.col("reason").isNotNull())
        .select("line_id", "received_at", F.col(line_col).alias("line"), "reason")
        .dropDuplicates(["line_id"])
    )


def is_buy(side: Column) -> Column:
    """True exactly when the side text is 'B' (case and spaces matter)."""
    return side.eqNullSafe(F.lit("B"))


def is_sell(side: Column) -> Column:
    """True exactly when the side text is 'S'."""
    return side.eqNullSafe(F.lit("S"))


def side_flags(requests: DataFrame) -> DataFrame:
    """line_id, side and the buy/sell flags of parsed requests."""
    return requests.select("line_id", "side", is_buy(F.col("side")).alias("is_buy"), is_sell(F.col("side")).alias("is_sell"))
