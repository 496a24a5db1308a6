"""Enriched requests as JSON objects under the published metadata names.

Each request becomes one JSON line.  Bias values are published as a number,
the sentinel -1 when there were no trades, or the text 'No Selling. Only
buying.' when there were only buys; a variant column lets one JSON field hold
either kind.  Nulls are written as null, never dropped.

A publisher is any callable ``(DataFrame, batch_id) -> None``; the default
writes JSON lines into a folder, one sub-folder per batch, replacing only
the batch being written.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Published key for each request and statistic column, in published order.
PUBLISHED_NAMES = [
    ("rfq_id", "id"),
    ("security_id", "instrumentId"),
    ("trader_id", "traderId"),
    ("entity_id", "entityId"),
    ("quantity", "qty"),
    ("price", "price"),
    ("side", "side"),
    ("customer_id", "customerId"),
    ("as_of", "asOf"),
    ("entity_trades_today", "tradesWithEntityToday"),
    ("entity_trades_week", "tradesWithEntityPastWeek"),
    ("entity_trades_year", "tradesWithEntityPastYear"),
    ("entity_volume_ytd", "volumeTradedYearToDate"),
    ("security_volume_year", "volumeTradedPastYearForThisEntity"),
    ("security_volume_month", "volumeTradedPastMonthForThisEntity"),
    ("security_volume_week", "volumeTradedPastWeekForThisEntity"),
    ("overall_volume_year", "overallVolumeTradedPastYear"),
    ("overall_volume_month", "overallVolumeTradedPastMonth"),
    ("overall_volume_week", "overallVolumeTradedPastWeek"),
    ("vwap_week", "AverageTradedPriceLastWeek"),
    ("bias_month", "tradeBiasPastMonth"),
    ("bias_week", "tradeBiasPastWeek"),
    ("success_pct", "userTradePercentage"),
    ("customer_success_pct", "customerTradePercentage"),
    ("liquidity_trades", "liquidityTrades"),
    ("is_liquid", "isLiquid"),
]

NO_TRADES_VALUE = "-1"
BUY_ONLY_TEXT = "No Selling. Only buying."

Publisher = Callable[[DataFrame, int], None]


def _published_bias(ratio: str, status: str) -> Column:
    return (
        F.when(F.col(status) == "no_trades", F.parse_json(F.lit(NO_TRADES_VALUE)))
        .when(F.col(status) == "buy_only", F.parse_json(F.lit(json.dumps(BUY_ONLY_TEXT))))
        .otherwise(F.col(ratio).cast("variant"))
    )


def metadata_json(enriched: DataFrame) -> DataFrame:
    """(line_id, as_of, json) for every enriched request."""
    fields = []
    for col, key in PUBLISHED_NAMES:
        if col == "bias_month":
            value = _published_bias("bias_month", "bias_month_status")
        elif col == "bias_week":
            value = _published_bias("bias_week", "bias_week_status")
        elif col == "as_of":
            value = F.date_format(F.col("as_of"), "yyyy-MM-dd")
        else:
            value = F.col(col)
        fields.append(value.alias(key))
    return enriched.select(
        "line_id", "as_of", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("json")
    )


def json_lines_publisher(folder: str) -> Publisher:
    """Write each batch's JSON lines under ``folder/batch_id=<id>``,
    replacing only that batch."""

    def publish(df: DataFrame, batch_id: int) -> None:
        df.select("json").write.mode("overwrite").text(f"{folder}/batch_id={batch_id}")

    return publish
