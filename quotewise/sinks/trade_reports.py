"""Trade reports as 15-field FIX-style JSON lines in booking order.

Lines are numbered from 1 in ascending transaction time (nulls last), then
report id, then the resend flag, then the line itself, a total order, so the
numbering is repeatable.  Numbering uses the distributed numbering operator:
a range-partitioned sort, places within partitions and partition offsets,
never one task holding the whole table.  Reports move between tasks and to
disk as columns, a fraction of the size of their JSON lines, which are made
where they are written or returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.operators.numbering import number_within_groups

# FIX-style key and source column of each field, in output order.
REPORT_FIELDS = [
    ("TraderId", "trader_id"),
    ("EntityId", "entity_id"),
    ("MsgType", "msg_type"),
    ("TradeReportId", "trade_report_id"),
    ("PreviouslyReported", "previously_reported"),
    ("SecurityID", "security_id"),
    ("SecurityIdSource", "security_id_source"),
    ("LastQty", "last_qty"),
    ("LastPx", "last_px"),
    ("TradeDate", "trade_date"),
    ("TransactTime", "transact_time"),
    ("NoSides", "no_sides"),
    ("Side", "side"),
    ("OrderID", "order_id"),
    ("Currency", "currency"),
]


def report_json() -> Column:
    """The report as one JSON object, nulls written as null."""
    fields = []
    for key, col in REPORT_FIELDS:
        value = F.date_format(F.col(col), "yyyy-MM-dd") if col == "trade_date" else F.col(col)
        fields.append(value.alias(key))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def numbered_reports(trades: DataFrame) -> DataFrame:
    """The reports with ``pos``, their number in ascending transaction time."""
    order = [
        F.col("transact_time").asc_nulls_last(),
        F.col("trade_report_id").asc_nulls_last(),
        F.col("previously_reported").asc_nulls_last(),
        report_json(),
    ]
    columns = [c for _, c in REPORT_FIELDS]
    return number_within_groups(trades.select(*columns), [], order, name="pos").select("pos", *columns)


def export_reports(numbered: DataFrame, folder: str) -> None:
    """Write the JSON lines into ``folder``, ordered by ``pos`` across files."""
    ordered = numbered.repartitionByRange("pos").sortWithinPartitions("pos")
    ordered.select(report_json().alias("json")).write.mode("overwrite").text(folder)
