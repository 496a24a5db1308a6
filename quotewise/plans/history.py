"""Request history: append, search and replay.

The history is an append-only table of raw request lines, partitioned by
arrival date.  Appending is idempotent: a line id already stored (a repeated
delivery, or a batch run again after a stop) is not stored twice, and rows
already stored are never rewritten.  Repeated deliveries of a line share its
arrival time, so the check only reads the arrival-date partitions the new
lines fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.periods import utc_date
from quotewise.operators.numbering import number_within_groups
from quotewise.plans.enrich import enrich
from quotewise.sources.requests import REQUEST_COLUMNS, classify_lines
from quotewise.streaming.tables import append_new_rows, read_rows

HISTORY_COLUMNS = ["line_id", "received_at", "raw"]


def append_history(lines: DataFrame, history_dir: str, batch_id: int | str = 0) -> None:
    """Store every line id not yet in the history, raw text unchanged.

    ``batch_id`` names this append; running the same batch again replaces
    only what that batch stored.
    """
    rows = lines.select("line_id", "received_at", F.col("line").alias("raw"))
    append_new_rows(rows, history_dir, key="line_id", date_col="received_at", batch_id=batch_id)


def make_history_handler(history_dir: str):
    """``foreachBatch`` function appending each micro-batch of request lines
    to the history; with the stream's checkpoint, a restart stores no line
    twice and a re-run batch replaces only what it stored."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        append_history(lines, history_dir, batch_id=batch_id)

    return handle


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    return read_rows(spark, history_dir, HISTORY_COLUMNS, "line_id bigint, received_at timestamp, raw string")


def search_history(history: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Each customer's accepted requests numbered 1, 2, ... oldest first; only
    those of ``customers`` (a ``customer_id`` column) if given."""
    parsed = classify_lines(history, line_col="raw").where(F.col("reason").isNull())
    if customers is not None:
        parsed = parsed.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    one = parsed.select("customer_id", "line_id", "received_at", "raw").dropDuplicates(["line_id"])
    numbered = number_within_groups(one, ["customer_id"], [F.col("received_at"), F.col("line_id")], name="n")
    return numbered.select("customer_id", F.col("n").cast("int").alias("n"), "line_id", "raw")


def replay(commands: DataFrame, history: DataFrame, trades: DataFrame, successful: DataFrame, **enrich_args) -> DataFrame:
    """Replayed requests enriched as of their replay dates."""
    cmds = commands.where(F.col("customer_id").isNotNull() & (F.col("position") >= 1)).select(
        "command_id", "customer_id", "position", "issued_at"
    )
    numbered = search_history(history, cmds).select(F.col("customer_id").alias("_cust"), F.col("n").alias("_pos"), "line_id", "raw")
    chosen = cmds.join(numbered, (F.col("customer_id") == F.col("_cust")) & (F.col("position") == F.col("_pos")), "inner")
    parsed = classify_lines(chosen.select("command_id", "issued_at", "line_id", "raw"), line_col="raw")
    requests = parsed.select(
        "command_id",
        "line_id",
        utc_date(F.col("issued_at")).alias("as_of"),
        *[c for c in REQUEST_COLUMNS if c not in ("line_id", "received_at", "as_of")],
    )
    return enrich(requests, trades, successful, **enrich_args)
