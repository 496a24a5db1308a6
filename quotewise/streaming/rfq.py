"""The live request jobs: ingest, enrich and publish, running counts.

Each micro-batch is handled with ``foreachBatch``.  Accepted requests and
rejected lines are appended to tables partitioned by arrival date and batch
(see ``streaming.tables``): a line id delivered twice, in one batch or two,
is stored once, and a batch run again after a restart replaces only its own
output.  Downstream steps then work only on what the batch newly stored, so
nothing is enriched, published or counted twice.  The as-of date of a
request is the UTC date of its arrival, never the wall clock.

Running counts (rejects per day and reason, requests per security and hour)
are recomputed from the stored rows for just the days the batch touched,
and written over those days' partitions: exact, whatever the delay of a
late line, with no unbounded streaming state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.periods import utc_date, utc_hour_start
from quotewise.operators.metrics import DEFAULT_LIQUIDITY_THRESHOLD, TradeHistory
from quotewise.plans.enrich import enrich_with_history
from quotewise.session import materialize
from quotewise.sinks.metadata import Publisher, metadata_json
from quotewise.sources.requests import REQUEST_COLUMNS, classify_lines, is_buy, is_sell
from quotewise.streaming.tables import DATE_PART, _writers, append_new_rows, table_exists

REJECT_COLUMNS = ["line_id", "received_at", "line", "reason"]

REJECT_COUNTS_SCHEMA = "as_of date, reason string, lines bigint"
HOURLY_COUNTS_SCHEMA = "window_start timestamp, security_id string, requests bigint, buys bigint, sells bigint"


@dataclass
class RfqTables:
    """Folders of the tables the request stream maintains."""

    root: str

    @property
    def requests(self) -> str:
        return f"{self.root}/requests"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def enriched(self) -> str:
        return f"{self.root}/enriched"

    @property
    def reject_counts(self) -> str:
        return f"{self.root}/reject_counts"

    @property
    def hourly_counts(self) -> str:
        return f"{self.root}/hourly_security_counts"


def ingest_batch(lines: DataFrame, batch_id: int, tables: RfqTables) -> tuple[DataFrame, DataFrame]:
    """Parse a batch of lines; store new accepted requests and new rejects.

    Returns the newly stored requests and rejects.
    """
    classified = classify_lines(lines).persist()
    try:
        accepted = append_new_rows(
            classified.where(F.col("reason").isNull()).select(*REQUEST_COLUMNS),
            tables.requests, key="line_id", date_col="received_at", batch_id=batch_id,
        )
        rejected = append_new_rows(
            classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS),
            tables.rejects, key="line_id", date_col="received_at", batch_id=batch_id,
        )
    finally:
        classified.unpersist()
    return accepted, rejected


def _touched_days(df: DataFrame) -> list:
    return [r[0] for r in df.select(utc_date(F.col("received_at"))).distinct().collect()]


def _overwrite_days(df: DataFrame, folder: str) -> None:
    (
        df.repartition(_writers(df), DATE_PART)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_PART)
        .parquet(folder)
    )


def reject_counts_for(spark: SparkSession, tables: RfqTables, days: list) -> DataFrame:
    stored = spark.read.parquet(tables.rejects).where(F.col(DATE_PART).isin(days))
    return stored.groupBy(utc_date(F.col("received_at")).alias("as_of"), "reason", DATE_PART).agg(F.count(F.lit(1)).alias("lines"))


def update_reject_counts(spark: SparkSession, new_rejects: DataFrame, tables: RfqTables) -> None:
    days = _touched_days(new_rejects)
    if days and table_exists(spark, tables.rejects):
        _overwrite_days(reject_counts_for(spark, tables, days), tables.reject_counts)


def hourly_counts_for(spark: SparkSession, tables: RfqTables, days: list) -> DataFrame:
    stored = spark.read.parquet(tables.requests).where(F.col(DATE_PART).isin(days) & F.col("security_id").isNotNull())
    return stored.groupBy(utc_hour_start(F.col("received_at")).alias("window_start"), "security_id", F.col(DATE_PART)).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_buy(F.col("side")), F.lit(1))).alias("buys"),
        F.count(F.when(is_sell(F.col("side")), F.lit(1))).alias("sells"),
    )


def update_hourly_counts(spark: SparkSession, new_requests: DataFrame, tables: RfqTables) -> None:
    days = _touched_days(new_requests)
    if days and table_exists(spark, tables.requests):
        _overwrite_days(hourly_counts_for(spark, tables, days), tables.hourly_counts)


def enrich_batch(
    new_requests: DataFrame,
    batch_id: int,
    history: TradeHistory,
    tables: RfqTables,
    publisher: Publisher | None,
    threshold: int,
) -> None:
    """Enrich the batch's new requests, store them and publish their JSON."""
    spark = new_requests.sparkSession
    # The stored batch spans one file per day; every metric group reads the
    # requests, so they are written once as a compact copy first.
    enriched = enrich_with_history(materialize(new_requests), history, liquidity_threshold=threshold)
    out = enriched.withColumn(DATE_PART, F.col("as_of")).withColumn("batch_id", F.lit(str(batch_id)))
    (
        out.repartition(_writers(out), DATE_PART)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_PART, "batch_id")
        .parquet(tables.enriched)
    )
    if publisher is not None and table_exists(spark, tables.enriched):
        stored = spark.read.parquet(tables.enriched).where(F.col("batch_id").cast("string") == str(batch_id))
        publisher(metadata_json(stored), batch_id)


def make_batch_handler(
    tables: RfqTables,
    history: TradeHistory | None = None,
    publisher: Publisher | None = None,
    threshold: int = DEFAULT_LIQUIDITY_THRESHOLD,
    counts: bool = True,
):
    """The ``foreachBatch`` function of the request stream."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        accepted, rejected = ingest_batch(lines, batch_id, tables)
        if counts:
            update_reject_counts(spark, rejected, tables)
            update_hourly_counts(spark, accepted, tables)
        if history is not None:
            enrich_batch(accepted, batch_id, history, tables, publisher, threshold)

    return handle
