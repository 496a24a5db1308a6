"""Loading raw trade report drops into typed trades.

Batch: every drop file not yet loaded is parsed; typed trades and
quarantined lines are written into tables partitioned by file, with dynamic
partition overwrite, and the file is then recorded in a manifest.  A rerun
skips recorded files, and a file whose load was interrupted before it was
recorded is simply written again over its own partitions: no row twice.

Stream: lines are appended batch by batch into tables partitioned by the
micro-batch id; the streaming checkpoint says which lines were handled and a
re-run batch overwrites only its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.sources.trade_lines import BLANK, LOADED, QUARANTINED, TRADE_SCAN_COLUMNS, classify_trade_lines
from quotewise.streaming.tables import table_exists

QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line"]


def _write_parts(df: DataFrame, folder: str, part: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(folder)


def load_trade_drops(lines: DataFrame, table_dir: str) -> None:
    """Load every drop file of ``lines`` that the manifest does not list."""
    spark = lines.sparkSession
    manifest = f"{table_dir}/loaded_files"
    if table_exists(spark, manifest):
        lines = lines.join(spark.read.parquet(manifest).select("file_name"), "file_name", "left_anti")
    classified = classify_trade_lines(lines).persist()
    try:
        _write_parts(classified.where(F.col("outcome") == LOADED).select(*TRADE_SCAN_COLUMNS, "file_name"), f"{table_dir}/trades", "file_name")
        _write_parts(classified.where(F.col("outcome") == QUARANTINED).select(*QUARANTINE_COLUMNS), f"{table_dir}/quarantine", "file_name")
        files = classified.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"), F.current_timestamp().alias("loaded_at"))
        files.write.mode("append").parquet(manifest)
    finally:
        classified.unpersist()


TRADES_SCHEMA = (
    "line_id bigint, trader_id bigint, entity_id bigint, security_id string, last_qty bigint, "
    "last_px double, trade_date date, currency string, customer_id bigint, side bigint"
)
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def read_loaded_trades(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/trades"
    if not table_exists(spark, path):
        return spark.createDataFrame([], TRADES_SCHEMA)
    return spark.read.parquet(path).select(*TRADE_SCAN_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/quarantine"
    if not table_exists(spark, path):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.parquet(path).select(*QUARANTINE_COLUMNS)


def make_stream_loader(table_dir: str):
    """``foreachBatch`` function appending a batch's trades and quarantine."""

    def handle(lines: DataFrame, batch_id: int) -> None:
        classified = classify_trade_lines(lines).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            _write_parts(classified.where(F.col("outcome") == LOADED).select(*TRADE_SCAN_COLUMNS, "batch_id"), f"{table_dir}/trades", "batch_id")
            _write_parts(classified.where(F.col("outcome") == QUARANTINED).select(*QUARANTINE_COLUMNS, "batch_id"), f"{table_dir}/quarantine", "batch_id")
        finally:
            classified.unpersist()

    return handle


def trade_feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per drop file: lines, blank, loaded, quarantined, loaded rows without a
    customer or a readable trade date, and the last line number."""
    c = classify_trade_lines(lines)
    o = F.col("outcome")
    loaded = o == LOADED
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(o == BLANK, F.lit(1))).alias("blank"),
        F.count(F.when(loaded, F.lit(1))).alias("loaded"),
        F.count(F.when(o == QUARANTINED, F.lit(1))).alias("quarantined"),
        F.count(F.when(loaded & F.col("customer_id").isNull(), F.lit(1))).alias("no_customer"),
        F.count(F.when(loaded & F.col("trade_date").isNull(), F.lit(1))).alias("bad_date"),
        F.max("line_no").cast("int").alias("max_line_no"),
    )
