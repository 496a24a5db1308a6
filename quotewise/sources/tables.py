"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a directory of files).  Readers select only the columns a job
needs, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_COLUMNS = [
    "trade_report_id", "trader_id", "entity_id", "msg_type", "previously_reported",
    "security_id", "security_id_source", "last_qty", "last_px", "trade_date",
    "transact_time", "no_sides", "side", "order_id", "currency", "customer_id",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def trade_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trade capture reports."""
    return read_table(spark, tables_dir, "trade_reports")


def successful_trade_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of trades that completed."""
    return read_table(spark, tables_dir, "successful_trade_reports")


def rfq_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw request lines with their arrival number and time."""
    return read_table(spark, tables_dir, "rfq_lines")


def trade_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON-lines trade report drops, one row per line."""
    return read_table(spark, tables_dir, "trade_report_lines")


def counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "counterparties")


def instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "instruments")


def replay_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "replay_commands")
