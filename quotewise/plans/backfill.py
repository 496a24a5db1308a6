"""Backfill of enriched requests into a table partitioned by as-of day.

A request's statistics look back up to two years, so requests enriched a
quarter at a time would read and shuffle the same trades again for every
quarter.  All requests that a run still has to write are therefore enriched in
one pass and stored.  From there they go into the table in calendar chunks
(quarters by default); each chunk's days are written with dynamic partition
overwrite, so running a set of days again replaces exactly those days, and
running the whole backfill twice gives the same table.  A run records the
chunks it finished under its run id; resuming with the same run id neither
enriches nor writes them again, and an interrupted chunk is simply written
again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.operators.metrics import DEFAULT_LIQUIDITY_THRESHOLD, TradeHistory
from quotewise.plans.enrich import METRIC_COLUMNS, enrich_with_history
from quotewise.session import materialize
from quotewise.sources.requests import REQUEST_COLUMNS
from quotewise.streaming.tables import table_exists

ENRICHED_COLUMNS = REQUEST_COLUMNS + METRIC_COLUMNS


def backfill_enriched(
    requests: DataFrame,
    trades: DataFrame,
    successful: DataFrame,
    table_dir: str,
    days: list[str] | None = None,
    chunk: str = "quarter",
    run_id: str | None = None,
    liquidity_threshold: int = DEFAULT_LIQUIDITY_THRESHOLD,
) -> str:
    """Write enriched requests by as-of day; returns the run id.

    ``days`` limits the run to those as-of days (ISO dates); by default every
    day of ``requests`` is written.
    """
    spark = requests.sparkSession
    run_id = run_id or uuid.uuid4().hex
    progress = f"{table_dir}/_progress/run={run_id}"
    if days is not None:
        requests = requests.where(F.col("as_of").isin([F.lit(d).cast("date") for d in days]))
    requests = materialize(requests.withColumn("_chunk", F.trunc(F.col("as_of"), chunk)))

    done = set()
    if table_exists(spark, progress):
        done = {r.chunk for r in spark.read.parquet(progress).collect()}
    chunks = sorted(r._chunk for r in requests.select("_chunk").distinct().collect() if r._chunk is not None and r._chunk not in done)
    if not chunks:
        return run_id
    history = TradeHistory(trades, successful, materialize=True)
    enriched = enrich_with_history(requests.where(F.col("_chunk").isin(chunks)), history, liquidity_threshold)
    # A day's requests lie together, so that few tasks write files for it.
    enriched = materialize(enriched.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "as_of"))
    for c in chunks:
        (
            enriched.where(F.col("_chunk") == F.lit(c))
            .drop("_chunk")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("as_of")
            .parquet(f"{table_dir}/data")
        )
        spark.createDataFrame([(c,)], "chunk date").write.mode("append").parquet(progress)
    return run_id


def read_backfill(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/data").select(*ENRICHED_COLUMNS)
