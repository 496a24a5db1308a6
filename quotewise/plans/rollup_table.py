"""The daily trade rollup kept as a table partitioned by trade date.

A refresh recomputes only the dates whose trades changed.  Changes are found
by comparing a per-date fingerprint (row count and an order-independent sum
of row hashes) of the current trades with the one stored at the last
refresh; only the changed dates are rolled up and their partitions
overwritten (dynamic partition overwrite).  Readers see only dates that have a
fingerprint, so dates with no trades left are gone though their files stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.operators.rollup import daily_rollup
from quotewise.session import materialize


def _fingerprints(trades: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in trades.columns])
    return (
        trades.where(F.col("trade_date").isNotNull())
        .groupBy("trade_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(row_hash.cast("decimal(38,0)")).alias("hash_sum"))
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def refresh_daily_rollup(trades: DataFrame, table_dir: str) -> DataFrame:
    """Bring the rollup table at ``table_dir`` up to date with ``trades``.

    Returns the per-date change list (trade_date, change) that was applied,
    where change is 'added', 'changed' or 'removed'.
    """
    spark = trades.sparkSession
    data_path, fp_path = f"{table_dir}/data", f"{table_dir}/fingerprints"
    new_fp = materialize(_fingerprints(trades))
    if _exists(spark, fp_path):
        old_fp = materialize(spark.read.parquet(fp_path))
    else:
        old_fp = spark.createDataFrame([], new_fp.schema)
    diff = new_fp.alias("n").join(old_fp.alias("o"), "trade_date", "full_outer").select(
        "trade_date",
        F.when(F.col("o.rows").isNull(), F.lit("added"))
        .when(F.col("n.rows").isNull(), F.lit("removed"))
        .when((F.col("n.rows") != F.col("o.rows")) | (F.col("n.hash_sum") != F.col("o.hash_sum")), F.lit("changed"))
        .alias("change"),
    ).where(F.col("change").isNotNull())
    changes = materialize(diff)

    touched = changes.where(F.col("change") != "removed").select("trade_date")
    # The full rollup is stored (exact notional, priced volume, side row
    # counts), so enrichment can run from this table; the published view
    # selects its columns.
    rolled = daily_rollup(trades.join(F.broadcast(touched), "trade_date", "left_semi"))
    # One writer per date keeps one file per partition instead of one per
    # task and date.
    (
        rolled.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "trade_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trade_date")
        .parquet(data_path)
    )
    new_fp.write.mode("overwrite").parquet(fp_path)
    return changes


def read_daily_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    rolled = spark.read.parquet(f"{table_dir}/data")
    current = spark.read.parquet(f"{table_dir}/fingerprints").select("trade_date")
    return rolled.join(current, "trade_date", "left_semi").select(*rolled.columns)
