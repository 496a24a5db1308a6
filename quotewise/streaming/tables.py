"""Idempotent appends to tables partitioned by day and batch.

A streaming micro-batch (or a batch job run again after a stop) must not
store a key twice.  Rows are written under (day, batch) partitions with
dynamic partition overwrite, so rerunning a batch replaces exactly what it
wrote; before writing, keys already stored by other batches are removed with
an anti-join that reads only the key column of the day partitions the new
rows fall in (a live micro-batch touches one or two days).  Copies of a key
must share its date, which holds for repeated deliveries of the same line.
Each day of a batch is written by one task, so a batch adds one file per day
it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.periods import utc_date

DATE_PART = "part_date"
BATCH_PART = "batch_id"


def _writers(df: DataFrame) -> int:
    """Write tasks for a partitioned write: the shuffle partition count, given
    explicitly so adaptive execution does not fold all days into one task."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file or partition folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return False
    return any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(p))


def append_new_rows(rows: DataFrame, table_dir: str, key: str, date_col: str, batch_id: int | str) -> DataFrame:
    """Write the rows whose key is not yet stored; return them, read back.

    ``date_col`` (a date or timestamp, UTC) chooses the day partition.
    """
    spark = rows.sparkSession
    batch = str(batch_id)
    d = F.col(date_col)
    part = d if dict(rows.dtypes)[date_col] == "date" else utc_date(d)
    fresh = rows.withColumn(DATE_PART, part).dropDuplicates([key])
    if table_exists(spark, table_dir):
        dates = [r[0] for r in fresh.select(DATE_PART).distinct().collect()]
        stored = (
            spark.read.parquet(table_dir)
            .where(F.col(DATE_PART).isin(dates) & (F.col(BATCH_PART).cast("string") != batch))
            .select(key)
        )
        fresh = fresh.join(stored, key, "left_anti")
    out = fresh.withColumn(BATCH_PART, F.lit(batch))
    (
        out.repartition(_writers(out), DATE_PART)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DATE_PART, BATCH_PART)
        .parquet(table_dir)
    )
    return read_batch(spark, table_dir, batch, rows.schema)


def read_batch(spark: SparkSession, table_dir: str, batch_id: int | str, schema) -> DataFrame:
    """The rows one batch stored, with the input schema (empty when nothing
    has been stored yet)."""
    cols = [f.name for f in schema.fields]
    if not table_exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table_dir).where(F.col(BATCH_PART).cast("string") == str(batch_id)).select(*cols)


def read_rows(spark: SparkSession, table_dir: str, columns: list[str], schema=None) -> DataFrame:
    """All stored rows, partition columns dropped.  A table never written
    reads as empty when its ``schema`` is given."""
    if schema is not None and not table_exists(spark, table_dir):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.parquet(table_dir).select(*columns)
