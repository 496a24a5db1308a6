"""Stream sources over stored tables.

Any streaming DataFrame with the right columns can feed the jobs (Kafka, a
socket, files).  ``table_stream`` reads a Parquet table as a file stream:
files already present form the first micro-batches and files added later
are picked up as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile()


def table_stream(spark: SparkSession, path: str, schema: StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet table at ``path`` (a directory or a single file) as a stream."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        # A file stream watches a directory; a one-name glob pins it to the file.
        return reader.option("basePath", parent).parquet(f"{parent}/{{{name}}}")
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, batch_fn, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop.

    The checkpoint records which input has been handled, so running again
    with the same checkpoint continues where the last run stopped.
    """
    query = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
