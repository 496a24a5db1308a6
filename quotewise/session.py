"""Session helpers: where jobs keep their checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When a local session has none, a private folder is made once and registered
    as the session's checkpoint directory.  On a cluster that is an error, since
    executors do not see each other's folders.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"Set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="quotewise-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Used for intermediate tables that several branches of one plan read
    (request parses, trade rollups): they are computed once, the written
    copy survives the loss of the executors that made it, and readers get
    Parquet column pruning and filter pushdown.  (An RDD checkpoint would
    compute an uncached input twice and read back without pruning.)
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)
