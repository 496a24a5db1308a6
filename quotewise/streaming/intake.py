"""Taking in bare text lines, each with a lasting id and arrival time.

A live source of text has neither.  They are given once, when a micro-batch first
arrives, and stored with the lines before anything reads them.  A batch that runs
again, even on another day, finds its lines committed and passes the stored ones on.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.functions.periods import utc_date
from quotewise.operators.numbering import number_within_groups
from quotewise.streaming.commits import commit, read_commits

LINES_SCHEMA = "line_id BIGINT, received_at TIMESTAMP, as_of DATE, line STRING"
#: Ids of a batch start at its number times this.
BATCH_IDS = 10**12

Handler = Callable[[DataFrame, int], None]


def _name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _store(texts: DataFrame, table_dir: str, batch_id: int) -> str:
    placed = texts.select(F.col(texts.columns[0]).alias("line"), F.monotonically_increasing_id().alias("_place"))
    numbered = number_within_groups(placed, [], [F.col("_place")], name="_n")
    received = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    lines = numbered.select((F.lit(batch_id * BATCH_IDS) + F.col("_n")).alias("line_id"), received.alias("received_at"), utc_date(received).alias("as_of"), "line")
    folder = f"lines/{_name(batch_id)}-{uuid.uuid4().hex}"
    lines.write.parquet(f"{table_dir}/{folder}")
    return folder


def make_intake(table_dir: str, handler: Handler | None = None) -> Handler:
    """``foreachBatch`` function for a stream whose first column is the text.

    Lines go to the table at ``table_dir``, unchanged and in full, empty and equal
    ones too.  ``handler``, for example the live enrichment, then gets the stored
    ``line_id, received_at, line``; it runs again with the same rows if the job stops before the batch ends.
    """

    def handle(texts: DataFrame, batch_id: int) -> None:
        spark = texts.sparkSession
        stored = read_commits(spark, f"{table_dir}/commits").get(_name(batch_id))
        if stored is None:
            stored = {"folder": _store(texts, table_dir, batch_id)}
            commit(spark, f"{table_dir}/commits", _name(batch_id), stored)
        if handler:
            lines = spark.read.schema(LINES_SCHEMA).parquet(f"{table_dir}/{stored['folder']}")
            handler(lines.drop("as_of"), batch_id)

    return handle


def read_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """All lines taken in so far: ``line_id, received_at, as_of, line``."""
    folders = [f"{table_dir}/{record['folder']}" for record in read_commits(spark, f"{table_dir}/commits").values()]
    return spark.read.schema(LINES_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], LINES_SCHEMA)
