"""Static reference lists: counterparties and instruments.

Both lists arrive as CSV-like text.  The readers keep every listed row,
repeats included; deduplication, where a report needs it, is the report's
own decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A reference price is kept when it begins with a digit, and read as a
# number only when the whole text is a plain decimal.
_STARTS_WITH_DIGIT = r"^[0-9]"
_PLAIN_DECIMAL = r"^[0-9]+([.][0-9]*)?$"


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """A static list from its CSV files, which start with a header line.

    All fields are text, with their spaces.  Quoted fields may hold commas, line
    breaks and doubled quotes.
    """
    return spark.read.csv(path, header=True, inferSchema=False, multiLine=True, quote='"', escape='"')


def counterparty_pairs(counterparties: DataFrame) -> DataFrame:
    """(trader_id, entity_id) for every listed counterparty row."""
    return counterparties.select(
        F.col("trader_id").cast("bigint").alias("trader_id"),
        F.col("legal_entity_id").cast("bigint").alias("entity_id"),
    )


def valid_instruments(instruments: DataFrame) -> DataFrame:
    """(isin, price) of rows whose reference price starts with a digit.

    A stored header line, empty, signed, padded or 'n/a' prices are
    dropped; a kept price that is not a plain decimal (a decimal comma,
    say) gives price null.  ISIN text is kept exactly.
    """
    ref = F.col("ref_price")
    return instruments.where(ref.rlike(_STARTS_WITH_DIGIT)).select(
        F.col("isin"),
        F.when(ref.rlike(_PLAIN_DECIMAL), ref.try_cast("double")).alias("price"),
    )
