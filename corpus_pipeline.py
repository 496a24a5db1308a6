"""From raw documents to token shards: the stages that prepare a corpus.

Each stage reads what the one before it kept, as a stored table, and returns
documents with the columns it was given; the last one returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotewise.llm.decontamination import without_leaks
from quotewise.llm.mixture import mixed_documents
from quotewise.llm.near_duplicates import first_of_each_class
from quotewise.llm.queries import tokenizer_file
from quotewise.llm.token_shards import read_token_shards, stored_documents, write_token_shards
from quotewise.llm.toxicity import without_toxic
from quotewise.session import materialize, new_work_dir
from quotewise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, accepts."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return first_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source mixture takes them."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token shards of the mixture, and what they hold of each document."""
    path = new_work_dir(spark, "token-shards")
    write_token_shards(docs, path, tokenizer_file())
    return stored_documents(read_token_shards(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixture", mix),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
