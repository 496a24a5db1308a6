"""The corpus operators applied to the stored tables, one function each.

Every function takes the session and the folder of the tables, and returns one
row per document or page of the whole table unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.decontamination import find_leaks
from quotewise.llm.licences import find_licences, known_licences
from quotewise.llm.main_text import extract_main_text
from quotewise.llm.mixture import mix_sources
from quotewise.llm.near_duplicates import near_duplicate_classes
from quotewise.llm.quality import judge_quality
from quotewise.llm.secrets import scan_history, span_list
from quotewise.llm.sharding import interleaved_shards
from quotewise.llm.shingle_join import similar_documents
from quotewise.llm.token_shards import read_token_shards, stored_documents, write_token_shards
from quotewise.llm.toxicity import fit_toxicity, score_toxicity
from quotewise.llm.whitening import whiten
from quotewise.session import new_work_dir
from quotewise.sources.tables import read_table

TOXIC_SCORE = 0.3
#: Kinds of secrets with counts of their own.
COUNTED_SECRETS = ("assign", "access", "hex")


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in every document, on a new ledger.
    ``base_sha256`` is a digest of the places of the counted kinds."""
    found = scan_history(read_table(spark, tables_dir, "documents"), new_work_dir(spark, "secret-ledger"), ["doc_id"])

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in COUNTED_SECRETS],
        F.sha2(span_list(of_kinds(*COUNTED_SECRETS)), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document.  A quarter of the documents, by a hash of
    their id, is held out from learning."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(documents, labels.where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "n_restored"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences and licence notices, one row per document, licence and
    kind of unit."""
    return find_licences(read_table(spark, tables_dir, "documents"), known_licences(spark))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def token_id_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back
    from new shard files."""
    path = new_work_dir(spark, "token-shards")
    write_token_shards(read_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return stored_documents(read_token_shards(spark, path))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, one row per document and item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture takes."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "finish"
    )


def mixed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document.  Row counts decide, so documents have no
    fixed shard under another number of shards, and ``grown_shard`` is null."""
    return interleaved_shards(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every usable embedding after whitening."""
    return whiten(read_table(spark, tables_dir, "embeddings")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share most of their four-word shingles, as components."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
