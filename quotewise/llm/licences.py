"""Recognising licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
the copyright holder.  All of that is taken out, and what remains is hashed
whole.  Known licences are hashed in the same way, and one join by digest finds
every copy without comparing texts.  A unit is a whole document or one of its
lines, so a licence is found both as a file of its own and as a notice in a
longer text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewise.llm.licence_texts import KNOWN_LICENCES

#: Spellings that count as equal, as patterns on lower-case text and what
#: replaces them: licence/license, -isation/-ization, favour/favor.
EQUIVALENT_SPELLINGS = {
    r"licenc(e|es|ed|ing)\b": "licens$1",
    r"\b(organi|authori|recogni)s(ation|ed)\b": "$1z$2",
    r"\b(fav|hon)our\b": "$1or",
}
#: What follows "copyright" where a wrapped sentence goes on, not a holder.
_RUNNING_ON = (
    r"[-,;.\"”]|[ \t]+(?:and|or|on|in|of|to|is|as|the|for|under|law|laws|licen[cs]es?|holders?|owners?|notices?|interests?|rights?|treaty|permission"
    r"|statements?|disclaimers?|status|material|protection|resulting|infringement|conditions)\b"
)


def canonical_lines(text: Column) -> Column:
    """The text's lines in lower case, without copyright lines and
    punctuation, with equivalent spellings made one; no empty lines."""
    out = F.regexp_replace(F.lower(text), rf"(?m)^[^\p{{L}}\n]*(?:copyright\b(?!{_RUNNING_ON})|all rights reserved\b).*$", "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, other in EQUIVALENT_SPELLINGS.items():
        out = F.regexp_replace(out, spelling, other)
    return F.filter(F.transform(F.split(out, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _whole(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence, text`` of the licences and notices that ship with this
    library; any table with these columns can take its place."""
    return spark.createDataFrame(list(KNOWN_LICENCES), "licence STRING, text STRING")


def find_licences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, licence, unit, n``: each licence found in a document, as what
    kind of unit (``document`` or ``line``) and how often.

    Null and empty texts, and texts of punctuation or copyright lines alone,
    match nothing.  A document that is one line counts as a document.  Of known
    texts with equal digests the first name counts.  Rows that repeat a doc_id
    are counted together.  An empty table on either side gives an empty result.
    """
    digests = (
        known.select("licence", canonical_lines(F.col("text")).alias("lines"))
        .where(F.size("lines") > 0)
        .groupBy(_whole(F.col("lines")).alias("digest"))
        .agg(F.min("licence").alias("licence"))
    )
    of_line = F.transform(F.col("lines"), lambda line: F.struct(F.lit("line").alias("unit"), F.sha2(line, 256).alias("digest")))
    of_document = F.array(F.struct(F.lit("document").alias("unit"), _whole(F.col("lines")).alias("digest")))
    units = (
        documents.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
        .where(F.size("lines") > 0)
        .select("doc_id", F.inline(F.when(F.size("lines") == 1, of_document).otherwise(F.concat(of_document, of_line))))
    )
    return units.join(digests, "digest").groupBy("doc_id", "licence", "unit").agg(F.count(F.lit(1)).alias("n"))
