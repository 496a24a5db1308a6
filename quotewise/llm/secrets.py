"""Secret scanning of a history of texts through a ledger of scanned blobs.

Every version of every file is addressed by its content, so a text that occurs
at thousands of paths is one blob.  The ledger remembers which blob was scanned
with which version of which rule.  A run scans only the pairs it has not seen:
new blobs with all rules, and known blobs with new or changed rules.  Findings
are then joined back to every path that holds the blob.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotewise.session import materialize
from quotewise.streaming.tables import read_rows


@dataclass(frozen=True)
class SecretRule:
    """A pattern for one kind of secret.  A match counts when its group
    ``secret`` (0: the whole match) has ``min_chars`` characters or more."""

    kind: str
    pattern: str
    secret: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """Changes whenever the rule would find something else."""
        return hashlib.sha256(repr((self.kind, self.pattern, self.secret, self.min_chars)).encode()).hexdigest()[:16]


#: Findings of one start are listed in this order.
RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("forge_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
)

FINDINGS = "blob STRING, version STRING, kind STRING, rank INT, `start` BIGINT, `end` BIGINT"
SCANNED = "blob STRING, version STRING"


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Findings of ``blob, text, unseen`` (rule versions to apply), with spans
    in code points.  A span's start is the length of all that lies before it:
    the pieces between matches, from splitting the text, and the matches."""
    matched = blobs.select(
        "blob",
        "text",
        *[
            F.when(F.array_contains("unseen", r.version), F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))).alias(f"m{i}")
            for i, r in enumerate(rules)
        ],
    )
    any_match = F.lit(False)
    for i in range(len(rules)):
        any_match = any_match | (F.size(f"m{i}") > 0)

    def found(i: int, r: SecretRule) -> Column:
        some = F.size(f"m{i}") > 0
        secrets = F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.secret)) if r.secret else F.col(f"m{i}")
        return F.struct(
            F.lit(r.version).alias("version"),
            F.lit(r.kind).alias("kind"),
            F.lit(i).alias("rank"),
            F.lit(r.min_chars).alias("min_chars"),
            F.when(some, F.arrays_zip(F.split("text", r.pattern, -1).alias("gap"), F.col(f"m{i}").alias("match"), secrets.alias("secret"))).alias("parts"),
        )

    parts = (
        matched.where(any_match)
        .select("blob", F.inline(F.array(*[found(i, r) for i, r in enumerate(rules)])))
        .select("blob", "version", "kind", "rank", "min_chars", F.posexplode("parts").alias("at", "part"))
        .select(
            "blob", "version", "kind", "rank", "min_chars", "at",
            F.char_length("part.gap").alias("gap"),
            F.char_length("part.match").alias("length"),
            F.char_length("part.secret").alias("secret"),
        )
        # Rows that repeat bring the same text more than once.
        .dropDuplicates(["blob", "version", "at"])
    )
    so_far = Window.partitionBy("blob", "version").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce(F.col("length"), F.lit(0))).over(so_far)
    return (
        parts.withColumn("end", end)
        .where(F.col("secret") >= F.col("min_chars"))
        .select("blob", "version", "kind", "rank", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def scan_history(versions: DataFrame, ledger: str, keys: Sequence[str], rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Scan the blobs and rules that ``ledger`` lacks, add them to it, and
    return every row's findings: ``keys``, ``blob`` and ``spans``, an array of
    ``start, rank, kind, end`` in that order, empty where nothing was found.

    ``versions`` has a row per path and version with its ``text``; a null text
    counts as empty, and rows that repeat stay.  ``ledger`` is a folder; a new
    one starts a ledger.  Findings are stored before their pairs are marked as
    scanned, so a run that stops in between scans them again, and findings
    stored twice count once.  An empty table gives an empty result.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    row = F.xxhash64(*[F.col(k) for k in keys])
    paths = materialize(versions.select(*keys, F.sha2(text, 256).alias("blob"), row.alias("_row")))

    current = F.array(*[F.lit(r.version) for r in rules])
    seen = read_rows(spark, f"{ledger}/scanned", ["blob", "version"], _schema(SCANNED))
    seen = seen.where(F.array_contains(current, F.col("version"))).groupBy("blob").agg(F.collect_set("version").alias("seen"))
    pending = materialize(
        paths.groupBy("blob")
        .agg(F.min("_row").alias("_row"))
        .join(seen, "blob", "left")
        .select("blob", "_row", F.array_except(current, F.coalesce(F.col("seen"), F.array().cast("array<string>"))).alias("unseen"))
        .where(F.size("unseen") > 0)
    )
    texts = versions.select(F.sha2(text, 256).alias("blob"), row.alias("_row"), text.alias("text"))
    findings = _scan(texts.join(pending, ["blob", "_row"]), rules)
    findings.write.mode("append").parquet(f"{ledger}/findings")
    pending.select("blob", F.explode("unseen").alias("version")).write.mode("append").parquet(f"{ledger}/scanned")

    spans = (
        read_rows(spark, f"{ledger}/findings", ["blob", "version", "kind", "rank", "start", "end"], _schema(FINDINGS))
        .where(F.array_contains(current, F.col("version")))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return paths.drop("_row").join(spans, "blob", "left").select(*keys, "blob", F.coalesce("spans", none).alias("spans"))


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
