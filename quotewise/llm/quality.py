"""Quality rules whose cutoffs carry a guarantee on good documents.

Each rule rejects documents in which a measure exceeds a cutoff.  Labelled
documents decide the cutoffs, per stratum (language): a cutoff is allowed only
if an exact binomial test shows that it rejects fewer good documents than the
limit.  The limit on all rules together is split evenly over the rules.  Tests
are corrected twice: the error level is divided by the number of strata and
rules, and a rule's cutoffs are tested from the loosest on, stopping at the
first that fails, which needs no further division.  With too few labels no
cutoff passes, and the rule rejects nothing in that stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewise.session import materialize

SHARES = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1)
PER_WORD = (4.0, 3.0, 2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1)
#: Measure and its candidate cutoffs, loosest first.
RULES: dict[str, tuple[float, ...]] = {
    "symbols_per_word": PER_WORD,
    "marks_per_word": PER_WORD,
    "capitals_share": SHARES,
    "duplicate_line_share": SHARES,
    "repeated_window_share": SHARES,
    "repeated_word_share": SHARES,
}


def text_measures(documents: DataFrame, *keep: str) -> DataFrame:
    """Counts of every whole text, and the rules' measures.

    Words are runs of characters other than ASCII white space; a null text has
    none.  ``n_repeat_words`` counts the words in windows of three words that
    occur twice or more in the text: windows are sorted with their positions,
    so equal ones are neighbours, and the time grows as n log n.
    """
    counted = (
        documents.select(*keep, F.coalesce(F.col("text"), F.lit("")).alias("_text"))
        .select(
            *keep,
            "_text",
            F.expr(r"filter(split(_text, '[\\x20\\x09-\\x0D]+'), w -> w <> '')").alias("_words"),
            F.expr(r"filter(split(_text, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')").alias("_lines"),
        )
        .select(
            *keep,
            "_lines",
            F.size("_words").cast("bigint").alias("n_words"),
            F.size(F.array_distinct("_words")).alias("_distinct"),
            _without("_text", " \t\n\u000b\u000c\r").alias("word_chars"),
            (F.char_length("_text") - _without("_text", "#*$%&|<>")).cast("bigint").alias("n_symbols"),
            (F.char_length("_text") - _without("_text", "!?#*$%&|<>=+_~^{}[]@/")).alias("_marks"),
            (F.char_length("_text") - _without("_text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")).alias("_capitals"),
            F.expr(
                "sort_array(transform(if(size(_words) < 3, CAST(array() AS array<int>), sequence(0, size(_words) - 3)),"
                " i -> named_struct('h', xxhash64(_words[i], _words[i + 1], _words[i + 2]), 'at', i)))"
            ).alias("_windows"),
        )
    )
    repeated = (
        "size(array_distinct(flatten(transform(filter(_windows, (w, i) ->"
        " coalesce(get(_windows, i - 1).h = w.h, false) OR coalesce(get(_windows, i + 1).h = w.h, false)),"
        " w -> array(w.at, w.at + 1, w.at + 2)))))"
    )
    words = F.greatest(F.col("n_words"), F.lit(1))
    return counted.select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(repeated).cast("bigint").alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
        "_distinct",
        "_marks",
        "_capitals",
    ).select(
        *keep,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("_marks") / words).alias("marks_per_word"),
        (F.col("_capitals") / F.greatest(F.col("word_chars"), F.lit(1))).alias("capitals_share"),
        (F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1))).alias("duplicate_line_share"),
        (F.col("n_repeat_words") / words).alias("repeated_window_share"),
        (1 - F.greatest(F.col("_distinct"), F.lit(1)) / words).alias("repeated_word_share"),
    )


def _without(text: str, chars: str) -> Column:
    """Length of the text once the characters are taken out."""
    return F.char_length(F.translate(F.col(text), chars, "")).cast("bigint")


def _tail(k: str, n: str, p: float) -> Column:
    """P(X <= k) for X binomial (n, p), summed term by term in logarithms;
    1 where k is above the mean, which no test at a useful level passes."""
    return F.expr(
        f"if({k} > {n} * {p}D, 1D, aggregate(if({k} < 1, CAST(array() AS array<bigint>), sequence(1L, {k})),"
        f" named_struct('term', {n} * ln(1 - {p}D), 'total', exp({n} * ln(1 - {p}D))),"
        f" (a, i) -> named_struct('term', a.term + ln(({n} - i + 1) / i) + ln({p}D / (1 - {p}D)),"
        f" 'total', a.total + exp(a.term + ln(({n} - i + 1) / i) + ln({p}D / (1 - {p}D)))), a -> a.total))"
    )


def certified_cutoffs(
    labelled: DataFrame,
    stratum: str,
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
    rules: dict[str, tuple[float, ...]] = RULES,
) -> DataFrame:
    """Per stratum the cutoff of each rule, one column per rule; null where
    none is allowed.  ``labelled`` has the measures and ``quality`` (1 good, 0
    bad).  Of the allowed cutoffs, the one that rejects the most bad documents
    net of good ones is kept, the loosest of equals."""
    good = F.count_if(F.col("quality") == 1)
    candidates = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(cutoff).alias("cutoff"),
            F.count_if((F.col(rule) > cutoff) & (F.col("quality") == 1)).alias("good_lost"),
            F.count_if((F.col(rule) > cutoff) & (F.col("quality") == 0)).alias("bad_caught"),
        )
        for rule, cutoffs in rules.items()
        for cutoff in cutoffs
    ]
    counts = labelled.groupBy(stratum).agg(good.alias("n_good"), F.array(*candidates).alias("c"))
    tested = counts.withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy())).select(stratum, "n_good", "strata", F.inline("c"))
    passes = _tail("good_lost", "n_good", max_false_rejection / len(rules)) <= error_level / (F.col("strata") * len(rules))
    loosest_first = Window.partitionBy(stratum, "rule").orderBy(F.desc("cutoff"))
    allowed = tested.withColumn("ok", F.min(passes.cast("int")).over(loosest_first)).where("ok = 1 AND bad_caught > good_lost")
    best = F.max_by("cutoff", F.struct(F.col("bad_caught") - F.col("good_lost"), F.col("cutoff")))
    chosen = allowed.groupBy(stratum, "rule").agg(best.alias("cutoff"))
    return chosen.groupBy(stratum).agg(*[F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(f"max_{r}") for r in rules])


def judge_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.05) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every document.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated windows.  ``kept``: not base_failed and beyond no cutoff.
    Unlabelled documents and null labels take no part in choosing cutoffs; a
    null stratum is a stratum.  An empty table gives an empty result.
    """
    measured = materialize(text_measures(documents.select("doc_id", "text", F.col(stratum).alias("_stratum")), "doc_id", "_stratum"))
    measured = measured.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    holdout = measured.where(~F.col("base_failed")).join(labels.select("doc_id", "quality").where("quality IS NOT NULL"), "doc_id")
    cutoffs = certified_cutoffs(holdout, "_stratum", max_false_rejection).withColumnRenamed("_stratum", "_of")
    beyond = F.lit(False)
    for rule in RULES:
        beyond = beyond | F.coalesce(F.col(rule) > F.col(f"max_{rule}"), F.lit(False))
    return (
        measured.join(cutoffs, F.col("_stratum").eqNullSafe(F.col("_of")), "left")
        .withColumn("kept", ~F.col("base_failed") & ~beyond)
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    )
