"""Quality rules whose cut-offs come with a guarantee against rejecting good documents.

A rule rejects documents that exceed a cut-off in one measure, such as the
share of symbols.  For every language, settings of all rules together are put
in one order from lenient to strict, by the values that a third of the good
labelled documents reach.  The other labelled documents then test the settings
in that order: a setting is certified if the exact binomial probability of seeing so few good documents
rejected, were the true share at its limit, is small enough.  The first failure
ends the test, so the settings of a language need no correction for each other,
only the languages do.  Of the certified settings the one that best parts poor
from good documents is used; a language with too few labels has none, and its
documents pass.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import WORD_SEPARATORS, one_label_each, read, stored, words

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
#: Measures that the rules look at; larger is worse.
RULES = ("symbol_share", "duplicate_line_share", "repeated_word_share", "capital_share")
#: Settings in order: first all cut-offs at these multiples of the largest value of good documents,
MULTIPLES = (8.0, 4.0, 2.0, 1.4)
#: then at these quantiles of them.
QUANTILES = (1.0, 0.998, 0.995, 0.99, 0.98, 0.97, 0.95, 0.93)
#: Labelled documents that are equal in these count as copies of each other, and as one.
COPIES = ("n_words", "n_lines", "n_symbols", "n_dup_lines")


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_positions(windows: Column) -> Column:
    """Places of the window hashes that occur more than once, in order; ``windows`` is sorted (hash, place) pairs."""
    def twice(w: Column, i: Column) -> Column:
        same = [F.coalesce(F.get(windows, at)["hash"] == w["hash"], F.lit(False)) for at in (i - 1, i + 1)]
        return same[0] | same[1]

    return F.array_sort(F.transform(F.filter(windows, twice), lambda w: w["place"]))


def covered_words(places: Column) -> Column:
    """Words within windows of ``WINDOW`` words that start at the given places."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(places, start, lambda acc, p: F.struct(
        (acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n"), p.alias("last")), lambda acc: acc["n"])


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``lang`` and the counts and shares of each row's whole text.

    Null texts have no words and all shares 0.  Repeated rows are measured once
    each; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), body.alias("body"),
                       F.transform(words(F.col(text)), lambda w: F.xxhash64(w)).alias("words"))
    rows = rows.withColumn("windows", F.when(F.size("words") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))))
    lines = F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(WORD_SEPARATORS)) != "")
    rows = rows.withColumn("lines", lines)
    counted = rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("body", WORD_SEPARATORS, "")).cast("long").alias("word_chars"),
        count_of(F.col("body"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered_words(repeated_positions(F.col("sorted"))), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), count_of(F.col("body"), CAPITALS).alias("n_capitals"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return counted.withColumns({
        "symbol_share": share("n_symbols", "word_chars"), "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"), "capital_share": share("n_capitals", "word_chars")})


def _log_factorial(n: str) -> str:
    """SQL for the logarithm of n!, exact for small n and to twelve digits by Stirling's series beyond."""
    return (f"CASE WHEN {n} <= 20 THEN ln(factorial(CAST(least({n}, 20) AS INT))) ELSE ({n} + 0.5D) * ln({n}) - {n} "
            f"+ 0.5D * ln(2 * pi()) + 1 / (12D * {n}) - 1 / (360D * power({n}, 3)) + 1 / (1260D * power({n}, 5)) END")


def chance_of_so_few(rejected: str, good: str, limit: float) -> Column:
    """Exact probability of at most ``rejected`` among ``good`` documents if each is rejected with chance ``limit``.

    The terms fall off downwards from ``rejected``; those more than twelve
    deviations away are zero in double precision and left out.  At or above the
    expected number the probability is near or over one half, and 1 is returned.
    """
    k, n, p = rejected, good, f"{limit!r}D"
    first = (f"exp({_log_factorial(n)} - {_log_factorial(k)} - {_log_factorial(f'({n} - {k})')} "
             f"+ {k} * ln({p}) + ({n} - {k}) * ln(1 - {p}))")
    terms = (f"aggregate(sequence(0L, least({k}, CAST(64 + 12 * sqrt({n}) AS BIGINT))), "
             f"named_struct('term', 1D, 'total', 0D), (acc, j) -> named_struct("
             f"'term', acc.term * ({k} - j) * (1 - {p}) / (({n} - {k} + j + 1) * {p}), 'total', acc.total + acc.term), "
             f"acc -> acc.total)")
    return F.expr(f"CASE WHEN {k} >= {n} * {p} THEN 1D ELSE {first} * {terms} END")


def base_failed() -> Column:
    """Texts under 20 words, or with over 30% of their words in repeated windows, fail without regard to the rules."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def certified_cut_offs(measured: DataFrame, labels: DataFrame, false_rejections: float = 0.05,
                       error: float = 0.05) -> DataFrame:
    """(``lang``, ``rule``, ``cut_off``): the rules to apply.

    With a chance of at least 1 - ``error``, every language loses at most the
    share ``false_rejections`` of its good documents to all its rules.  Needs
    some 130 good labelled documents in each of four languages.  Documents that
    fail without regard to the rules play no part.
    """
    labelled = (measured.where(~base_failed()).join(one_label_each(labels, "quality"), "doc_id")
                .withColumn("part", F.pmod(F.xxhash64(*COPIES), F.lit(3))))
    cuts = (labelled.where("part = 0 AND label = 1").groupBy("lang")
            .agg(*(F.concat(F.array(*(F.max(r) * m for m in MULTIPLES)),
                            F.percentile_approx(r, list(QUANTILES), 10_000)).alias(f"{r}_cuts") for r in RULES)))

    def sparing(rule: str) -> Column:
        """How many settings spare a document: cut-offs fall, so it is spared by the first few and rejected by the rest."""
        return F.size(F.filter(f"{rule}_cuts", lambda cut: F.col(rule) <= cut))

    spared = F.least(*map(sparing, RULES))
    tested = (labelled.where("part > 0").join(F.broadcast(cuts), "lang").withColumn("spared", spared)
              .groupBy("lang", "label", *COPIES).agg(F.min("spared").alias("spared")))
    counts = tested.groupBy("lang").agg(
        F.sum("label").alias("good"), F.count_if(F.col("label") == 0).alias("poor"),
        F.array(*(F.struct(F.count_if((F.col("label") == 1) & (F.col("spared") <= k)).alias("good_rejected"),
                           F.count_if((F.col("label") == 0) & (F.col("spared") <= k)).alias("poor_rejected"))
                  for k in range(len(MULTIPLES) + len(QUANTILES)))).alias("settings"))
    languages = counts.agg(F.greatest(F.count("*"), F.lit(1)).alias("languages"))
    chance = chance_of_so_few("good_rejected", "good", false_rejections)
    failed = F.min(F.when(F.col("chance") > error / F.col("languages"), F.col("setting"))).over(Window.partitionBy("lang"))
    # A good document lost weighs as much as ten poor ones kept.
    gain = F.try_divide("poor_rejected", "poor") - 10 * F.col("good_rejected") / F.col("good")
    chosen = (counts.where("good > 0").select("lang", "good", "poor", F.posexplode("settings").alias("setting", "counts"))
              .select("lang", "good", "poor", "setting", "counts.*").join(F.broadcast(languages)).withColumn("chance", chance)
              .withColumn("failed", failed).where("failed IS NULL OR setting < failed")
              .withColumn("gain", gain).where("gain > 0")
              .groupBy("lang").agg(F.max_by("setting", F.struct("gain", -F.col("setting"))).alias("setting")))
    each = F.array(*(F.struct(F.lit(r).alias("rule"), F.get(f"{r}_cuts", F.col("setting")).alias("cut_off")) for r in RULES))
    return chosen.join(cuts, "lang").select("lang", F.inline(each))


def judge(measured: DataFrame, cut_offs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, ``broken_rules`` and ``kept``."""
    by_language = cut_offs.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cut_off"))).alias("cuts"))
    broken = F.filter(F.array(*(F.when(F.col(r) > F.col("cuts")[r], F.lit(r)) for r in RULES)), lambda r: r.isNotNull())
    return (measured.join(by_language, "lang", "left").withColumn("base_failed", base_failed())
            .withColumn("broken_rules", broken).withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .drop("cuts"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    measured = stored(measures(read(spark, tables_dir, "documents")), "quality-measures")
    judged = judge(measured, certified_cut_offs(measured, read(spark, tables_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "broken_rules")
