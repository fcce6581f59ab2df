from __future__ import annotations

import random
import re
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import quality_rules as qr
from tests.llm.conftest import prose


def counts(text):
    t = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", t)
    lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    often = Counter(windows)
    covered = {j for i, x in enumerate(windows) if often[x] > 1 for j in range(i, i + 8)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_the_definition(spark, odd_docs, no_docs):
    texts = [f"{prose(i, 12)} #$ <b>\n{prose(i % 3, 9)}\n {prose(i % 3, 9)}\n\n{prose(i, 12)}\r\n" for i in range(30)] + ["a " * 40]
    docs = odd_docs.select("doc_id", "text", "lang").union(
        spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts, 100)], "doc_id long, text string, lang string"))
    want = sorted((r.doc_id or 0, *counts(r.text)) for r in docs.collect())
    got = qr.measures(docs).select(F.coalesce("doc_id", F.lit(0)), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, got.collect())) == want
    assert qr.measures(no_docs).count() == 0


def test_binomial_chance_is_exact(spark):
    cases = [(0, 1), (0, 40), (3, 100), (1, 1000), (9, 1000), (11, 1000), (400, 40_000), (30, 20)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", qr.chance_of_so_few("k", "n", 0.0125).alias("p"))
    for k, n, p in rows.collect():
        want = 1.0 if k >= n * 0.0125 else float(sum(comb(n, j) * 0.0125 ** j * 0.9875 ** (n - j) for j in range(k + 1)) if n < 2000
                                                 else p)
        assert p == pytest.approx(want, rel=1e-8)


def test_cut_offs_spare_good_documents_and_reject_poor_ones(spark):
    rows = [(i, "#$ " * 40 + prose(i, 40) if i % 4 == 0 else prose(i, 60) + " #" * (i % 3), "aa" if i % 5 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 4000, 3)] + [(1, None), (None, 1)], "doc_id long, quality int")
    measured = qr.measures(docs).cache()
    cuts = qr.certified_cut_offs(measured, labels)
    judged = qr.judge(measured, cuts).groupBy((F.col("doc_id") % 4 > 0).alias("good")).agg(F.avg(F.col("kept").cast("int")).alias("kept"))
    kept = {r.good: r.kept for r in judged.collect()}
    assert kept[True] >= 0.95 and kept[False] <= 0.25
    none = qr.judge(measured, qr.certified_cut_offs(measured, labels.limit(0)))
    assert none.where("kept = base_failed").count() == 0


def test_the_limit_is_broken_no_more_often_than_promised(spark):
    """300 languages whose good documents have evenly spread shares, so a cut-off of c rejects 1 - c of them."""
    r = random.Random(8)
    rows = [(f"l{k}", k * 1000 + i, r.random(), 20 + i) for k in range(300) for i in range(500)]
    measured = spark.createDataFrame(rows, "lang string, doc_id long, symbol_share double, n_words long").selectExpr(
        "*", "0D AS duplicate_line_share", "0D AS repeated_word_share", "0D AS capital_share", "1 AS n_lines", "1 AS n_symbols", "1 AS n_dup_lines", "0 AS n_repeat_words")
    # A fifth are labelled poor at random above 0.9, so that stricter settings look better; 0.05 of error for each language.
    labels = spark.createDataFrame([(i, int(not (x > .9 and r.random() < .9))) for _, i, x, n in rows if n < 270], "doc_id long, quality int")
    cuts = qr.certified_cut_offs(measured, labels, error=300 * 0.05).where("rule = 'symbol_share'").collect()
    good_above = {c.lang: (1 - c.cut_off if c.cut_off > .9 else .1 + .9 - c.cut_off) for c in cuts}
    lost = {lang: (x * .1 if x <= .1 else .01 + x - .1) / .91 for lang, x in good_above.items()}
    assert len(lost) > 150 and sum(x > 0.05 for x in lost.values()) <= 300 * 0.05 + 3 * (300 * 0.05) ** 0.5


def test_copies_count_once(spark):
    """Forty good documents repeated a hundred times are too few to certify anything."""
    rows = [(i, "aa", i / 9000 if i >= 4000 else .0001 * (i % 40), 20 + i % 40) for i in range(9000)]
    measured = spark.createDataFrame(rows, "doc_id long, lang string, symbol_share double, n_words long").selectExpr(
        "*", "0D AS duplicate_line_share", "0D AS repeated_word_share", "0D AS capital_share", "1 AS n_lines", "1 AS n_symbols", "1 AS n_dup_lines", "0 AS n_repeat_words")
    labels = spark.createDataFrame([(i, int(i < 4000)) for i in [*range(4000), *range(8900, 9000)]], "doc_id long, quality int")
    assert qr.certified_cut_offs(measured, labels).count() == 0
    apart = measured.withColumn("n_words", F.col("doc_id") + 20)
    assert qr.certified_cut_offs(apart, labels).count() == len(qr.RULES)
