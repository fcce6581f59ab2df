from __future__ import annotations

import random
from collections import Counter, defaultdict
from functools import cache
from math import exp, isclose, lgamma, log, log2, log10, pi

import numpy as np
import pytest

from ledgerline.llm import context_tree as ct
from tests.llm.conftest import ODD_ROWS, prose


def plain_bits(training, texts, depth):
    """Code length of each text, with every context of the tree in a dictionary."""
    counts = defaultdict(lambda: [0, 0])

    def steps(text):
        stream = b"\xff" * depth + text.lower() + b"\xff"
        for at in range(depth, len(stream)):
            for k in range(8):
                yield stream[at - depth:at], (k, stream[at] >> 8 - k), stream[at] >> 7 - k & 1

    children = defaultdict(set)
    for text in training:
        for context, node, bit in steps(text):
            for d in range(depth + 1):
                counts[context[depth - d:], node][bit] += 1
                if d:
                    children[context[depth - d + 1:], node].add(context[depth - d:])

    def own(context, node):
        a, b = counts.get((context, node), (0, 0))
        return lgamma(a + .5) + lgamma(b + .5) - lgamma(a + b + 1) - log(pi)

    @cache
    def longer(context, node):
        return sum(weighted(c, node) for c in children[context, node])

    @cache
    def weighted(context, node):
        if len(context) == depth:
            return own(context, node)
        high, low = sorted((own(context, node), longer(context, node)), reverse=True)
        return log(.5) + high + log(1 + exp(low - high))

    def chance(context, node, bit):
        total, rest, estimate = 0.0, 1.0, 0.5
        for d in range(depth + 1):
            short = context[depth - d:]
            a, b = counts.get((short, node), (0, 0))
            if a + b:
                estimate = ((b if bit else a) + .5) / (a + b + 1)
                share = 1.0 if d == depth else exp(own(short, node) - log(2) - weighted(short, node))
            else:
                share = 1.0
            total, rest = total + rest * share * estimate, rest * (1 - share)
        return total

    return [-sum(log2(chance(*step)) for step in steps(t)) for t in texts]


@pytest.mark.parametrize("depth, at_once", [(1, 1 << 22), (3, 50), (6, 1 << 22)])
def test_scores_equal_the_definition(spark, tmp_path, monkeypatch, depth, at_once):
    monkeypatch.setattr(ct, "BYTES_AT_ONCE", at_once)  # long texts are cut, but keep their contexts
    r = random.Random(depth)
    texts = [prose(i, r.randint(1, 25)).replace(" ", r.choice(" \n")) for i in range(25)] + ["", None, "Ab aB ab", "é 中 \U0001f600", " \t "]
    spark.createDataFrame([(i, t, i % 4 > 0, "extra") for i, t in enumerate(texts)], "doc_id long, text string, learn boolean, split string") \
        .repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    got = {row.doc_id: row for row in ct.text_scores(docs, ct.F.col("learn"), depth).collect()}
    known = [(t or "").encode() for t in texts]
    words = Counter(w for i, t in enumerate(known) if i % 4 for w in [*t.lower().split(), b""])
    for i, (text, bits) in enumerate(zip(known, plain_bits([t for i, t in enumerate(known) if i % 4], known, depth))):
        tokens = [*text.lower().split(), b""]
        base = sum(log10((words[w] + 1) / (words.total() + len(words) + 1)) for w in tokens)
        assert isclose(got[i].bits, bits, rel_tol=1e-6) and isclose(got[i].base_score, base, rel_tol=1e-9)
        assert tuple(got[i][3:7]) == (len(text), len(tokens), sum(w in words for w in tokens), words.total())


def test_odd_rows(odd_docs, no_docs):
    rows = ct.text_scores(odd_docs, ct.F.col("doc_id") % 2 == 0, 2).collect()
    assert len(rows) == len(ODD_ROWS) and all(row.bits > 0 for row in rows)
    empty = {row.bits for row in rows if not row.n_bytes}
    assert len(empty) == 1
    assert ct.text_scores(no_docs, ct.F.lit(True)).count() == 0
    untrained = ct.text_scores(odd_docs, ct.F.lit(False), 2).collect()
    assert all(isclose(row.bits, 8 * (row.n_bytes + 1)) for row in untrained)


def test_lookup_finds_every_key():
    r = np.random.default_rng(4)
    keys = np.unique(np.r_[r.integers(0, 1 << 56, 50_000), np.arange(3000) << 40])
    asked = r.permutation(np.r_[keys, keys])
    assert np.array_equal(ct.Lookup(keys, keys / 2)(asked), asked / 2)


def test_memory_follows_distinct_runs_not_rows():
    r = np.random.default_rng(5)
    known, total, most = [], 0, 0
    for _ in range(80):
        keys = np.unique(r.integers(0, 200_000, 100_000))
        known = ct.merged_counts([*known, (keys, np.ones(len(keys), np.int64))])
        total, most = total + len(keys), max(most, sum(len(k) for k, _ in known))
    assert most < 1_500_000 < total == sum(n.sum() for _, n in known)


def test_stretches_of_one_file_give_the_same_scores(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, prose(i, 40)) for i in range(600)], "doc_id long, text string").coalesce(1).write.parquet(path)
    sizes = []
    occurring = ct.occurring
    monkeypatch.setattr(ct, "occurring", lambda rows, *a: sizes.append(rows.select("split").distinct().count()) or occurring(rows, *a))

    def scores():
        rows = ct.text_scores(spark.read.parquet(path), ct.F.col("doc_id") % 3 > 0, 2).collect()
        return {row.doc_id: (row.bits, row.n_known, row.train_tokens, row.base_score) for row in rows}

    whole = scores()
    monkeypatch.setattr(ct, "SPLIT_BYTES", 20_000)
    cut = scores()
    assert sizes[1] > 4 * sizes[0] and len(cut) == 600
    assert all(got == pytest.approx(whole[i], rel=1e-6) for i, got in cut.items())
