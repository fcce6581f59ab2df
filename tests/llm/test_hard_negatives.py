from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ledgerline.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain_negatives(rows):
    """The definition, with every score computed; rows are (id, label, vector)."""
    sound = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in (i for i in sound if i % 10 == 0):
        scores = sorted(((-sum(x * y for x, y in zip(sound[a][1], v)), i) for i, (_, v) in sound.items()))
        same = [(-s, i) for s, i in scores if sound[i][0] == sound[a][0] and i != a][:5]
        for positive, p in same:
            hard = [(-s, i) for s, i in scores if sound[i][0] != sound[a][0] and 80 * positive <= -100 * s <= 100 * positive]
            out |= {(a, p, rank, i, positive, s) for rank, (s, i) in enumerate(hard[:5], 1)}
    return out


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(11)
    middles = r.normal(size=(6, 8))
    rows = [(i, int(r.integers(0, 4)), [float(np.float32(x)) for x in middles[i % 6] + r.normal(size=8) * .2]) for i in range(400)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(40)]  # ties
    rows += [(2000, None, rows[1][2]), (2010, 1, None), (2020, 1, [None] * 8), (2030, 1, [math.inf] * 8),
             (2040, 1, [math.nan] * 8), (None, 1, rows[1][2]), (2050, 1, [0.5, 0.25]), (2060, 2, [0.0] * 8)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("anchors_at_once, candidates_at_once", [(1024, 8192), (7, 50)])
def test_negatives_equal_the_definition(spark, vectors, monkeypatch, anchors_at_once, candidates_at_once):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", anchors_at_once)
    monkeypatch.setattr(hn, "CANDIDATES_AT_ONCE", candidates_at_once)
    table = spark.createDataFrame([(*row, "extra") for row in vectors + vectors[:50]], SCHEMA)
    got = [tuple(row) for row in hn.hard_negatives(table, hn.F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(vectors)
    assert hn.hard_negatives(table.where("vec_id < 0"), hn.F.col("vec_id") % 10 == 0).count() == 0


def test_bounds_hold_and_spare_scores():
    """Tight clusters: most rows outside a window are told by their bounds alone."""
    r = np.random.default_rng(2)
    middles = r.normal(size=(5, 16)) * 10
    anchors, rows = (np.repeat(middles, n, axis=0) + r.normal(size=(5 * n, 16)) * .01 for n in (8, 100))
    tree = hn.spanning_tree(anchors)
    assert sorted(a for a, *_ in tree) == list(range(40))
    exact, scored = anchors @ rows.T, 0
    for at, chosen, scores in hn.bounded_scores(anchors, tree, rows, lambda a: np.ones(500, bool),
                                                lambda a: exact[a].max() - 10, lambda a: np.inf):
        assert set(np.flatnonzero(exact[at] >= exact[at].max() - 10)) <= set(chosen)
        assert np.allclose(scores, exact[at, chosen])
        scored += len(chosen)
    assert scored < exact.size / 2
