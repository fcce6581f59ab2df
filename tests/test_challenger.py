"""The tree challenger against walking its trees by hand, and the outcomes that it foretells."""

from __future__ import annotations

import os
import re
from math import exp

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from ledgerline.operators.stored_pipelines import store_pipeline
from ledgerline.plans import credit_challenger as cc


def walk(node, x):
    """Prediction of one stored tree for the inputs ``x``, from its description as text."""
    lines = [line.strip() for line in node.toDebugString.splitlines()[1:]]

    def at(i):
        if lines[i].startswith("Predict:"):
            return float(lines[i].split()[1]), i + 1
        feature, value = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", lines[i]).groups()
        left, after = at(i + 1)
        right, end = at(after + 1)  # skips the line "Else"
        return (left if x[int(feature)] <= float(value) else right), end

    return at(0)[0]


def test_stored_trees_score_as_walked_by_hand(spark, work_dir):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, (400, 2)).astype(float)
    rows = [(int(i), *map(float, v), int(v[0] > 4) ^ int(rng.random() < .1)) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "id long, a double, b double, late int")
    store_pipeline(spark, cc.train_trees(table, ["a", "b"], "late", trees=5, depth=3), "v1", ["a", "b"], work_dir)
    got = {r.id: r.probability_one for r in cc.score_with_trees(table, work_dir).collect()}
    boosted = PipelineModel.load(f"{work_dir}/pipeline").stages[-1]
    for i, a, b, _ in rows[:60]:
        margin = sum(w * walk(t, (a, b)) for w, t in zip(boosted.treeWeights, boosted.trees))
        assert got[i] == pytest.approx(1 / (1 + exp(-2 * margin)))
    with pytest.raises(ValueError, match="needs the inputs"):
        cc.score_with_trees(table.drop("b"), work_dir)


def test_one_class_and_no_examples_still_give_a_model(spark):
    table = spark.createDataFrame([(1, 5.0, 0), (2, 3.0, 0), (3, 1.0, None)], "id long, a double, late int")
    for rows in (table, table.where("id > 5")):
        assert cc.train_trees(rows, ["a"], "late", trees=2).stages[-1].getNumTrees == 2
    assert cc.ranking_report(table.withColumn("p", table.a), "late", ["p"]).first().pairs_in_order is None


def test_challenger_ranks_later_outcomes(spark, data_root, work_dir):
    rows = cc.run_credit_challenger(spark, os.path.join(data_root, "sf0.1"), work_dir).collect()
    late, other = (np.array([r.challenger_probability for r in rows if r.went_late == k]) for k in (1, 0))
    assert len(rows) == len({r.account_id for r in rows}) and all(0 <= r.challenger_probability <= 1 for r in rows)
    assert all(r.current_probability is not None for r in rows)
    pairs = (late[:, None] > other).mean() + (late[:, None] == other).mean() / 2
    mean = np.r_[late, other].mean() / (len(late) / (len(late) + len(other)))
    assert pairs >= 0.6 and 0.7 <= mean <= 1.3, (pairs, mean)
    report = {r.model: r.pairs_in_order for r in spark.read.parquet(f"{work_dir}/ranking").collect()}
    assert report["challenger_probability"] == pytest.approx(pairs, abs=1e-9) and report["current_probability"] < 1
