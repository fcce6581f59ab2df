"""Loan-book reports against SQL; stability, drift and model training against their definitions."""

from __future__ import annotations

import datetime as dt
from math import log

import numpy as np
import pytest

from ledgerline.plans import credit_monitoring as mon
from ledgerline.plans import credit_scoring as cs
from ledgerline.plans import loan_book
from ledgerline.streaming import atm

from .helpers import assert_same_rows, duck


def test_loan_book_reports_match_sql(spark, any_dir):
    con = duck(any_dir)
    assert_same_rows(loan_book.installment_payment_allocation(spark, any_dir), con, loan_book.INSTALLMENT_PAYMENT_ALLOCATION_SQL)
    assert_same_rows(loan_book.loan_vintage_default_curves(spark, any_dir), con, loan_book.LOAN_VINTAGE_DEFAULT_CURVES_SQL)


def test_atm_availability_matches_sql(spark, any_dir):
    assert_same_rows(atm.atm_daily_availability(spark, any_dir), duck(any_dir), atm.ATM_DAILY_AVAILABILITY_SQL, digits=5)


def test_stability_index_follows_its_definition(spark):
    rng = np.random.default_rng(5)
    old = {"a": rng.integers(0, 6, 400).astype(float), "b": rng.normal(0, 1, 400), "c": np.zeros(400)}
    new = {"a": rng.integers(1, 8, 300).astype(float), "b": rng.normal(0.5, 1, 300), "c": np.r_[np.zeros(299), 1.0]}
    rows = [(f, float(v), side) for side, part in ((False, old), (True, new)) for f, vs in part.items() for v in vs]
    got = {r.feature: r for r in mon.stability_index(spark.createDataFrame(rows, "feature string, value double, current boolean")).collect()}
    for f in old:
        edges = sorted({sorted(old[f])[-(-400 * k // 10) - 1] for k in range(1, 10)})
        shares = [np.maximum(np.bincount(np.searchsorted(edges, x[f]), minlength=len(edges) + 1) / len(x[f]), 1e-4) for x in (old, new)]
        want = sum((c - r) * log(c / r) for r, c in zip(*shares))
        assert got[f].bins == len(edges) + 1 and got[f].stability_index == pytest.approx(want, rel=1e-9)


def test_drift_and_stability_of_stored_tables(spark, sf_dir):
    drift = mon.credit_score_drift_by_segment(spark, sf_dir).collect()
    for day, side in ((dt.date(2024, 2, 29), "before"), (dt.date(2024, 3, 31), "after")):
        scores = [r.probabilities_one for r in cs.credit_risk_scoring(spark, sf_dir, day).collect()]
        assert sum(r[f"accounts_{side}"] for r in drift) == len(scores)
        assert sum(r[f"accounts_{side}"] * (r[f"mean_probability_{side}"] or 0) for r in drift) == pytest.approx(sum(scores))
    same = mon.credit_input_stability(spark, sf_dir, "2024-03-31", "2024-03-31").collect()
    assert len(same) == 8 and all(r.stability_index == pytest.approx(0) for r in same)


def test_trained_model_ranks_later_outcomes(spark, data_root):
    import os

    rows = mon.credit_default_model_training(spark, os.path.join(data_root, "sf0.1")).collect()
    late = np.array([r.probability for r in rows if r.went_late == 1])
    other = np.array([r.probability for r in rows if r.went_late == 0])
    assert len(rows) == len({r.account_id for r in rows}) and all(0 <= r.probability <= 1 for r in rows)
    pairs = (late[:, None] > other).mean() + (late[:, None] == other).mean() / 2
    mean = np.r_[late, other].mean() / (len(late) / (len(late) + len(other)))
    assert pairs >= 0.6 and 0.7 <= mean <= 1.3, (pairs, mean)
