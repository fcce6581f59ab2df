"""Every query whose result is stated in SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import importlib

import pytest

from .helpers import assert_same_rows, duck

QUERIES = {
    "ledgerline.plans.credit_scoring": [
        "credit_feature_snapshot", "credit_risk_scoring", "standardized_snapshot_features",
        "l2_normalized_features", "snapshot_feature_stats", "riskiest_accounts_top_k", "score_preview",
        "credit_score_summary", "score_change_between_cutoffs", "credit_input_validation",
        "income_mean_impute", "credit_score_backtest", "credit_scoring_stored_stats",
    ],
}

CASES = [(m, q) for m, names in QUERIES.items() for q in names]


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.mark.parametrize("module,name", CASES, ids=[q for _, q in CASES])
def test_query_matches_sql(spark, sf_dir, con, module, name):
    mod = importlib.import_module(module)
    sql = getattr(mod, name.upper() + "_SQL")
    assert_same_rows(getattr(mod, name)(spark, sf_dir), con, sql)
