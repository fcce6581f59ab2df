"""Plan shapes: filters reach the scans, one scan per fact, Python only where it must be."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerline.operators.columns import label_catalogue, sanitize_names, select_features
from ledgerline.plans import comments, credit_features, credit_scoring, portfolio


def plan_of(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def test_window_features_push_the_range_and_prune_columns(spark, sf_dir):
    plan = plan_of(credit_features.deposit_window_features(spark, sf_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "GreaterThanOrEqual(event_date,2023-04-01)" in plan
    assert "LessThanOrEqual(event_date,2024-03-31)" in plan
    assert "ReadSchema: struct<person_id:bigint,event_date:date,amount:decimal(18,2)>" in plan


def test_snapshot_scans_each_fact_once(spark, sf_dir):
    snapshot = credit_scoring.snapshot_from_inputs(credit_scoring.credit_inputs(spark, sf_dir), "2024-03-31")
    plan = plan_of(snapshot)
    for table in ["loan_balances", "persons", "declared_assets", "deposit_movements", "installments",
                  "repayments", "category_moves"]:
        assert plan.count(f"{table}.parquet]") == 1, table
    # Bureau reports feed two aggregates on different keys (person and document).
    assert plan.count("bureau_reports.parquet]") == 2
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_only_the_fold_runs_in_python(spark, sf_dir):
    plan = plan_of(comments.comment_classification(spark, sf_dir))
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.M)) == 1
    assert "BatchEvalPython" not in plan
    for df in [comments.nps_by_channel_day(spark, sf_dir), portfolio.monthly_deposit_totals(spark, sf_dir)]:
        assert "EvalPython" not in plan_of(df)


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "id int, `a b` double, c double")
    assert sanitize_names(df).columns == ["id", "a_b", "c"]
    with pytest.raises(ValueError):
        sanitize_names(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))
    assert select_features(sanitize_names(df), "id", ["c", "a_b"]).columns == ["id", "c", "a_b"]
    with pytest.raises(ValueError):
        select_features(df, "id", ["missing"])
    doc = '[{"11cl": {"id2label": {"0": "neutral", "1": "praise"}, "label2id": {"neutral": 0, "praise": 1}}}]'
    got = {r.class_id: r.label for r in label_catalogue(spark.createDataFrame([(doc,)], "json string"), "11cl").collect()}
    assert got == {0: "neutral", 1: "praise"}


def test_measures_pre_aggregate_before_the_shuffle(spark, sf_dir):
    plan = plan_of(credit_features.deposit_window_features(spark, sf_dir))
    assert "partial_sum" in plan and "partial_count" in plan
    first_exchange = plan.index("Exchange")
    assert plan.index("partial_sum") > 0 and "HashAggregate" in plan[:first_exchange + 2000]


def test_median_never_uses_a_per_group_buffer(spark, sf_dir):
    plan = plan_of(portfolio.deposit_measure_all_functions(spark, sf_dir))
    assert "percentile" not in plan.lower()
    assert "rangepartitioning" in plan.lower() or "Scan ExistingRDD" in plan
