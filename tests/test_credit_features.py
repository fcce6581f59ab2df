"""Look-back features against DuckDB over the same tables, and the window edge cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.dates import LOOKBACK_NAMES, month_start, window_bounds
from ledgerline.operators.measures import Measure, multi_window_measures, window_measure
from ledgerline.plans import credit_features as cf
from ledgerline.plans import credit_scoring
from ledgerline.sources.schemas import SCHEMAS
from ledgerline.sources.tables import MissingInputError, check_columns, read_table

from .helpers import assert_same_rows, duck

D = dt.date


def test_window_starts_edge_cases(spark):
    cases = {
        D(2024, 3, 31): ["2024-03-01", "2024-02-01", "2024-01-01", "2023-10-01", "2023-04-01", "2021-04-01"],
        D(2024, 2, 29): ["2024-02-01", "2024-01-01", "2023-12-01", "2023-09-01", "2023-03-01", "2021-03-01"],
        D(2023, 7, 1): ["2023-07-01", "2023-06-01", "2023-05-01", "2023-02-01", "2022-08-01", "2020-08-01"],
        D(2000, 12, 31): ["2000-12-01", "2000-11-01", "2000-10-01", "2000-07-01", "2000-01-01", "1998-01-01"],
    }
    for cutoff, want in cases.items():
        py = [str(window_bounds(cutoff, [n])[n][0]) for n in LOOKBACK_NAMES]
        assert py == want
    df = spark.createDataFrame([(c,) for c in cases], "cutoff date")
    from ledgerline.functions.dates import lookback_starts
    got = {r.cutoff: [str(x) for x in r[1:]] for r in df.select("cutoff", *lookback_starts(F.col("cutoff"))).collect()}
    assert got == {c: w for c, w in cases.items()}
    assert month_start(D(2024, 1, 15), 13) == D(2022, 12, 1)


def _measure_rows(spark):
    rows = [
        (1, D(2024, 1, 1), 10), (1, D(2024, 3, 31), 5), (1, D(2023, 12, 31), 100),
        (1, D(2024, 4, 1), 1000), (2, D(2024, 3, 10), None), (3, D(2024, 2, 15), 7),
        (4, None, 9), (None, D(2024, 3, 5), 3),
    ]
    return spark.createDataFrame(rows, "account_id bigint, event_date date, days_late int")


def test_multi_window_edge_cases(spark):
    df = _measure_rows(spark)
    out = multi_window_measures(
        df, "account_id", "event_date", window_bounds(D(2024, 3, 31), ("lm", "lq")),
        [Measure("sum", "days_late", "sum"), Measure("count", "days_late", "count")],
        name_pattern="{measure}_{window}",
    )
    got = {r.account_id: (r.sum_lm, r.count_lm, r.sum_lq, r.count_lq) for r in out.collect()}
    assert got == {1: (5, 1, 15, 2), 2: (0, 0, 0, 0), 3: (None, None, 7, 1)}


def test_multi_window_equals_repeated_single_windows(spark):
    df = _measure_rows(spark)
    bounds = window_bounds(D(2024, 3, 31), ("lm", "lq", "ly"))
    measures = [Measure("s", "days_late", "sum"), Measure("m", "days_late", "max")]
    multi = {r.account_id: r.asDict() for r in
             multi_window_measures(df, "account_id", "event_date", bounds, measures).collect()}
    for w, (s, e) in bounds.items():
        single = {r.account_id: r.asDict() for r in
                  window_measure(df, "event_date", s, e, "account_id", measures, suffix=w).collect()}
        for key, row in single.items():
            assert multi[key][f"s_{w}"] == row[f"s_{w}"]
            assert multi[key][f"m_{w}"] == row[f"m_{w}"]


def test_measure_spec_errors(spark):
    df = _measure_rows(spark)
    with pytest.raises(ValueError):
        window_measure(df, "event_date", D(2024, 1, 1), D(2024, 3, 31), [], [Measure("s", "days_late", "sum")])
    with pytest.raises(ValueError):
        window_measure(df, "event_date", D(2024, 1, 1), D(2024, 3, 31), "account_id", [])
    both = window_measure(df, "event_date", D(2024, 1, 1), D(2024, 3, 31), "account_id",
                          [Measure("a", "days_late", "sum"), Measure("b", "days_late", "max")])
    assert set(both.columns) == {"account_id", "a", "b"}


def test_days_late_last_quarter_matches_sql(spark, sf_dir):
    assert_same_rows(cf.days_late_last_quarter(spark, sf_dir), duck(sf_dir), cf.DAYS_LATE_LAST_QUARTER_SQL)


@pytest.mark.parametrize("name", [
    "balance_fact_at_cutoff", "person_dimensions", "deposit_window_features",
    "bureau_debt_window_features", "bureau_score_features", "installment_window_features",
    "repayment_window_features", "category_change_features", "lookback_window_starts",
    "deposit_window_features_as_of",
])
def test_feature_queries_match_sql(spark, sf_dir, name):
    sql = getattr(cf, name.upper() + "_SQL")
    assert_same_rows(getattr(cf, name)(spark, sf_dir), duck(sf_dir), sql)


def test_missing_table_or_column_fails_before_work(spark, sf_dir, work_dir):
    with pytest.raises(MissingInputError):
        read_table(spark, work_dir, "persons")
    broken = os.path.join(work_dir, "tables")
    os.makedirs(broken)
    for name in ["persons", "declared_assets", "deposit_movements", "bureau_reports", "installments",
                 "repayments", "category_moves"]:
        os.symlink(os.path.join(sf_dir, f"{name}.parquet"), os.path.join(broken, f"{name}.parquet"))
    spark.read.parquet(os.path.join(sf_dir, "loan_balances.parquet")).drop("days_past_due").write.parquet(
        os.path.join(broken, "loan_balances.parquet"))
    with pytest.raises(MissingInputError, match="days_past_due"):
        credit_scoring.credit_risk_scoring(spark, broken)
    retyped = os.path.join(work_dir, "persons_retyped.parquet")
    spark.read.parquet(os.path.join(sf_dir, "persons.parquet")).withColumn(
        "person_id", F.col("person_id").cast("string")).write.parquet(retyped)
    with pytest.raises(MissingInputError, match="person_id"):
        check_columns(spark, retyped, "persons", SCHEMAS["persons"])


def test_many_cutoffs_in_one_pass_equal_one_cutoff_at_a_time(spark, sf_dir):
    tables = credit_scoring.credit_inputs(spark, sf_dir)
    cutoffs = [D(2023, 12, 31), D(2024, 2, 29), D(2024, 3, 31)]
    for name, single in [("deposits", cf.deposit_features), ("debt", cf.external_debt_features),
                         ("categories", cf.category_features), ("installments", cf.installment_features)]:
        table = cf.FEATURE_SPECS[name][0]
        multi = cf.features_for_cutoffs(tables, name, cutoffs)
        for c in cutoffs:
            got = multi.where(F.col("cutoff") == c).drop("cutoff")
            want = single(tables[table], c)
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
