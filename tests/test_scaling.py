"""Scaling, imputation, joins, argmax and the logistic model on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.columns import filter_date_range, zero_fill
from ledgerline.operators.joins import attach, build_snapshot
from ledgerline.operators.models import LogisticModel
from ledgerline.operators.scaling import l2_normalize, mean_impute, standardize
from ledgerline.operators.text_models import argmax


def _col(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, {name} {dtype}")


def _values(df, name):
    return [r[name] for r in df.orderBy("id").collect()]


def test_mean_impute(spark):
    assert _values(mean_impute(_col(spark, [10.0, None, 30.0]), ["x"]), "x") == [10.0, 20.0, 30.0]
    with pytest.raises(ValueError):
        mean_impute(_col(spark, [None, None]), ["x"])
    assert mean_impute(_col(spark, []), ["x"]).count() == 0


def test_standardize_uses_population_deviation_and_zero_for_constants(spark):
    z = _values(standardize(_col(spark, [1.0, 2.0, 3.0]), ["x"]), "z_x")
    assert [round(v, 6) for v in z] == [-1.224745, 0.0, 1.224745]
    z = _values(standardize(_col(spark, [10.0, None, 30.0]), ["x"]), "z_x")
    assert [round(v, 6) for v in z] == [-0.267261, -1.069045, 1.336306]
    assert set(_values(standardize(_col(spark, [0.1] * 1003), ["x"]), "z_x")) == {0.0}
    assert _values(standardize(_col(spark, [5.0]), ["x"]), "z_x") == [0.0]
    zs = _values(standardize(_col(spark, [1.0, 4.0, 4.0, 9.0, 2.0]), ["x"]), "z_x")
    assert abs(sum(zs)) < 1e-9 and abs(sum(v * v for v in zs) / len(zs) - 1) < 1e-9


def test_l2_normalize(spark):
    df = spark.createDataFrame([(0, 3.0, 4.0), (1, 0.0, 0.0)], "id int, a double, b double")
    rows = l2_normalize(df, ["a", "b"]).orderBy("id").collect()
    assert (rows[0].l2_a, rows[0].l2_b) == (0.6, 0.8)
    assert (rows[1].l2_a, rows[1].l2_b) == (0.0, 0.0)


def test_zero_fill_touches_numbers_only(spark):
    df = spark.createDataFrame([(None, None, None)], "a int, b string, c decimal(18,2)")
    row = zero_fill(df).first()
    assert (row.a, row.b, float(row.c)) == (0, None, 0.0)


def test_date_range_is_inclusive_and_drops_missing(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 3, 31),), (dt.date(2024, 4, 1),), (None,)],
                               "d date")
    assert filter_date_range(df, "d", dt.date(2024, 1, 1), dt.date(2024, 3, 31)).count() == 2
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 31, 10),)], "t timestamp_ntz")
    assert filter_date_range(ts, "t", dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 31)).count() == 0


def test_joins(spark):
    fact = spark.createDataFrame([(1, None), (2, 7)], "account_id int, person_id int")
    dims = spark.createDataFrame([(None, "n"), (7, "a"), (7, "b")], "person_id int, segment string")
    plain = attach(fact, dims, "person_id").collect()
    assert sorted((r.account_id, r.segment) for r in plain if r.segment) == [(2, "a"), (2, "b")]
    assert [r.segment for r in plain if r.account_id == 1] == [None]
    safe = attach(fact, dims, "person_id", null_safe=True).collect()
    assert [r.segment for r in safe if r.account_id == 1] == ["n"]
    with pytest.raises(ValueError):
        attach(fact, fact.withColumnRenamed("account_id", "x").withColumn("account_id", F.lit(1)), "person_id")
    assert build_snapshot(fact, [(dims, "person_id")]).count() == 3


def test_argmax_first_wins_a_tie(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([0.0, 0.0],)], "a array<double>")
    assert [r[0] for r in df.select(argmax(F.col("a"))).collect()] == [1, 0]


def test_logistic_model(spark):
    model = LogisticModel(("x",), (1.0,), 0.0)
    df = spark.createDataFrame([(1, -1.224745), (2, 0.0), (3, 1.224745)], "id int, z_x double")
    rows = model.score(df).orderBy("id").collect()
    p1 = [1 / (1 + math.exp(-z)) for z in (-1.224745, 0.0, 1.224745)]
    assert [round(r.probabilities_one, 6) for r in rows] == [round(p, 6) for p in p1]
    assert [r.pure_predictions for r in rows] == [0, 0, 1]
    assert all(abs(r.probabilities_zero + r.probabilities_one - 1) < 1e-12 for r in rows)
