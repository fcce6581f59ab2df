"""Watch the credit model between runs, and train its successor on known outcomes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, month_end, month_start
from ledgerline.operators.models import CREDIT_MODEL_INPUTS, LogisticModel
from ledgerline.operators.quantiles import quantile_edges
from ledgerline.plans import credit_features as cf
from ledgerline.plans.credit_scoring import credit_inputs, run_multi_scoring, snapshots_from_inputs
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table

TRAINING_CUTOFFS = tuple(dt.date(y, m, d) for y, m, d in (
    (2022, 3, 31), (2022, 6, 30), (2022, 9, 30), (2022, 12, 31), (2023, 3, 31), (2023, 6, 30)))


def credit_score_drift_by_segment(spark: SparkSession, tables_dir: str, before: dt.date | str = dt.date(2024, 2, 29),
                                  after: dt.date | str = dt.date(2024, 3, 31)) -> DataFrame:
    """Change in mean default probability per customer segment between two cut-offs.

    Every account scored at a cut-off counts there, so accounts that enter or
    leave move the means.  Persons without a segment are a group of their own.
    """
    days = {"before": as_date(before), "after": as_date(after)}
    scores = run_multi_scoring(spark, tables_dir, new_run_dir(spark, "score_drift"), list(days.values()))
    persons = cf.person_dimensions(spark, tables_dir).select("person_id", "segment")
    owners = cf.balance_facts(read_table(spark, tables_dir, "loan_balances"), list(days.values())).select(
        "account_id", F.col("cutoff").alias("score_date"), "person_id")
    rows = scores.join(owners, ["account_id", "score_date"], "left").join(persons, "person_id", "left")
    measures = []
    for name, day in days.items():
        score = F.when(F.col("score_date") == F.lit(day), F.col("probabilities_one"))
        measures += [F.count(score).alias(f"accounts_{name}"), F.avg(score).alias(f"mean_probability_{name}")]
    return rows.groupBy("segment").agg(*measures).select(
        "segment", "accounts_before", "accounts_after", "mean_probability_before", "mean_probability_after",
        (F.col("mean_probability_after") - F.col("mean_probability_before")).alias("probability_change"))


def stability_index(values: DataFrame, parts: int = 10, least_share: float = 0.0001) -> DataFrame:
    """Population stability index per ``feature`` of (``feature``, ``value``, ``current``) rows.

    The reference rows (``current`` false) set the bins: shares of equal size, as
    far as equal values allow, and one bin above.  An empty bin counts as
    ``least_share``.  Features without reference or without current rows drop out.
    """
    edges = quantile_edges(values.where(~F.col("current")), ["feature"], "value", parts)
    binned = values.join(edges, "feature").groupBy(
        "feature", F.size("edges").alias("n_edges"), F.size(F.filter("edges", lambda e: e < F.col("value"))).alias("bin")).agg(
        F.count_if(~F.col("current")).alias("reference"), F.count_if("current").alias("present"))
    totals = binned.groupBy("feature").agg(F.sum("reference").alias("accounts_reference"),
                                           F.sum("present").alias("accounts_current"))
    r = F.greatest(F.col("reference") / F.col("accounts_reference"), F.lit(least_share))
    c = F.greatest(F.col("present") / F.col("accounts_current"), F.lit(least_share))
    return (binned.join(totals.where("accounts_reference > 0 AND accounts_current > 0"), "feature")
            .groupBy("feature", "accounts_reference", "accounts_current", (F.col("n_edges") + 1).alias("bins"))
            .agg(F.sum((c - r) * F.log(c / r)).alias("stability_index")))


def credit_input_stability(spark: SparkSession, tables_dir: str, reference: dt.date | str = dt.date(2023, 12, 31),
                           cutoff: dt.date | str = cf.DEFAULT_CUTOFF) -> DataFrame:
    """Which inputs of the credit model have moved since a reference cut-off, by population stability index."""
    reference, cutoff = as_date(reference), as_date(cutoff)
    snapshots = snapshots_from_inputs(credit_inputs(spark, tables_dir), sorted({reference, cutoff}))
    sides = F.filter(F.array(F.when(F.col("cutoff") == F.lit(reference), F.lit(False)),
                             F.when(F.col("cutoff") == F.lit(cutoff), F.lit(True))), lambda x: x.isNotNull())
    inputs = F.array(*(F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias("value"))
                       for f in CREDIT_MODEL_INPUTS))
    path = new_run_dir(spark, "input_stability")
    (snapshots.select(F.explode(sides).alias("current"), inputs.alias("inputs"))
     .select("current", F.inline("inputs")).write.parquet(path))
    return stability_index(spark.read.parquet(path)).select(
        "feature", "accounts_reference", "accounts_current", "bins", "stability_index")


def went_late(balances: DataFrame, cutoffs: Sequence[dt.date], threshold: int, months: int = 6) -> DataFrame:
    """(``account_id``, ``cutoff``, ``went_late``): 1 if days past due exceed ``threshold`` in the months after a cut-off.

    Accounts without a known value in these months are null or have no row.
    """
    worst = [F.max(F.when((F.col("balance_date") > F.lit(c)) & (F.col("balance_date") <= F.lit(month_end(month_start(c, -months)))),
                          F.col("days_past_due"))).alias(f"w{i}") for i, c in enumerate(cutoffs)]
    each = F.array(*(F.struct(F.lit(c).alias("cutoff"), (F.col(f"w{i}") > threshold).cast("int").alias("went_late"))
                     for i, c in enumerate(cutoffs)))
    return balances.groupBy("account_id").agg(*worst).select("account_id", F.inline(each))


def train_default_model(examples: DataFrame, version: str) -> LogisticModel:
    """Logistic model of ``went_late`` over the model inputs, each in its own unit.

    With outcomes of one class only, or none, every account gets their smoothed share.
    """
    known = examples.where(F.col("went_late").isNotNull())
    n, late = known.agg(F.count("*"), F.coalesce(F.sum("went_late"), F.lit(0))).first()
    if late in (0, n):
        return LogisticModel(CREDIT_MODEL_INPUTS, (0.0,) * len(CREDIT_MODEL_INPUTS), log((late + 1) / (n - late + 1)), version)
    rows = VectorAssembler(inputCols=list(CREDIT_MODEL_INPUTS), outputCol="inputs").transform(known)
    fitted = LogisticRegression(featuresCol="inputs", labelCol="went_late", regParam=1e-4, maxIter=100).fit(rows)
    return LogisticModel(CREDIT_MODEL_INPUTS, tuple(map(float, fitted.coefficients)), float(fitted.intercept), version)


def store_model(spark: SparkSession, model: LogisticModel, path: str) -> None:
    """Keep a model with its version and ordered input names; ``load_model`` gives it back."""
    spark.createDataFrame([(model.version, list(model.features), list(model.weights), model.intercept, model.threshold)],
                          "version string, features array<string>, weights array<double>, intercept double, threshold double"
                          ).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> LogisticModel:
    r = spark.read.parquet(path).first()
    return LogisticModel(tuple(r.features), tuple(r.weights), r.intercept, r.version, r.threshold)


def credit_default_model_training(spark: SparkSession, tables_dir: str, training: Sequence[dt.date | str] = TRAINING_CUTOFFS,
                                  test: dt.date | str = dt.date(2023, 12, 31), threshold: int = 30,
                                  model_path: str | None = None) -> DataFrame:
    """Train the default-risk model on past month ends, store it, and score a later month end with the stored model.

    Returns each account of the test cut-off with its known outcome and its probability.
    """
    training, test = sorted(map(as_date, training)), as_date(test)
    if test in training:
        raise ValueError("the test cut-off must not be among the training cut-offs")
    cutoffs = [*training, test]
    tables = credit_inputs(spark, tables_dir)
    outcomes = went_late(tables["loan_balances"], cutoffs, threshold)
    root = new_run_dir(spark, "default_model")
    inputs = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in CREDIT_MODEL_INPUTS]
    (snapshots_from_inputs(tables, cutoffs).select("account_id", "cutoff", *inputs)
     .join(outcomes, ["account_id", "cutoff"], "left").write.parquet(f"{root}/examples"))
    examples = spark.read.parquet(f"{root}/examples")
    model_path = model_path or f"{root}/model"
    store_model(spark, train_default_model(examples.where(F.col("cutoff") != F.lit(test)),
                                           f"default-{training[0]}-{training[-1]}"), model_path)
    scored = load_model(spark, model_path).score(examples.where(F.col("cutoff") == F.lit(test)), prefix="")
    return scored.select("account_id", "went_late", F.col("probabilities_one").alias("probability"))
