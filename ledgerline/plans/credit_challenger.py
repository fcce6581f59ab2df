"""A challenger to the default-risk model: an ensemble of boosted trees, stored as an MLlib pipeline.

The stored pipeline takes the model inputs in their own units and runs inside
Spark's executors, without Python workers.  Beside it lies its card: version
and ordered input names.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date
from ledgerline.operators.models import CREDIT_MODEL_INPUTS
from ledgerline.operators.stored_pipelines import apply_pipeline, store_pipeline
from ledgerline.plans.credit_monitoring import TRAINING_CUTOFFS, went_late
from ledgerline.plans.credit_scoring import credit_inputs, score_snapshots, snapshots_from_inputs
from ledgerline.session import new_run_dir


def train_trees(examples: DataFrame, features: Sequence[str], label: str, trees: int = 20, depth: int = 4,
                seed: int = 42) -> PipelineModel:
    """Boosted trees that tell ``label`` 1 from 0; rows without a label are left out.

    Where a class has no example, one of each with all inputs 0 is added, so
    that every table gives a model.
    """
    known = examples.where(F.col(label).isNotNull()).select(*features, F.col(label).cast("double").alias(label))
    if known.select(label).distinct().count() < 2:
        zeros = [F.lit(0.0).alias(f) for f in features]
        known = known.unionByName(known.sparkSession.range(2).select(*zeros, F.col("id").cast("double").alias(label)))
    boosted = GBTClassifier(featuresCol="inputs", labelCol=label, maxIter=trees, maxDepth=depth, stepSize=0.2, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="inputs"), boosted]).fit(known)


def score_with_trees(rows: DataFrame, path: str, column: str = "probability_one") -> DataFrame:
    """``rows`` with the probability of class 1 after the model stored at ``path``; its inputs are checked by name."""
    return apply_pipeline(rows, path).withColumn(column, vector_to_array("probability")[1]).select(*rows.columns, column)


def ranking_report(scored: DataFrame, label: str, columns: Sequence[str]) -> DataFrame:
    """Per probability column, the share of pairs in which the row of class 1 is ranked above that of class 0.

    Null where a class has no row.
    """
    spark, known = scored.sparkSession, scored.where(F.col(label).isNotNull())
    both = known.select(label).distinct().count() == 2
    shares = [(c, BinaryClassificationEvaluator(rawPredictionCol=c, labelCol=label, numBins=0).evaluate(
        known.withColumn(label, F.col(label).cast("double"))) if both else None) for c in columns]
    return spark.createDataFrame(shares, "model string, pairs_in_order double")


def run_credit_challenger(spark: SparkSession, tables_dir: str, output_root: str,
                          training: Sequence[dt.date | str] = TRAINING_CUTOFFS, test: dt.date | str = dt.date(2023, 12, 31),
                          threshold: int = 30) -> DataFrame:
    """Train and store a challenger, score the test cut-off with both models, and write how well each ranks.

    Writes ``challenger`` (the model), ``comparison`` (the returned rows) and
    ``ranking`` under ``output_root``.
    """
    training, test = sorted(map(as_date, training)), as_date(test)
    if test in training:
        raise ValueError("the test cut-off must not be among the training cut-offs")
    tables = credit_inputs(spark, tables_dir)
    snapshots = snapshots_from_inputs(tables, [*training, test])
    outcomes = went_late(tables["loan_balances"], [*training, test], threshold)
    snapshots.join(outcomes, ["account_id", "cutoff"], "left").write.mode("overwrite").parquet(f"{output_root}/examples")
    stored = spark.read.parquet(f"{output_root}/examples")
    inputs = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in CREDIT_MODEL_INPUTS]
    examples = stored.select("account_id", "cutoff", "went_late", *inputs)

    model_path = f"{output_root}/challenger"
    trees = train_trees(examples.where(F.col("cutoff") != F.lit(test)), CREDIT_MODEL_INPUTS, "went_late")
    store_pipeline(spark, trees, f"trees-{training[0]}-{training[-1]}", CREDIT_MODEL_INPUTS, model_path)

    tested = score_with_trees(examples.where(F.col("cutoff") == F.lit(test)), model_path, "challenger_probability")
    current = score_snapshots(stored.where(F.col("cutoff") == F.lit(test))).select(
        "account_id", F.col("probabilities_one").alias("current_probability"))
    (tested.join(current, "account_id").select("account_id", "went_late", "current_probability", "challenger_probability")
     .write.mode("overwrite").parquet(f"{output_root}/comparison"))
    compared = spark.read.parquet(f"{output_root}/comparison")
    (ranking_report(compared, "went_late", ["current_probability", "challenger_probability"])
     .coalesce(1).write.mode("overwrite").parquet(f"{output_root}/ranking"))
    return compared


def credit_challenger_scoring(spark: SparkSession, tables_dir: str, training: Sequence[dt.date | str] = TRAINING_CUTOFFS,
                              test: dt.date | str = dt.date(2023, 12, 31), threshold: int = 30) -> DataFrame:
    """Each account of the test cut-off with its known outcome and the probabilities of the current and the new model."""
    return run_credit_challenger(spark, tables_dir, new_run_dir(spark, "credit_challenger"), training, test, threshold)
