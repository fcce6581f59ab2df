"""A small comment classifier that learns from the classes the slow text model has given.

It sees word counts only and runs as a stored MLlib pipeline inside Spark's
executors, so that new comments need no Python workers and no large model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, wall_clock
from ledgerline.functions.text import normalize_text
from ledgerline.operators.stored_pipelines import apply_pipeline, store_pipeline
from ledgerline.plans.comments import classify_standin, responses
from ledgerline.session import new_run_dir

DEFAULT_SPLIT = dt.date(2024, 5, 1)


def train_word_classifier(examples: DataFrame, label: str, buckets: int = 1 << 14, penalty: float = 1e-4) -> PipelineModel:
    """A linear classifier of the ``words`` of a text, counted in ``buckets`` hash buckets and scaled to unit length.

    Without any example it gives every text class 0.
    """
    if examples.isEmpty():
        examples = examples.sparkSession.createDataFrame([([], 0)], f"words array<string>, {label} int")
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=buckets),
        Normalizer(inputCol="word_counts", outputCol="word_shares"),
        LogisticRegression(featuresCol="word_shares", labelCol=label, regParam=penalty, family="multinomial",
                           standardization=False),
    ]).fit(examples.select("words", F.col(label).cast("double").alias(label)))


def agreement_by_class(tested: DataFrame) -> DataFrame:
    """Per class of the teacher, how many responses the new classifier puts into the same class."""
    return tested.groupBy("teacher_pred").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("pred") == F.col("teacher_pred")).alias("agreed"),
    ).withColumn("share", F.col("agreed") / F.col("responses"))


def run_classifier_training(spark: SparkSession, tables_dir: str, output_root: str,
                            split: dt.date | str = DEFAULT_SPLIT) -> DataFrame:
    """Train on the comments before ``split``, store the classifier, and classify the later ones with the stored one.

    Each response counts once.  Writes ``examples``, ``classifier``,
    ``predictions`` (the returned rows) and ``agreement`` under ``output_root``.
    """
    split = as_date(split)
    comments = (responses(spark, tables_dir).where(F.col("comment").isNotNull())
                .select("response_id", "response_ts", "comment").dropDuplicates(["response_id"]))
    later = F.col("response_ts") >= wall_clock(dt.datetime(split.year, split.month, split.day))
    words = F.filter(F.split(normalize_text(F.col("comment")), " "), lambda w: w != "")
    (classify_standin(comments, "comment")
     .select("response_id", later.alias("later"), words.alias("words"), F.col("pred").alias("teacher_pred"))
     .write.mode("overwrite").parquet(f"{output_root}/examples"))
    examples = spark.read.parquet(f"{output_root}/examples")

    classifier = train_word_classifier(examples.where(~F.col("later")), "teacher_pred")
    store_pipeline(spark, classifier, f"words-{split}", ["words"], f"{output_root}/classifier")

    tested = apply_pipeline(examples.where("later").select("response_id", "teacher_pred", "words"), f"{output_root}/classifier")
    (tested.select("response_id", "teacher_pred", F.col("prediction").cast("int").alias("pred"))
     .write.mode("overwrite").parquet(f"{output_root}/predictions"))
    predictions = spark.read.parquet(f"{output_root}/predictions")
    agreement_by_class(predictions).coalesce(1).write.mode("overwrite").parquet(f"{output_root}/agreement")
    return predictions


def comment_classifier_training(spark: SparkSession, tables_dir: str, split: dt.date | str = DEFAULT_SPLIT) -> DataFrame:
    """Classes of the later comments after the slow model and after a small classifier trained on the earlier ones."""
    return run_classifier_training(spark, tables_dir, new_run_dir(spark, "comment_classifier"), split)
