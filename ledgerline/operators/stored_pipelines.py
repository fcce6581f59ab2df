"""MLlib pipelines kept with their card: version and ordered input names.

A stored pipeline runs inside Spark's executors, without Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

CARD_SCHEMA = "version string, features array<string>"


def store_pipeline(spark: SparkSession, model: PipelineModel, version: str, features: Sequence[str], path: str) -> None:
    """Keep a model with its version and ordered input names; the card comes last and marks it as complete."""
    model.write().overwrite().save(f"{path}/pipeline")
    spark.createDataFrame([(version, list(features))], CARD_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/card")


def apply_pipeline(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with all columns that the pipeline stored at ``path`` adds; its inputs are checked by name."""
    card = rows.sparkSession.read.schema(CARD_SCHEMA).parquet(f"{path}/card").first()
    if missing := [f for f in card.features if f not in rows.columns]:
        raise ValueError(f"model {card.version} needs the inputs {missing}")
    return PipelineModel.load(f"{path}/pipeline").transform(rows)
