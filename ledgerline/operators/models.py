"""Tabular models for scoring: native logistic scoring and user-supplied models.

A linear model is applied as column arithmetic, so it stays in the JVM and in
whole-stage code generation.  Any other model is loaded once per Python worker
and applied to Arrow batches with ``mapInPandas``; the loader is a picklable
callable, so only its description, never the model object, travels with the
task.
"""

from __future__ import annotations

import json
from urllib.parse import urlparse
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType


@dataclass(frozen=True)
class LogisticModel:
    """Two-class logistic model over named, already scaled features.

    ``p1 = 1 / (1 + exp(-(intercept + sum(w_j * x_j))))``; the class is 1 when
    ``p1 > threshold``.
    """

    features: tuple[str, ...]
    weights: tuple[float, ...]
    intercept: float
    version: str = "logistic-1"
    threshold: float = 0.5

    def probability_one(self, inputs: Sequence[Column]) -> Column:
        margin = F.lit(float(self.intercept))
        for w, x in zip(self.weights, inputs):
            margin = margin + F.lit(float(w)) * x
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))

    def score(self, df: DataFrame, prefix: str = "z_") -> DataFrame:
        """Add ``probabilities_one``, ``probabilities_zero`` and ``pure_predictions``."""
        p1 = self.probability_one([F.col(prefix + f) for f in self.features])
        return (
            df.withColumn("probabilities_one", p1)
            .withColumn("probabilities_zero", F.lit(1.0) - F.col("probabilities_one"))
            .withColumn("pure_predictions",
                        (F.col("probabilities_one") > F.lit(self.threshold)).cast("int"))
        )

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        """NumPy form of the same model, for use as a user model."""
        margin = self.intercept + x @ np.asarray(self.weights, dtype="float64")
        p1 = 1.0 / (1.0 + np.exp(-margin))
        return np.column_stack([1.0 - p1, p1])

    def to_json(self) -> str:
        return json.dumps({"kind": "logistic", "features": list(self.features),
                           "weights": list(self.weights), "intercept": self.intercept,
                           "version": self.version, "threshold": self.threshold})


#: Feature order of the credit model: the eight model inputs.
CREDIT_MODEL_INPUTS: tuple[str, ...] = (
    "days_past_due", "asset_total", "deposit_sum_ly", "debt_sum_l90",
    "score_avg_lq", "days_late_sum_lq", "paid_sum_lq", "category_count_ly",
)

#: Stand-in credit model with fixed weights over the z-scores of the eight
#: inputs.  It predicts nothing real; it exercises the scoring path.
STANDIN_CREDIT_MODEL = LogisticModel(
    features=CREDIT_MODEL_INPUTS,
    weights=(0.9, -0.2, -0.3, 0.4, -0.6, 1.1, -0.4, 0.5),
    intercept=-1.5,
    version="standin-credit-1",
)


@dataclass(frozen=True)
class ModelFile:
    """Picklable loader of a stored tabular model.

    ``path`` names a JSON file written by ``LogisticModel.to_json`` or, where
    joblib is installed, a pickled estimator with ``predict_proba`` and
    ``feature_names_in_``.
    """

    path: str

    def __call__(self):
        return _load_model_cached(self.path)


_MODEL_CACHE: dict[str, object] = {}


def _local_path(path: str) -> str | None:
    """The local path of a plain path or a ``file:`` URI; None for other schemes."""
    if path.startswith("file:"):
        return urlparse(path).path
    return None if "://" in path else path


def _read_text(path: str) -> str:
    local = _local_path(path)
    if local is None:
        import pyarrow.fs as pafs

        fs, inner = pafs.FileSystem.from_uri(path)
        with fs.open_input_stream(inner) as handle:
            return handle.read().decode("utf-8")
    with open(local, encoding="utf-8") as handle:
        return handle.read()


def _load_model_cached(path: str):
    """Load a model once per Python worker process."""
    model = _MODEL_CACHE.get(path)
    if model is None:
        if path.endswith(".json"):
            spec = json.loads(_read_text(path))
            if spec.get("kind") != "logistic":
                raise ValueError(f"unknown model kind in {path}")
            model = LogisticModel(tuple(spec["features"]), tuple(spec["weights"]),
                                  float(spec["intercept"]), spec.get("version", "unknown"),
                                  float(spec.get("threshold", 0.5)))
        else:
            try:
                import joblib
            except ImportError as exc:
                raise RuntimeError("loading a pickled model needs joblib, which is not installed") from exc
            model = joblib.load(_local_path(path) or path)
        _MODEL_CACHE[path] = model
    return model


def model_feature_names(model) -> tuple[str, ...]:
    names = getattr(model, "features", None)
    if names is None:
        names = getattr(model, "feature_names_in_", None)
    if names is None:
        raise ValueError("the model does not list its feature names")
    return tuple(str(n) for n in names)


SCORE_SCHEMA = StructType([
    StructField("account_id", LongType()),
    StructField("pure_predictions", IntegerType()),
    StructField("probabilities_zero", DoubleType()),
    StructField("probabilities_one", DoubleType()),
])


def score_with_model(df: DataFrame, key: str, features: Sequence[str],
                     loader: Callable[[], object], threshold: float = 0.5) -> DataFrame:
    """Score ``df`` with a user model in Arrow batches; one model load per Python worker.

    ``features`` are the model's own input columns in the model's order; a
    missing one is an error before any task runs.  Returns ``key``, class and
    both probabilities.
    """
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"model inputs {missing} are not columns of the input")
    cols = list(features)
    out_schema = StructType([StructField(key, df.schema[key].dataType)] + SCORE_SCHEMA.fields[1:])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = loader()
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype="float64", na_value=0.0)
            proba = np.asarray(model.predict_proba(x), dtype="float64")
            p1 = proba[:, 1]
            yield pd.DataFrame({
                key: pdf[key].to_numpy(),
                "pure_predictions": (p1 > threshold).astype("int32"),
                "probabilities_zero": proba[:, 0],
                "probabilities_one": p1,
            })

    return df.select(key, *[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(run, out_schema)
