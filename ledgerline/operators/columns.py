"""Column-level helpers of the scoring path: names, feature selection and label catalogues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sanitize_names(df: DataFrame) -> DataFrame:
    """Replace each space in a column name with ``_``; two names becoming one is an error."""
    new = [c.replace(" ", "_") for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"renaming would merge columns: {df.columns}")
    return df.toDF(*new)


def select_features(df: DataFrame, key: str, feature_names: Sequence[str]) -> DataFrame:
    """The key and the model's features in the model's order; a missing feature is an error."""
    missing = [f for f in feature_names if f not in df.columns]
    if missing:
        raise ValueError(f"model features {missing} are not columns of the input")
    return df.select(key, *feature_names)


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns that must not reach the model, such as personal identifiers."""
    return df.drop(*names)


def label_catalogue(catalogue: DataFrame, label_set: str, json_col: str = "json") -> DataFrame:
    """Class ids and labels of one named label set from a JSON catalogue.

    The catalogue is a JSON array whose first element maps label-set names to
    ``{"id2label": {id: label}, "label2id": {label: id}}``.  One row per class.
    """
    schema = "array<map<string, struct<id2label: map<string,string>, label2id: map<string,int>>>>"
    parsed = catalogue.select(F.from_json(F.col(json_col), schema).alias("c"))
    labels = parsed.select(F.try_element_at(F.get(F.col("c"), 0), F.lit(label_set)).alias("s"))
    return labels.select(F.explode("s.id2label").alias("class_id", "label")).select(
        F.col("class_id").cast("int").alias("class_id"), "label")


def filter_date_range(df: DataFrame, date_col: str, start, end) -> DataFrame:
    """Rows whose date lies in ``[start, end]``, both inclusive; missing dates drop out.

    On a timestamp column a time later than midnight on ``end`` falls outside.
    """
    return df.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def zero_fill(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace missing values of numeric columns with 0; text and date columns stay as they are."""
    numeric = {"tinyint", "smallint", "int", "bigint", "float", "double"}
    targets = [f.name for f in df.schema.fields
               if (columns is None or f.name in columns)
               and (f.dataType.simpleString() in numeric or f.dataType.simpleString().startswith("decimal"))]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in targets})
