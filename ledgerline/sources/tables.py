"""Typed reads of the input tables with an up-front column check."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from ledgerline.sources.schemas import SCHEMAS


class MissingInputError(ValueError):
    """An input table or one of its required columns is absent or has the wrong type."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name``: one Parquet file or folder ``<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _compatible(found: str, wanted) -> bool:
    if found == wanted.simpleString():
        return True
    # A zone-less timestamp may be stored with either flag by different writers.
    return found in ("timestamp", "timestamp_ntz") and isinstance(wanted, (TimestampType, TimestampNTZType))


_ARROW_TO_SPARK = {
    "int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint", "float": "float",
    "double": "double", "bool": "boolean", "string": "string", "large_string": "string",
    "binary": "binary", "large_binary": "binary", "date32[day]": "date",
}


def _arrow_type_name(t) -> str:
    text = str(t)
    if text.startswith("decimal"):
        return f"decimal({t.precision},{t.scale})"
    if text.startswith("timestamp"):
        return "timestamp" if getattr(t, "tz", None) else "timestamp_ntz"
    return _ARROW_TO_SPARK.get(text, text)


def _stored_types(spark: SparkSession, path: str) -> dict[str, str]:
    """Column types as stored, from the Parquet footer read on the driver.

    The footer is read with Arrow, which needs no Spark job; where Arrow cannot
    open the path, Spark's own schema inference is used.
    """
    try:
        import pyarrow.dataset as ds

        arrow = ds.dataset(path, format="parquet", partitioning="hive").schema
        return {f.name: _arrow_type_name(f.type) for f in arrow}
    except Exception:
        stored = spark.read.parquet(path).schema
        return {f.name: f.dataType.simpleString() for f in stored.fields}


def check_columns(spark: SparkSession, path: str, name: str, schema: StructType,
                  required: Iterable[str] | None = None) -> None:
    """Fail before any work when the stored table lacks a required column or type.

    Only the file footer is read; no data is scanned.
    """
    try:
        found = _stored_types(spark, path)
    except Exception as exc:  # the path does not exist or is not Parquet
        raise MissingInputError(f"input table {name!r} cannot be read at {path}: {exc}") from exc
    wanted = {f.name: f.dataType for f in schema.fields}
    for column in (required if required is not None else wanted):
        if column not in found:
            raise MissingInputError(f"input table {name!r} lacks required column {column!r}")
        if not _compatible(found[column], wanted[column]):
            raise MissingInputError(
                f"input table {name!r} column {column!r} is {found[column]}, "
                f"expected {wanted[column].simpleString()}"
            )


def read_table(spark: SparkSession, tables_dir: str, name: str,
               required: Iterable[str] | None = None) -> DataFrame:
    """Read input table ``name`` with its explicit schema after checking its columns."""
    schema = SCHEMAS[name]
    path = table_path(tables_dir, name)
    check_columns(spark, path, name, schema, required)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, tables_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Check every table first, then return lazy reads of all of them."""
    names = list(names)
    for name in names:
        check_columns(spark, table_path(tables_dir, name), name, SCHEMAS[name])
    return {n: spark.read.schema(SCHEMAS[n]).parquet(table_path(tables_dir, n)) for n in names}
