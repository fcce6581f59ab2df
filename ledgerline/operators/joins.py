"""Joins that attach features to a fact, by key or as of a day, without adding or dropping fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach(fact: DataFrame, features: DataFrame, key: str | Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left-join ``features`` on ``key``; a clash of non-key column names is an error.

    A fact row whose key has no match keeps nulls in the attached columns.  With
    ``null_safe`` a null key matches a null key, as pandas merges do.
    Duplicate keys on the right multiply fact rows, as any join does; the
    feature builders return one row per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    clash = (set(fact.columns) & set(features.columns)) - set(keys)
    if clash:
        raise ValueError(f"columns {sorted(clash)} exist on both sides of the join on {keys}")
    if not null_safe:
        return fact.join(features, keys, "left")
    if len(keys) != 1:
        raise ValueError("a null-safe join takes a single key")
    right = features.withColumnRenamed(key, "__right_key")
    joined = fact.join(right, fact[key].eqNullSafe(right["__right_key"]), "left")
    return joined.drop("__right_key")


def build_snapshot(fact: DataFrame, parts: Sequence[tuple[DataFrame, str | Sequence[str]]]) -> DataFrame:
    """Fold left joins of ``(features, key)`` onto ``fact``.

    Parts should be grouped by key: consecutive joins on the same key reuse the
    fact's hash partitioning, so the fact is shuffled once per distinct key,
    and feature tables that come out of a ``groupBy`` on that key need no
    shuffle of their own.
    """
    out = fact
    for features, key in parts:
        out = attach(out, features, key)
    return out


def as_of(rows: DataFrame, facts: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """``rows`` with the struct ``value`` of the newest fact of their ``key`` up to their own ``day``; null where none is.

    ``facts`` has one row per ``key`` and ``day``.  Facts and the distinct days
    asked for run past each other in order, so that neither side is multiplied
    by the other, and a key costs as many steps as it has days.
    """
    asked = rows.select(key, day).distinct().withColumn("__asked", F.lit(True))
    known = facts.select(key, day, value, F.lit(False).alias("__asked"))
    # On one day facts come before the question.
    upto = Window.partitionBy(key).orderBy(day, "__asked").rowsBetween(Window.unboundedPreceding, 0)
    answered = known.unionByName(asked, allowMissingColumns=True).withColumn(
        value, F.last(value, ignorenulls=True).over(upto)).where("__asked").drop("__asked")
    return rows.join(answered, [key, day], "left")
