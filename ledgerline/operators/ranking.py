"""Top-k and preview.

``top_k`` is ``orderBy(...).limit(k)``, which Spark plans as a
``TakeOrderedAndProject``: every task keeps only its own best ``k`` rows and a
single final merge sees at most ``k`` rows per task, so no full sort or
shuffle of the input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a ``rank`` 1..k; ``order`` must be a total order."""
    if k < 0:
        raise ValueError("k must not be negative")
    best = df.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded work.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def preview(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under ``order``."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, keys: list[str], n: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order`` (a total order), ranked 1..n, exactly.

    Spark limits each group to ``n`` rows per task before the shuffle, so a
    large group is not gathered in one task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col(rank_col) <= n).withColumn(rank_col, F.col(rank_col).cast("int"))
