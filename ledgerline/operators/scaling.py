"""Mean imputation, standard scaling and unit-length scaling of numeric columns.

Statistics are one-row aggregates over the whole batch (a single pass with
map-side partial aggregation); the few numbers they yield are applied as
literals, so the scaled columns stay plain arithmetic inside whole-stage code
generation.  Scaling uses the *population* deviation, and a column whose
minimum equals its maximum scales to 0 (tested with ``min == max``, not with a
deviation near 0, which floating sums do not reach exactly).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureStats:
    """Scaling statistics of one column."""

    mean: float | None
    std_pop: float | None
    min: float | None
    max: float | None
    rows: int = 0
    nulls: int = 0


def column_stats(df: DataFrame, columns: Sequence[str], fill_zero: bool = False) -> dict[str, FeatureStats]:
    """Mean, population deviation, min, max, rows and nulls of each column, in one pass.

    With ``fill_zero`` the statistics are those of the column after its nulls
    became 0; ``nulls`` always counts the values that were null before.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        if fill_zero:
            x = F.coalesce(x, F.lit(0.0))
        aggs += [
            F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
            F.count_if(F.col(c).isNull()).alias(f"n{i}"),
        ]
    row = df.agg(*aggs).first()
    return {
        c: FeatureStats(row[f"m{i}"], row[f"s{i}"], row[f"lo{i}"], row[f"hi{i}"], row["__rows"], row[f"n{i}"])
        for i, c in enumerate(columns)
    }


def mean_impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls of each column by the column's mean over the whole DataFrame.

    A column whose values are all null has no mean and is an error; an empty
    DataFrame stays empty.  Imputed columns become doubles.
    """
    stats = column_stats(df, columns)
    replaced = {}
    for c in columns:
        s = stats[c]
        if s.rows and s.mean is None:
            raise ValueError(f"column {c!r} has no non-null value to take a mean from")
        value = F.col(c).cast("double")
        replaced[c] = value if s.mean is None else F.coalesce(value, F.lit(float(s.mean)))
    return df.withColumns(replaced)


def z_score(value: Column, stats: FeatureStats) -> Column:
    """``(value - mean) / std_pop``, or 0 when the column is constant or empty."""
    if stats.min is None or stats.max is None or stats.min == stats.max or not stats.std_pop:
        return F.lit(0.0)
    return (value.cast("double") - F.lit(float(stats.mean))) / F.lit(float(stats.std_pop))


def standardize(df: DataFrame, columns: Sequence[str], stats: Mapping[str, FeatureStats] | None = None,
                prefix: str = "z_", fill_zero: bool = True) -> DataFrame:
    """Add ``prefix + name`` z-score columns; the inputs stay unscaled.

    Without ``stats`` they are fitted on ``df`` itself (one score then depends
    on the whole batch); with stored ``stats`` each row is scaled on its own.
    With ``fill_zero`` nulls count as 0, before fitting and scaling.
    """
    if stats is None:
        stats = column_stats(df, columns, fill_zero=fill_zero)
    out = {}
    for c in columns:
        x = F.col(c).cast("double")
        if fill_zero:
            x = F.coalesce(x, F.lit(0.0))
        out[prefix + c] = z_score(x, stats[c])
    return df.withColumns(out)


def l2_normalize(df: DataFrame, columns: Sequence[str], prefix: str = "l2_") -> DataFrame:
    """Scale each row's vector of ``columns`` to unit length; an all-zero row stays zero."""
    norm = F.sqrt(sum((F.col(c).cast("double") * F.col(c).cast("double") for c in columns), F.lit(0.0)))
    return df.withColumns({
        prefix + c: F.when(norm == 0, F.lit(0.0)).otherwise(F.col(c).cast("double") / norm)
        for c in columns
    })
