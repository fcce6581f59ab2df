"""Look-back measures: aggregates per key over date windows.

``window_measure`` aggregates one date range; ``multi_window_measures`` computes
the same measures over several windows in a single scan and a single
``groupBy``, with one conditional aggregate per window and measure.  All
aggregates used here are decomposable (or rewritten by Spark into decomposable
steps), so a key that holds a large share of the rows is pre-aggregated on the
map side before the shuffle.  Exact medians are found by rank over
range-partitioned values (``operators.quantiles``) and joined on the key.

Semantics:

* rows with a null key or a null date are ignored;
* a key with no row in a window has null in all of that window's columns
  ("no rows" is not zero); with rows, ``sum`` skips nulls and is 0 when all
  values are null, ``count`` counts non-null values, the rest skip nulls.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import month_end
from ledgerline.operators.quantiles import exact_median

AggFunc = str | Callable[[Column], Column]

#: Aggregate names accepted in a measure spec (pandas names).
SUPPORTED_FUNCS: tuple[str, ...] = (
    "sum", "mean", "min", "max", "median", "count", "size", "nunique", "std", "var",
    "first", "last",
)


@dataclass(frozen=True)
class Measure:
    """One output measure: ``name`` (window suffix added), source ``column`` and function.

    ``func`` is a pandas-style name from ``SUPPORTED_FUNCS`` or a
    ``Column -> Column`` aggregate.  ``first`` and ``last`` need ``order``: the
    columns that define which non-null row comes first.
    """

    name: str
    column: str | None
    func: AggFunc
    order: tuple[str, ...] = ()


def _aggregate(m: Measure, value: Column, in_window: Column) -> Column:
    func = m.func
    if callable(func):
        return func(value)
    if func == "sum":
        return F.coalesce(F.sum(value), F.lit(0))
    if func == "mean":
        return F.avg(value.cast("double"))
    if func == "min":
        return F.min(value)
    if func == "max":
        return F.max(value)
    if func == "median":
        raise ValueError("median is computed by rank in multi_window_measures")
    if func == "count":
        return F.count(value)
    if func == "size":
        return F.count_if(in_window)
    if func == "nunique":
        return F.count_distinct(value)
    if func == "std":
        return F.stddev_samp(value)
    if func == "var":
        return F.var_samp(value)
    if func in ("first", "last"):
        if not m.order:
            raise ValueError(f"measure {m.name!r}: {func} needs an order column")
        ordering = F.struct(*[F.col(c) for c in m.order])
        guarded = F.when(value.isNotNull(), ordering)
        return F.min_by(value, guarded) if func == "first" else F.max_by(value, guarded)
    raise ValueError(f"measure {m.name!r}: unsupported function {func!r}")


#: Measures that can be put together from months: what to keep of each month, and how to merge it.
MONTHLY_PARTS = {
    "sum": (lambda v: [F.sum(v)], lambda s: F.coalesce(F.sum(s), F.lit(0))),
    "count": (lambda v: [F.count(v)], lambda n: F.coalesce(F.sum(n), F.lit(0))),
    "size": (lambda v: [F.count(F.lit(1))], lambda n: F.coalesce(F.sum(n), F.lit(0))),
    "min": (lambda v: [F.min(v)], lambda x: F.min(x)),
    "max": (lambda v: [F.max(v)], lambda x: F.max(x)),
    "mean": (lambda v: [F.sum(v.cast("double")), F.count(v)], lambda s, n: F.try_divide(F.sum(s), F.sum(n))),
}


def _validate(keys: Sequence[str], measures: Sequence[Measure]) -> None:
    if not keys:
        raise ValueError("measures need at least one key column")
    if not measures:
        raise ValueError("measures need at least one measure spec")
    for m in measures:
        if not callable(m.func) and m.func not in SUPPORTED_FUNCS:
            raise ValueError(f"measure {m.name!r}: unsupported function {m.func!r}")


def multi_window_measures(
    df: DataFrame,
    keys: str | Sequence[str],
    date_col: str,
    windows: Mapping[str, tuple[dt.date, dt.date]],
    measures: Sequence[Measure],
    name_pattern: str = "{measure}_{window}",
) -> DataFrame:
    """Per key, every measure over every window, from one scan and one ``groupBy``.

    ``windows`` maps a window name to its inclusive ``(start, end)`` dates.  The
    scan is filtered to the union of the windows with plain column-against-
    literal comparisons, so the range reaches the Parquet reader as pushed
    filters.  Output columns come window by window, in the given orders.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    _validate(keys, measures)
    if not windows:
        raise ValueError("measures need at least one window")
    date = F.col(date_col)
    lo = min(s for s, _ in windows.values())
    hi = max(e for _, e in windows.values())
    flags = {w: (date >= F.lit(s)) & (date <= F.lit(e)) for w, (s, e) in windows.items()}
    any_window = None
    for flag in flags.values():
        any_window = flag if any_window is None else (any_window | flag)
    base = df
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    base = base.where(date.isNotNull() & (date >= F.lit(lo)) & (date <= F.lit(hi)))
    if len(windows) > 1 and not _nested(windows):
        base = base.where(any_window)
    aggs = []
    medians = []
    for w, flag in flags.items():
        present = F.count_if(flag) > 0
        for m in measures:
            name = name_pattern.format(measure=m.name, window=w)
            if m.func == "median":
                medians.append((name, w, m))
                aggs.append(F.lit(None).cast("double").alias(name))
                continue
            value = F.when(flag, F.col(m.column)) if m.column is not None else F.when(flag, F.lit(1))
            expr = _aggregate(m, value, flag)
            aggs.append(F.when(present, expr).alias(name))
    out = base.groupBy(*keys).agg(*aggs)
    for name, w, m in medians:
        # Exact medians by rank: a key holding many rows is never gathered in one task.
        s, e = windows[w]
        rows = base.where((date >= F.lit(s)) & (date <= F.lit(e)))
        med = exact_median(rows, keys, m.column, out="__median")
        out = out.drop(name).join(med, keys, "left").withColumnRenamed("__median", name)
    if medians:
        out = out.select(*keys, *[a for a in _output_names(windows, measures, name_pattern)])
    return out


def _output_names(windows, measures, name_pattern) -> list[str]:
    return [name_pattern.format(measure=m.name, window=w) for w in windows for m in measures]


def _nested(windows: Mapping[str, tuple[dt.date, dt.date]]) -> bool:
    """True when the widest window contains all others, so the range filter suffices."""
    lo = min(s for s, _ in windows.values())
    hi = max(e for _, e in windows.values())
    return (lo, hi) in set(windows.values())


def window_measure(
    df: DataFrame,
    date_col: str,
    start: dt.date,
    end: dt.date,
    keys: str | Sequence[str],
    measures: Sequence[Measure],
    suffix: str | None = None,
) -> DataFrame:
    """Per key, each measure over rows whose date lies in ``[start, end]``.

    Output names are ``name`` or ``name_suffix``.  Rows with a null key or date
    are ignored, repeated rows count.
    """
    pattern = "{measure}" if suffix is None else "{measure}_{window}"
    return multi_window_measures(df, keys, date_col, {suffix or "w": (start, end)}, measures,
                                 name_pattern=pattern)


def multi_cutoff_measures(
    df: DataFrame,
    keys: str | Sequence[str],
    date_col: str,
    cutoffs: Sequence[dt.date],
    window_months: Mapping[str, int],
    measures: Sequence[Measure],
    cutoff_col: str = "cutoff",
    name_pattern: str = "{measure}_{window}",
) -> DataFrame:
    """``multi_window_measures`` for many cut-offs at once, keyed by (keys, cut-off).

    ``window_months`` maps a window name to how many months before the
    cut-off's month it starts; every window ends at its cut-off.  One scan of
    the fact serves every cut-off, and the result equals running
    ``multi_window_measures`` per cut-off.  With cut-offs on month ends, whole
    months lie in a window or outside it: rows are first summed up by key and
    month, and only these few are expanded to the cut-offs.  Other cut-offs, and
    measures that cannot be put together from months, expand the rows.  Medians
    are not supported here.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    _validate(keys, measures)
    if any(m.func == "median" for m in measures):
        raise ValueError("medians need one cut-off at a time")
    date = F.col(date_col)
    widest = max(window_months.values())

    def start(c: Column, months: int) -> Column:
        return F.trunc(F.add_months(c, -months), "MM")

    lo = min(cutoffs)
    first_start = dt.date(lo.year, lo.month, 1)
    index = first_start.year * 12 + first_start.month - 1 - widest
    scan_lo = dt.date(index // 12, index % 12 + 1, 1)
    base = df
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    base = base.where(date.isNotNull() & (date >= F.lit(scan_lo)) & (date <= F.lit(max(cutoffs))))
    candidates = F.array(*[F.lit(c) for c in sorted(set(cutoffs))])
    monthly = all(m.func in MONTHLY_PARTS for m in measures) and all(c == month_end(c) for c in cutoffs)
    if monthly:
        base = base.groupBy(*keys, F.trunc(date, "MM").alias("__month")).agg(
            *(part.alias(f"__{i}_{k}") for i, m in enumerate(measures)
              for k, part in enumerate(MONTHLY_PARTS[m.func][0](F.col(m.column) if m.column is not None else F.lit(1)))))
        date = F.col("__month")
    matching = F.filter(candidates, lambda c: (date <= c) & (date >= start(c, widest)))
    expanded = base.withColumn(cutoff_col, F.explode(matching))
    cut = F.col(cutoff_col)
    aggs = []
    for w, months in window_months.items():
        flag = (date >= start(cut, months)) & (date <= cut)
        present = F.count_if(flag) > 0
        for i, m in enumerate(measures):
            if monthly:
                parts = [F.when(flag, F.col(c)) for c in base.columns if c.startswith(f"__{i}_")]
                merged = MONTHLY_PARTS[m.func][1](*parts)
                if m.func != "mean":
                    merged = merged.cast(base.schema[f"__{i}_0"].dataType)
            else:
                value = F.when(flag, F.col(m.column)) if m.column is not None else F.when(flag, F.lit(1))
                merged = _aggregate(m, value, flag)
            aggs.append(F.when(present, merged).alias(name_pattern.format(measure=m.name, window=w)))
    return expanded.groupBy(*keys, cutoff_col).agg(*aggs)
