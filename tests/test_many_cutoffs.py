"""Measures for many cut-offs in one pass equal one pass per cut-off, and are summed up by month first."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random
from decimal import Decimal

import pytest

from ledgerline.operators.measures import Measure, multi_cutoff_measures, multi_window_measures

MEASURES = [Measure("sum", "v", "sum"), Measure("n", "v", "count"), Measure("rows", None, "size"), Measure("low", "v", "min"),
            Measure("high", "v", "max"), Measure("mean", "v", "mean")]
MONTHS = {"lm": 0, "lq": 2, "ly": 11}


@pytest.mark.parametrize("days", [(31, 29, 31), (15, 29, 30)])
def test_equals_one_pass_per_cutoff(spark, days):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2, 3, None]), dt.date(2022, 12, 1) + dt.timedelta(days=rng.randint(0, 500)) if rng.random() < 0.97 else None,
             Decimal(rng.randint(-900, 900)) / 100 if rng.random() < 0.8 else None) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k int, d date, v decimal(18,2)").repartition(4)
    cutoffs = [dt.date(2024, m + 1, day) for m, day in enumerate(days)]
    many = multi_cutoff_measures(df, "k", "d", cutoffs, MONTHS, MEASURES)
    got = {(r.k, r.cutoff): r for r in many.collect()}
    count = 0
    for c in cutoffs:
        windows = {w: (dt.date((c.year * 12 + c.month - 1 - n) // 12, (c.month - 1 - n) % 12 + 1, 1), c) for w, n in MONTHS.items()}
        one = multi_window_measures(df, "k", "d", windows, MEASURES)
        assert {f.name: f.dataType for f in one.schema} == {f.name: f.dataType for f in many.schema if f.name != "cutoff"}
        for r in one.collect():
            count += 1
            for name, value in r.asDict().items():
                found = got[r.k, c][name]
                assert found == (pytest.approx(value, rel=1e-12) if isinstance(value, float) else value), (name, r.k, c)
    assert count == len(got)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        many.explain()
    below_expansion = out.getvalue().split("== Initial Plan")[0].split("Generate")[1]
    assert ("HashAggregate" in below_expansion) == (days[0] == 31)
