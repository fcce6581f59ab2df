"""Property tests: windowed measures equal a pandas computation and do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions.dates import window_bounds
from ledgerline.operators.measures import Measure, multi_window_measures
from ledgerline.operators.quantiles import exact_median

CUTOFF = dt.date(2024, 3, 31)
WINDOWS = ("lm", "lq", "ly")

rows_strategy = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4), st.just(1)),  # key 1 is drawn often: a hot key
        st.one_of(st.none(), st.dates(dt.date(2023, 1, 1), dt.date(2024, 5, 31))),
        st.one_of(st.none(), st.integers(-50, 50)),
    ),
    min_size=0, max_size=40,
)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def pandas_measures(rows):
    """Per key and window: (sum, count, max) as the measure rules define them, from pandas."""
    df = pd.DataFrame(rows, columns=["k", "d", "v"]).dropna(subset=["k", "d"])
    out = {}
    for w, (start, end) in window_bounds(CUTOFF, WINDOWS).items():
        part = df[(df["d"] >= start) & (df["d"] <= end)]
        for k, g in part.groupby("k"):
            values = g["v"].dropna()
            out[(int(k), w)] = (int(values.sum()), int(values.count()), None if values.empty else int(values.max()))
    return out


def spark_measures(spark, rows, partitions):
    df = spark.createDataFrame(rows, "k bigint, d date, v int").repartition(partitions)
    result = multi_window_measures(
        df, "k", "d", window_bounds(CUTOFF, WINDOWS),
        [Measure("s", "v", "sum"), Measure("c", "v", "count"), Measure("m", "v", "max")])
    out = {}
    for r in result.collect():
        for w in WINDOWS:
            if r[f"c_{w}"] is not None:
                out[(r.k, w)] = (r[f"s_{w}"], r[f"c_{w}"], r[f"m_{w}"])
            else:
                assert r[f"s_{w}"] is None and r[f"m_{w}"] is None
    return out


@SLOW
@given(rows=rows_strategy)
def test_measures_equal_pandas_and_ignore_partitioning(spark, rows):
    want = pandas_measures(rows)
    assert spark_measures(spark, rows, 1) == want
    assert spark_measures(spark, rows, 5) == want


@SLOW
@given(values=st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(-5, 5))), max_size=50))
def test_exact_median_equals_pandas(spark, values):
    df = spark.createDataFrame(values, "k bigint, v int")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v", partitions=4).collect()}
    frame = pd.DataFrame(values, columns=["k", "v"]).dropna()
    want = {int(k): float(g["v"].median()) for k, g in frame.groupby("k")}
    assert got == want
