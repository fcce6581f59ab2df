"""Portfolio reports against DuckDB; identity clusters and approximations against exact answers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.plans import portfolio as pf

from .helpers import assert_same_rows, duck

SQL_QUERIES = [
    "person_exposure_at_cutoff", "bureau_unmatched_documents", "late_deposit_bookings", "arrears_bucket_summary",
    "arrears_roll_rates", "account_category_at_cutoff", "latest_bureau_position", "monthly_due_vs_paid",
    "monthly_deposit_totals", "deposit_measure_all_functions", "balance_snapshot_dedup",
    "person_identity_clusters", "installment_payment_timeliness", "deposit_concentration_top_persons",
]


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_portfolio_queries_match_sql(spark, sf_dir, name):
    assert_same_rows(getattr(pf, name)(spark, sf_dir), duck(sf_dir), getattr(pf, name.upper() + "_SQL"))


def test_identity_clusters_match_union_find(spark, sf_dir):
    rows = pq.read_table(os.path.join(sf_dir, "persons.parquet")).to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_doc = {}
    for r in rows:
        parent.setdefault(r["person_id"], r["person_id"])
    for r in rows:
        doc = (r["document_id"] or "").strip().upper()
        if doc:
            if doc in by_doc:
                a, b = find(by_doc[doc]), find(r["person_id"])
                parent[max(a, b)] = min(a, b)
            else:
                by_doc[doc] = r["person_id"]
    clusters = {}
    for p in parent:
        clusters.setdefault(find(p), []).append(p)
    want = {p: (min(ms), len(ms)) for ms in clusters.values() for p in ms}
    got = {r.person_id: (r.cluster_id, r.cluster_size) for r in pf.person_identity_clusters(spark, sf_dir).collect()}
    assert got == want


def test_components_on_a_chain_and_a_hot_value(spark):
    # A chain needs several rounds; a value shared by many nodes must not emit pairs.
    links = [(i, f"c{i}") for i in range(1, 9)] + [(i + 1, f"c{i}") for i in range(1, 8)]
    links += [(100 + i, "hot") for i in range(50)] + [(7, "hot")]
    nodes = spark.createDataFrame([(n,) for n in {n for n, _ in links} | {999}], "node bigint")
    df = spark.createDataFrame(links, "node bigint, value string")
    got = {r.node: r.component for r in connected_components(nodes, df, "node", "value").collect()}
    assert all(v == 1 for k, v in got.items() if k != 999)
    assert got[999] == 999


def test_approximations_within_bounds(spark, sf_dir):
    con = duck(sf_dir)
    exact = dict(con.execute("SELECT CAST(date_trunc('month', event_date) AS DATE), COUNT(DISTINCT person_id) "
                             "FROM deposit_movements WHERE event_date IS NOT NULL GROUP BY 1").fetchall())
    got = {r.month: r.distinct_persons_estimate for r in pf.approx_distinct_depositors_monthly(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n
    amounts = {}
    for product, amount in con.execute("SELECT product, CAST(amount AS DOUBLE) FROM deposit_movements "
                                       "WHERE amount IS NOT NULL").fetchall():
        amounts.setdefault(product, []).append(amount)
    rows = pf.deposit_amount_quantiles_approx(spark, sf_dir).collect()
    assert {r.product for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r.product])
        n = len(values)
        assert r.movements == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_exact_median_matches_numpy_with_a_hot_group(spark):
    import random

    import numpy as np

    from ledgerline.operators.quantiles import exact_median

    rng = random.Random(7)
    rows = [(1, float(rng.randint(0, 500))) for _ in range(3000)]  # one group holds most rows
    rows += [(k, float(rng.randint(0, 50))) for k in range(2, 40) for _ in range(rng.randint(1, 6))]
    rows += [(99, None), (98, 5.0), (98, None), (97, 1.0), (97, 3.0)]
    df = spark.createDataFrame(rows, "k bigint, v double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v", partitions=7).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None]
        if vals:
            want[k] = float(np.median(vals))
    assert got == want


def test_exact_median_with_coarse_range_sampling(spark):
    import random

    import numpy as np

    from ledgerline.operators.quantiles import exact_median

    rng = random.Random(11)
    rows = [(k, float(rng.randint(0, 2000))) for k in (1, 2, 3) for _ in range(3000)]
    before = spark.conf.get("spark.sql.execution.rangeExchange.sampleSizePerPartition")
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")
    try:
        df = spark.createDataFrame(rows, "k bigint, v double").repartition(6)
        got = {r.k: r.median for r in exact_median(df, ["k"], "v", partitions=9).collect()}
    finally:
        spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", before)
    want = {k: float(np.median([v for kk, v in rows if kk == k])) for k in (1, 2, 3)}
    assert got == want


def test_top_n_per_group_with_a_hot_group(spark):
    import random

    from ledgerline.operators.ranking import top_n_per_group

    rng = random.Random(3)
    rows = [(1, i, rng.randint(0, 100)) for i in range(2000)] + [(2, i, rng.randint(0, 100)) for i in range(5)]
    df = spark.createDataFrame(rows, "g int, id int, v int").repartition(7)
    got = {(r.g, r.rank): r.id for r in top_n_per_group(df, ["g"], 4, [F.col("v").desc(), F.col("id").asc()]).collect()}
    for g in (1, 2):
        want = sorted([(v, i) for gg, i, v in rows if gg == g], key=lambda t: (-t[0], t[1]))[:4]
        assert [got[(g, k)] for k in range(1, len(want) + 1)] == [i for _, i in want]


def test_components_settle_on_a_long_chain(spark):
    """A chain of 3,000 nodes linked only to their neighbours is one component."""
    links = spark.range(3000).selectExpr("id as node", "explode(array(id, id + 1)) as value")
    got = connected_components(links.select("node").distinct(), links, "node", "value")
    assert got.selectExpr("count(*)", "max(component)").first()[:] == (3000, 0)
