from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import mixing
from tests.llm.conftest import prose


def test_targets_follow_weights_up_to_the_cap():
    got = mixing.capped_targets({"b": 100, None: 100, "a": 10, "c": 100}, (3, 1, 2), 1.5, 2)
    assert got["a"] == 20 and sum(got.values()) == pytest.approx(1.5 * 310)
    # b, c and null weigh 1, 2 and 3; null is capped too, then c.
    assert got[None] == 200 and got["c"] == pytest.approx((465 - 220) * 2 / 3) and got["b"] == pytest.approx((465 - 220) / 3)


def test_flow_repeats_no_more_than_it_must():
    patterns = [(["a"], 4.0), (["a", "b"], 6.0), (["b", "c"], 3.0), (["c"], 1.0)]
    quotas = {"a": 8.0, "b": 4.0, "c": 5.0}
    took = mixing.cheapest_flow(patterns, quotas, 2)
    assert sum(took) == pytest.approx(17) and all(t <= 2 * s for t, (_, s) in zip(took, patterns))
    repeated = sum(max(0, t - s) for t, (_, s) in zip(took, patterns))
    # The least repetition over every whole-numbered way to fill the quotas.
    best = min(sum(max(0, t - s) for t, (_, s) in zip(ts, patterns))
               for aa, ab, bb, bc, cc in [(x, 8 - x, y, 4 - y, 0) for x, y in product(range(9), range(5))]
               for c1 in range(6) for ts in [(aa, ab + bb, bc + c1, 5 - c1)]
               if all(0 <= t <= 2 * s for t, (_, s) in zip(ts, patterns)))
    assert repeated == pytest.approx(best)


def test_sources_meet_their_targets_and_reruns_agree(spark, tmp_path):
    rows = [(i, prose(i, 5 + i * 7 % 60), "hot" if i % 3 else f"s{i % 4}") for i in range(1500)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    first = mixing.mix(docs, F.array("source")).cache()
    for r in first.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert r.taken == pytest.approx(r.target, rel=0.01)
    assert first.where("taken > 2 * size OR taken <> size * times").count() == 0
    again = mixing.mix(docs.repartition(7), F.array("source"))
    assert {(r.doc_id, r.taken) for r in first.collect()} == {(r.doc_id, r.taken) for r in again.collect()}
    copies = mixing.training_mix(docs, F.array("source"))
    assert copies.columns == docs.columns and copies.count() == first.agg(F.sum("times")).first()[0]


def test_odd_rows(odd_docs, no_docs):
    rows = mixing.mix(odd_docs, F.array("source")).collect()
    assert len(rows) == odd_docs.count()
    assert all(r["size"] == len((r.text or "").encode().split()) and r.taken <= 2 * r["size"] for r in rows)
    assert mixing.mix(no_docs, F.array("source")).count() == 0


def test_the_mix_keeps_columns_named_like_its_own(spark, odd_docs):
    names = ("size", "sources", "_sources", "copy", "times", "taken", "target", "row_address")
    docs = odd_docs.select("doc_id", "text", "source", *(F.concat(F.lit(f"{n} of "), F.coalesce("doc_id", F.lit(0))).alias(n) for n in names))
    rows = mixing.training_mix(docs, F.array("source")).collect()
    assert rows and all(r[n] == f"{n} of {r.doc_id or 0}" for r in rows for n in names)
