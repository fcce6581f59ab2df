from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.llm import sharding


def test_shards_keep_the_limit_even_when_one_id_has_a_third_of_all_rows(spark, tmp_path):
    spark.range(6000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 ELSE id END AS doc_id", "repeat('x', 50 + CAST(id % 100 AS INT)) AS text") \
        .write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    sharded = sharding.with_shards(docs, limit=8000).cache()
    sizes = sharded.groupBy("shard", "shard_bytes", "shard_prefix").agg(F.sum(F.length("text")).alias("real")).collect()
    assert sharded.count() == 6000
    assert all(r.real == r.shard_bytes <= 8000 for r in sizes)
    assert len({r.shard for r in sizes}) == len(sizes)
    prefixes = {r.shard_prefix for r in sizes}
    assert not any(p[:n] in prefixes for p in prefixes for n in range(len(p)))
    # Only buckets that were too large have split: joining any two halves again breaks the limit.
    bytes_of = {r.shard_prefix: r.real for r in sizes}
    for p in prefixes:
        parent = sum(b for q, b in bytes_of.items() if q.startswith(p[:-1]))
        assert parent > 8000
    sharding.write_shards(sharded, str(tmp_path / "out"))
    assert all(len([f for f in os.listdir(tmp_path / "out" / d) if f.startswith("part")]) == 1
               for d in os.listdir(tmp_path / "out") if d.startswith("shard="))


def test_odd_rows_and_a_text_over_the_limit(odd_docs, no_docs):
    rows = sharding.with_shards(odd_docs, limit=3000).collect()
    assert len(rows) == odd_docs.count()
    large = [r for r in rows if r.shard_bytes > 3000]
    assert sorted(r.doc_id for r in large) == [7, 9] and len({r.shard for r in large}) == 2
    assert {r["size"] for r in rows} == {"extra"}
    assert sharding.with_shards(no_docs).count() == 0
