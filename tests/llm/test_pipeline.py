"""The whole chain of corpus stages over small tables with odd rows."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import ODD_ROWS, prose


def test_the_chain_keeps_clean_documents_and_their_columns(spark, tmp_path):
    item = prose(900, 40) + " " + prose(901, 20)
    good = {i: prose(i, 80 + i % 40) + "." for i in range(100, 400)}
    poor = {i: "#$ %& " * 60 + prose(i, 10) for i in range(400, 460)}
    copies = {i: good[100] for i in range(500, 520)}
    leaks = {600: f"{prose(600, 50)} {item} {prose(601, 50)}"}
    texts = [*ODD_ROWS, *good.items(), *poor.items(), *copies.items(), *leaks.items()]
    docs = spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", "a", "b", "c") for i, t in texts],
                                 "doc_id long, text string, lang string, source string, size string, _sources string, _copy string")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i in good)) for i in [*good, *poor]], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns[:7] == docs.columns
    rows = out.collect()
    assert all((r["size"], r._sources, r._copy) == ("a", "b", "c") for r in rows)
    ids = {r.doc_id for r in rows}
    assert not ids & {*poor, *leaks} and len(ids & {100, *copies}) == 1
    assert len(ids & good.keys()) > 0.95 * len(good)
    assert all(r.text == (good | copies).get(r.doc_id, r.text) for r in rows)

    spark.read.parquet(str(tmp_path / "documents.parquet")).where("doc_id = -1").write.parquet(str(tmp_path / "none" / "documents.parquet"))
    for name in ("labels", "benchmark"):
        spark.read.parquet(str(tmp_path / f"{name}.parquet")).write.parquet(str(tmp_path / "none" / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
