from __future__ import annotations

import hashlib

import pytest
from pyspark.errors import PySparkException

from ledgerline.llm import warc_archive as wa


def test_records_come_back_byte_by_byte(spark, tmp_path):
    long_page, other = "<p>" + "é\r\n\r\nx" * 300, "<b>" + "y" * 2000
    pages = [(1, "http://a/1", long_page), (2, "http://a/2", long_page), (9, None, long_page), (3, "http://a/3", "short"),
             (4, "http://a/\r\n4", "short"), (5, "http://a/5", None), (6, "http://a/6", ""), (None, "http://a/7", other),
             (8, "http://a/8", other), (8, "http://a/8", other)]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(str(tmp_path / "p"))
    wa.write_archive(spark.read.parquet(str(tmp_path / "p")), str(tmp_path / "a"))
    read = wa.read_archive(spark, str(tmp_path / "a")).select(
        "*", wa.header_value("Page-Number").alias("page"), wa.header_value("WARC-Type").alias("type"),
        wa.header_value("Refers-To-Page-Number").alias("refers_to"), wa.header_value("Content-Length").alias("length"))
    rows = read.collect()
    want = sorted(((p[0] or -1), (p[2] or "").encode()) for p in pages)
    assert sorted((int(r.page or -1), bytes(r.payload)) for r in rows) == want
    assert {r.page: r.refers_to for r in rows if r.type == "revisit" and r.page not in (None, "8")} == {"1": "9", "2": "9"}
    assert sorted(r.type for r in rows if r.page == "8") == ["response", "revisit"]
    for r in rows:
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and len(block) == int(r.length) + 4
        assert f"sha1:{hashlib.sha1(bytes(r.payload)).hexdigest()}".encode() in head
        assert block.endswith(b"\r\n\r\n") and (r.type == "revisit" or bytes(r.payload) in block)
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == len({p for _, p in want})


def test_a_damaged_payload_is_an_error(spark, tmp_path):
    wa.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), str(tmp_path / "a"))
    good = spark.read.parquet(str(tmp_path / "a/payloads"))
    good.selectExpr("payload_key", "CAST('changed for the test' AS BINARY) AS payload").write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/headers")).write.parquet(str(tmp_path / "b/headers"))
    with pytest.raises(PySparkException, match="damaged"):
        wa.read_archive(spark, str(tmp_path / "b")).collect()


def test_an_empty_table_gives_an_empty_archive(spark, tmp_path):
    wa.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert wa.read_archive(spark, str(tmp_path / "a")).count() == 0
