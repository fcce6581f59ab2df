"""Row numbers must survive a change of the cluster between two reads of a table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import simhash
from ledgerline.llm import warc_archive as wa
from ledgerline.llm.corpus import SPLITS_SETTING, packed

CORES = "spark.sql.leafNodeDefaultParallelism"


@pytest.fixture
def table(spark, tmp_path):
    """A table of several row groups and files, with splits small enough to depend on the cores."""
    settings = {"spark.sql.files.openCostInBytes": "1", CORES: "2"}
    fixed = spark.conf.get(SPLITS_SETTING, None)
    for name, value in settings.items():
        spark.conf.set(name, value)
    spark.conf.unset(SPLITS_SETTING)
    path = str(tmp_path / "pages")
    (spark.range(600).select(F.col("id").alias("page_id"), F.lit("http://a/").alias("url"),
                             F.concat(F.lit("page "), F.repeat(F.sha2(F.col("id").cast("string"), 256), 20)).alias("html"))
     .repartition(5, "page_id").write.option("parquet.block.size", 4096).parquet(path))
    yield spark.read.parquet(path)
    for name in settings:
        spark.conf.unset(name)
    spark.conf.set(SPLITS_SETTING, fixed) if fixed else spark.conf.unset(SPLITS_SETTING)


def numbers(table):
    return {r.page_id: r.row_address for r in packed(table).select("doc.page_id", "row_address").collect()}


def test_numbers_stay_when_cores_come_and_go(spark, table):
    before = numbers(table)
    assert len(set(before.values())) == 600
    spark.conf.set(CORES, "16")
    assert numbers(table) == before


def test_a_set_number_of_splits_is_kept(spark, table):
    spark.conf.set(SPLITS_SETTING, "3")
    numbers(table)
    assert spark.conf.get(SPLITS_SETTING) == "3"


def test_jobs_match_rows_across_reads(spark, table, tmp_path, monkeypatch):
    """Both jobs number the rows in one read and look them up in a later one, with other cores by then."""
    def cores_change_after(module):
        real = module.stored

        def stored(df, job):
            done = real(df, job)
            spark.conf.set(CORES, "16")
            return done

        monkeypatch.setattr(module, "stored", stored)

    cores_change_after(wa)
    wa.write_archive(table, str(tmp_path / "a"))
    assert {bytes(r.payload).decode() for r in wa.read_archive(spark, str(tmp_path / "a")).collect()} == {
        r.html for r in table.collect()}
    spark.conf.set(CORES, "2")
    cores_change_after(simhash)
    docs = table.select(F.expr("page_id % 300").alias("doc_id"), F.expr("concat('copy ', page_id % 300)").alias("text"))
    kept = simhash.one_of_each_group(docs, max_bits=0)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(300))
