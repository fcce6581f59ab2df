"""Reads of the corpus tables and the few helpers that several corpus jobs share."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

#: Characters that separate words: space and the ASCII controls tab to carriage return.
WORD_SEPARATORS = " \t\n\x0b\f\r"
#: Least number of splits of a table's files; by default the cores of the moment.
SPLITS_SETTING = "spark.sql.files.minPartitionNum"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``<tables_dir>/<name>.parquet``, a file or a folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that later steps do not recompute it."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_address(docs: DataFrame) -> Column:
    """A number for every row of a stored table that tells repeated rows apart and stays the same when read again.

    It follows from the row's place in its file split.  Spark cuts files by the
    cores at hand unless told a number of splits, so a lost or added executor
    would renumber the rows between two reads.  The first use in a session
    therefore fixes that number, unless the session already has one.
    """
    spark = docs.sparkSession
    if spark.conf.get(SPLITS_SETTING, None) is None:
        spark.conf.set(SPLITS_SETTING, str(spark.sparkContext.defaultParallelism))
    return F.monotonically_increasing_id()


def packed(docs: DataFrame) -> DataFrame:
    """(``doc``, ``row_address``): whole rows as one column, so that added names cannot clash with theirs."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       row_address(docs).alias("row_address"))


def select_rows(docs: DataFrame, addresses: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose ``row_address`` is (``left_semi``) or is not (``left_anti``) among ``addresses``."""
    return packed(docs).join(addresses.select("row_address"), "row_address", how).select("doc.*")


def small_table(spark: SparkSession, rows: list[tuple], schema: str, broadcast_rows: int = 100_000) -> DataFrame:
    """A table of rows that the job knows, broadcast in joins unless there are more than ``broadcast_rows``."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= broadcast_rows else table


def words(text: Column) -> Column:
    """Array of the words of ``text``; null and blank texts give an empty array."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_SEPARATORS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def training_fold(doc_id: Column) -> Column:
    """True for the four fifths of documents whose labels may be learned from; false for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0, F.lit(False))


def one_label_each(labels: DataFrame, label: str) -> DataFrame:
    """(``doc_id``, ``label``) with one 0/1 label per document: the larger one where repeated rows disagree."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
            .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))


def column_batches(batches: Iterator, *names: str) -> Iterator[tuple]:
    """The named columns of Arrow batches as Python lists, without empty batches."""
    for batch in batches:
        if batch.num_rows:
            yield tuple(batch.column(n).to_pylist() for n in names)
