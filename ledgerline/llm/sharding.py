"""Shards of bounded size by extendible hashing.

Every row has a 62-bit code: 40 bits hashed from its id, so a document keeps
its place when others come and go, and 22 bits hashed from its place in the
stored table, so that rows with one and the same id can still be parted.  A
bucket is a prefix of the code.  The directory starts with one bucket for
everything; only buckets over the byte limit split on their next bit, until
each fits or holds a single row.

The sizes come from counts by prefix, several bits per pass, and only rows of
buckets that are still too large are counted again.  The driver holds at most
about a million such counts and the directory itself, one entry per shard; the
tasks look codes up in the sorted bucket starts (8 bytes per shard).
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import packed, read, row_address, small_table, stored

CODE_BITS = 62
#: Most counts by prefix that one pass brings to the driver, as a power of two.
PASS_BITS = 20
SHARD_BYTES = 128 << 20


def row_code(doc_id: Column, address: Column) -> Column:
    of_id = F.shiftrightunsigned(F.xxhash64(doc_id), 24)
    return F.shiftleft(of_id, 22).bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id, address), 42))


def split_buckets(prefixes: np.ndarray, sizes: np.ndarray, rows: np.ndarray, depth: int, bits: int,
                  limit: int) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Split buckets of ``depth`` bits by up to ``bits`` more.

    ``prefixes`` have ``depth + bits`` bits, with the bytes and rows of each.
    Returns the buckets that fit as (first code, depth, bytes), and the
    prefixes that are too large even with all their bits.
    """
    done: list[tuple[int, int, int]] = []
    for more in range(bits + 1):
        bucket, of = np.unique(prefixes >> (bits - more), return_inverse=True)
        total = np.zeros(len(bucket), np.int64)
        count = np.zeros(len(bucket), np.int64)
        np.add.at(total, of, sizes)
        np.add.at(count, of, rows)
        fits = (total <= limit) | (count <= 1) | (depth + more == CODE_BITS)
        done += [(int(b) << (CODE_BITS - depth - more), depth + more, int(t)) for b, t in zip(bucket[fits], total[fits])]
        rest = ~fits[of]
        prefixes, sizes, rows = prefixes[rest], sizes[rest], rows[rest]
    return done, prefixes


def shard_directory(codes: DataFrame, limit: int) -> list[tuple[int, int, int]]:
    """(first code, depth, bytes) of every shard, sorted, for rows of (``code``, ``size``)."""
    spark = codes.sparkSession
    largest = codes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    directory: list[tuple[int, int, int]] = []
    depth, too_large = 0, np.zeros(1, np.int64)
    while len(too_large):
        room = max(1, PASS_BITS - ceil(log2(len(too_large))))
        bits = min(room, CODE_BITS - depth, max(1, ceil(log2(max(2.0, largest / limit))) + 3))
        rows = codes
        if depth:
            of = small_table(spark, [(int(b),) for b in too_large], "bucket long")
            rows = codes.join(of, F.shiftright("code", CODE_BITS - depth) == of["bucket"], "left_semi")
        counted = (rows.groupBy(F.shiftright("code", CODE_BITS - depth - bits).alias("prefix"))
                   .agg(F.sum("size").alias("size"), F.count("*").alias("rows")).toPandas())
        done, too_large = split_buckets(counted["prefix"].to_numpy(np.int64), counted["size"].to_numpy(np.int64),
                                        counted["rows"].to_numpy(np.int64), depth, bits, limit)
        directory += done
        depth += bits
    return sorted(directory)


def with_shards(docs: DataFrame, limit: int = SHARD_BYTES, text: str = "text") -> DataFrame:
    """``docs`` with ``shard``, ``shard_prefix`` (the bits that name its bucket) and ``shard_bytes``.

    A row's size is the UTF-8 bytes of its text; null and empty texts count
    nothing.  Shards stay within ``limit`` bytes, except that a single larger
    text has a shard of its own.  Repeated rows and null ids are spread like
    any others.  An empty table gives no rows.  Columns of ``docs`` with the
    names of the added ones are replaced.
    """
    if limit < 1:
        raise ValueError("the byte limit must be positive")
    code = row_code(F.col("doc_id"), row_address(docs))
    directory = shard_directory(stored(docs.select(
        code.alias("code"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size")), "shard-codes"), limit)
    starts = docs.sparkSession.sparkContext.broadcast(np.array(directory, np.int64).reshape(-1, 3))

    @F.pandas_udf("shard int, shard_prefix string, shard_bytes long")
    def look_up(codes: pd.Series) -> pd.DataFrame:
        buckets = starts.value
        at = np.searchsorted(buckets[:, 0], codes.to_numpy(np.int64), side="right") - 1
        named = {i: f"{buckets[i, 0]:062b}"[:buckets[i, 1]] for i in np.unique(at)}
        return pd.DataFrame({"shard": at.astype(np.int32), "shard_prefix": [named[i] for i in at],
                             "shard_bytes": buckets[at, 2]})

    own = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "shard_prefix", "shard_bytes")]
    return (packed(docs).withColumn("found", look_up(row_code(F.col("doc.doc_id"), F.col("row_address"))))
            .select(*own, "found.*"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=<n>`` under ``path``; a shard is one file, written by one task."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document, with the bytes of the document and of its shard."""
    sharded = with_shards(read(spark, tables_dir, "documents"))
    return sharded.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("text_bytes"),
                          "shard", "shard_prefix", "shard_bytes")
