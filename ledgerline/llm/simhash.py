"""Near-duplicate documents by SimHash fingerprints and an inverted index of their bytes.

A fingerprint has eight bytes.  Two fingerprints that differ in at most three
bits differ in at most three bytes, so they share at least five of the eight
positional bytes.  The index finds such pairs without listing the pairs of a
single common byte: its postings are keyed by four positional bytes at once.
Fourteen of the seventy choices of four positions are enough, because whatever
three positions two fingerprints differ in, one of the fourteen avoids them.
Within a posting the shared positional bytes of a pair are tallied, pairs
below the guaranteed minimum are dropped, and the rest is verified by the
number of differing bits.

Equal fingerprints are merged before the index is built, so copies cost one
entry.  Each posting gives only the links that connect its members (at most
one per member), never all pairs.  Postings with many members are cut into
blocks, and each pair of blocks is a group of its own, so no task holds more
than two blocks of a posting.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import column_batches, read, row_address, select_rows, stored
from ledgerline.operators.components import component_labels

FINGERPRINT_BYTES = 8
#: Shingles whose bits are summed at once, so that a very long text needs no more memory than a short one.
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the XXH64 hashes of all word shingles, repeats included; 0 for a text without words."""
    w = (text or b"").lower().split()
    if not w:
        return 0
    shingles = (map(b" ".join, zip(*(w[i:] for i in range(shingle_words)))) if len(w) >= shingle_words
                else [b" ".join(w)])
    hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], dtype=">u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[i:i + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """(``doc_id``, ``row_address``, ``fp``): each row's fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows, texts in column_batches(batches, "doc_id", "row_address", "body"):
            prints = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(rows, pa.int64()),
                                   pa.array(prints.view(np.int64))], ["doc_id", "row_address", "fp"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        row_address(docs).alias("row_address"), F.col(text).cast("binary").alias("body"))
            .mapInArrow(run, "doc_id long, row_address long, fp long"))


def posting_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Choices of byte positions of which any two fingerprints within ``max_bits`` share at least one in full."""
    if not 0 <= max_bits < FINGERPRINT_BYTES:
        raise ValueError("the byte index serves distances of 0 to 7 bits")
    if max_bits > 3:
        return list(combinations(range(FINGERPRINT_BYTES), FINGERPRINT_BYTES - max_bits))
    # Positions whose numbers cancel under exclusive or: every three positions lie in exactly one
    # of these fourteen quadruples, and the other four positions form a quadruple of the list too.
    return [q for q in combinations(range(FINGERPRINT_BYTES), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one posting wherever a chain of close pairs does."""
    left, found = np.unique(prints), []
    need = FINGERPRINT_BYTES - max_bits
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            differ = left ^ at
            shared = (differ.view(np.uint8).reshape(-1, FINGERPRINT_BYTES) == 0).sum(axis=1)
            near = (shared >= need) & (np.bitwise_count(differ.view(np.uint64)) <= max_bits)
            if near.any():
                found += [(int(at), int(x)) for x in left[near]]
                reached += list(left[near])
                left = left[~near]
    return found


def fingerprint_links(prints: DataFrame, max_bits: int = 3, block: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct values of ``prints.fp`` within ``max_bits`` differing bits."""
    positions = posting_positions(max_bits)

    def masked(chosen: tuple[int, ...]) -> int:
        mask = int.from_bytes(bytes(0xFF if i in chosen else 0 for i in range(FINGERPRINT_BYTES)), "big")
        return mask - (1 << 64) if mask >> 63 else mask

    postings = prints.select("fp", F.posexplode(F.array(*(
        F.col("fp").bitwiseAND(F.lit(masked(p)).cast("long")) for p in positions))).alias("choice", "shared")
    ).withColumn("posting", F.xxhash64("choice", "shared"))
    large = (postings.groupBy("posting").count().where(F.col("count") > block)
             .select("posting", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    dealt = (postings.join(large, "posting", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("fp", F.xxhash64("posting", F.least("own", "other"), F.greatest("own", "other")).alias("grp")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group may go on in the next batch."""
        open_groups, open_prints = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(groups: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.empty(0, int)
            sizes = np.diff(np.r_[starts, len(groups)])
            found = [x for s, n in zip(starts[sizes > 1], sizes[sizes > 1])
                     for x in spanning_links(values[s:s + n], max_bits)]
            a, b = zip(*found) if found else ((), ())
            return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            groups = np.r_[open_groups, batch.column("grp").to_numpy()]
            values = np.r_[open_prints, batch.column("fp").to_numpy()]
            if len(groups):
                last = np.searchsorted(groups, groups[-1])
                yield links(groups[:last], values[:last])
                open_groups, open_prints = groups[last:], values[last:]
        yield links(open_groups, open_prints)

    return dealt.repartition("grp").sortWithinPartitions("grp").mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Each row's fingerprint and group.

    Returns ``doc_id``, ``row_address``, ``fp`` and ``component_id``, the
    smallest ``doc_id`` reachable over links of at most ``max_bits`` differing
    bits.  Null and blank texts share fingerprint zero and are linked like any
    other.  Rows without an id take part; a group of only such rows has a null
    ``component_id``.  An empty table gives no rows.
    """
    rows = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    labels = component_labels(fingerprint_links(distinct, max_bits), "a", "b")
    rooted = distinct.join(labels, distinct["fp"] == labels["node"], "left").select(
        "fp", "doc_id", F.coalesce("component", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(rooted.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, and of repeated ids one row."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_address")
    kept = groups.groupBy("root").agg(F.min(order)["row_address"].alias("row_address"))
    return select_rows(docs, kept, "left_semi")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, tables_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
