"""Text quality by the votes of the most similar labelled documents.

Texts become vectors by latent semantic analysis.  The terms are not words but
what tells prose from junk in any language: runs of three character classes
(such as letters, symbol, blank) and how words and lines repeat.  Term weights
and the projection are fitted on a sample of labelled documents of bounded
size; their vectors are sent to all tasks.  Every document is then compared
with all of them in blocks, exactly, and the nearest vote with their
similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import column_batches, one_label_each, read, row_address, select_rows, training_fold

#: Character classes by their characters; bytes outside ASCII count as small letters, the rest as class 0.
CLASSES = (b"", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n\r", b".,;:",
           b"!?", b"#*$%&|<>", b"'\"()[]{}", b"-_/\\@=+~^`")
REPEATS = 3
TERMS = len(CLASSES) ** 3 + REPEATS
BYTES_AT_ONCE = 1 << 20


def class_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[128:] = 1
    for number, characters in enumerate(CLASSES):
        table[list(characters)] = number
    return table


CLASS_OF = class_table()


def term_counts(text: bytes | None) -> np.ndarray:
    """Counts of all terms in one text; a text without characters has none."""
    counts = np.zeros(TERMS, np.float32)
    data = np.frombuffer(text or b"", np.uint8)
    n = len(CLASSES)
    for i in range(0, len(data), BYTES_AT_ONCE):
        kind = CLASS_OF[data[i:i + BYTES_AT_ONCE]]
        kind = kind[np.r_[True, kind[1:] != kind[:-1]]]  # a word of any length is one letter run
        counts[:n ** 3] += np.bincount((kind[:-2] * n + kind[1:-1]) * n + kind[2:], minlength=n ** 3)[:n ** 3]
    words, lines = (text or b"").split(), [x for x in (text or b"").split(b"\n") if x.strip()]
    counts[-3] = len(words) - len(set(words))
    counts[-2] = sum(map(bytes.__eq__, words, words[1:]))
    counts[-1] = sum(map(len, lines)) - sum(map(len, set(lines)))
    return counts


@dataclass(frozen=True)
class NeighborModel:
    """Term weights, projection, and the vectors and labels of the sample."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbors: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        return unit(unit(np.log1p(counts) * self.weights) @ self.projection)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, each weighted by its cosine."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        cosine = self.embed(counts) @ self.vectors.T
        k = min(self.neighbors, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(cosine, near, 1), 1e-6, None).astype(np.float64) ** 8
        return np.clip((weight * self.labels[near]).sum(1) / weight.sum(1), 0.0, 1.0)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit(counts: np.ndarray, labels: np.ndarray, dimensions: int = 32, neighbors: int = 15) -> NeighborModel:
    """Fit on term counts and 0/1 labels; without rows every score is 0.5."""
    counts = np.asarray(counts, np.float32).reshape(-1, TERMS)
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1).astype(np.float32)
    terms = unit(np.log1p(counts) * weights)
    _, axes = np.linalg.eigh((terms.T @ terms).astype(np.float64))
    projection = axes[:, ::-1][:, :dimensions].astype(np.float32)
    return NeighborModel(weights, projection, unit(terms @ projection), np.asarray(labels, np.float64), neighbors)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` documents of each label with a text, chosen by a hash of their id: (``body``, ``label``)."""
    usable = labels.where(training_fold(F.col("doc_id")))
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for k in (0, 1)]
    return docs.join(chosen[0].unionByName(chosen[1]), "doc_id").select(F.col("text").cast("binary").alias("body"), "label")


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> NeighborModel:
    """Fit on a sample of at most ``per_label`` documents per label, outside the held-out fifth.

    Texts stay on the executors; the driver gets the term counts of the sample.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, marks in column_batches(batches, "body", "label"):
            yield pa.record_batch([pa.array([term_counts(t).tobytes() for t in texts]), pa.array(marks, pa.int32())],
                                  ["counts", "label"])

    rows = labelled_sample(docs, one_label_each(labels, "quality"), per_label).mapInArrow(
        run, "counts binary, label int").collect()
    rows = sorted((bytes(r.counts), r.label) for r in rows)
    return fit(np.array([np.frombuffer(c, np.float32) for c, _ in rows]), np.array([y for _, y in rows]))


def score_documents(docs: DataFrame, model: NeighborModel, text: str = "text", block: int = 512) -> DataFrame:
    """(``row_address``, ``doc_id``, ``score``) of every row; null and empty texts are scored like texts without terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, texts in column_batches(batches, "row_address", "doc_id", "body"):
            scores = np.concatenate([shared.value.scores(np.array([term_counts(t) for t in texts[i:i + block]]))
                                     for i in range(0, len(texts), block)])
            yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores)],
                                  ["row_address", "doc_id", "score"])

    return docs.select(row_address(docs).alias("row_address"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col(text).cast("binary").alias("body")).mapInArrow(
        run, "row_address long, doc_id long, score double")


def good_documents(docs: DataFrame, model: NeighborModel, least: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score below ``least``."""
    poor = score_documents(docs, model).where(F.col("score") < least)
    return select_rows(docs, poor, "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    docs = read(spark, tables_dir, "documents")
    scored = score_documents(docs, train(docs, read(spark, tables_dir, "labels")))
    return scored.select("doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
