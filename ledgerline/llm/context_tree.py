"""Language-model scores of texts by context-tree weighting.

The model reads a text byte by byte and every byte as eight yes-or-no
decisions.  For each decision it keeps counts behind the last byte, the last
two bytes and so on up to ``DEPTH``; each such context gives an estimate after
Krichevsky and Trofimov.  Context-tree weighting mixes the estimates of all
depths: a context's share is how well its own counts describe the training
texts, against the best that its longer contexts reach together.  The negative
logarithm of the result is the text's code length.

All counts cover the whole corpus, and there are more of them the larger it is,
so no task holds the model.  It is dealt into buckets by the last ``TOP`` bytes
of context: the tree above that depth is small and is worked out with joins,
each bucket grows the branches below it.  Each stretch of texts asks the buckets only
for the byte runs and words that occur in it: it is sent their code lengths and
counts, looks up every position of its texts among them, and forgets them again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from math import ceil, log, log2, pi, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import column_batches, read, row_address, stored

#: Bytes of context; at most 6, so that a run and a mark fit into a signed 64-bit number.
DEPTH = 5
#: Stands before and after every text; no UTF-8 text holds it.
EDGE = b"\xff"
#: Bytes of text that are turned into runs at once.
BYTES_AT_ONCE = 1 << 20
#: Rows that Python holds as objects at once, and counts of runs that wait at least before they are added up.
ROWS_AT_ONCE = 256
MERGE_ROWS = 1 << 20
#: Bytes of context that a bucket has in common: at most 256^(DEPTH - TOP + 1) runs share them.
TOP = 3
#: Buckets of the model for a table of one stretch; they grow with the square root of the text.
BUCKETS = 32
#: Bytes of text, on average, in a stretch of rows that is counted and looked up together; file splits can hold far more.
SPLIT_BYTES = 1 << 26


def byte_runs(texts: Sequence[bytes], depth: int = DEPTH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text numbers, runs) of all positions, some million at once.

    A run is a byte with the ``depth`` bytes before it, as one number; the last
    one of each text ends with the edge.  A long text is cut, but keeps its contexts.
    """
    pieces = ((i, text[at - depth:at + BYTES_AT_ONCE] if at else EDGE * depth + text[:BYTES_AT_ONCE])
              for i, text in enumerate(t + EDGE for t in texts) for at in range(0, len(text), BYTES_AT_ONCE))
    waiting: list[tuple[int, bytes]] = []

    def runs() -> tuple[np.ndarray, np.ndarray]:
        joined = np.frombuffer(b"".join(p for _, p in waiting), np.uint8)
        sizes = np.array([len(p) for _, p in waiting])
        found = np.zeros(len(joined) - depth, np.int64)
        for k in range(depth + 1):
            found <<= 8
            found |= joined[k:len(joined) - depth + k]
        inside = np.ones(len(joined), bool)
        inside[(np.cumsum(sizes)[:, None] - np.arange(1, depth + 1)).ravel()] = False
        return np.repeat([i for i, _ in waiting], sizes - depth), found[inside[:len(found)]]

    size = 0
    for piece in pieces:
        waiting.append(piece)
        size += len(piece[1])
        if size >= BYTES_AT_ONCE:
            yield runs()
            waiting, size = [], 0
    if waiting:
        yield runs()


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def merged_counts(known: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """``known`` keys and counts, added up once those after the first part outnumber it.

    Memory so stays near that of the distinct keys, and no key is sorted often.
    """
    waiting = sum(len(k) for k, _ in known[1:])
    return [summed(*(np.concatenate(c) for c in zip(*known)))] if waiting > max(MERGE_ROWS, len(known[0][0])) else known


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``, each of one ``split`` if they have any."""
    for batch in batches:
        starts = np.arange(0, batch.num_rows, ROWS_AT_ONCE)
        if "split" in batch.schema.names and batch.num_rows:
            splits = pc.fill_null(batch.column("split"), -1).to_numpy()
            starts = np.union1d(starts, np.flatnonzero(splits[1:] != splits[:-1]) + 1)
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def occurring(docs: DataFrame, depth: int, buckets: int) -> DataFrame:
    """Byte runs and words of every ``split`` of the texts, packed by bucket: (``split``, ``bucket``, ``words``, ``keys``, ``n``).

    ``n`` counts them in training texts and is 0 for those that only other texts
    have.  The empty word stands for the end of a text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, words, known = None, Counter(), []
        for splits, trained, texts in column_batches(few_rows(batches), "split", "trained", "text"):
            if splits[0] != split:
                yield from packed(split, words, known)
                words, known = Counter(), []
            split, texts = splits[0], [t.lower() for t in texts]
            for text, learn in zip(texts, trained):
                if learn:
                    words.update(text.split())
                    words[b""] += 1
                else:
                    words.update(dict.fromkeys([*text.split(), b""], 0))
            learn = np.array(trained, np.int64)
            for of, runs in byte_runs(texts, depth):
                marked = np.sort(runs << 1 | learn[of])
                starts = np.flatnonzero(np.r_[True, marked[1:] != marked[:-1]])
                marked, n = marked[starts], np.diff(np.r_[starts, len(marked)])
                known.append((marked >> 1, n * (marked & 1)))
                known = merged_counts(known)
        yield from packed(split, words, known)

    def packed(split: int | None, words: Counter, known: list) -> Iterator[pa.RecordBatch]:
        if split is None:
            return
        runs, n = summed(*(np.concatenate(c) for c in zip(*known)))
        shared = runs >> 8 & (1 << 8 * min(TOP, depth)) - 1
        rows_of = [(False, runs[rows].tobytes(), n[rows].tobytes(), b) for b, rows in grouped(shared * 0x9E3779B1 % 0x7FFFFFFF % buckets)]
        texts, n = list(words), np.fromiter(words.values(), np.int64, len(words))
        rows_of += [(True, b" ".join(texts[i] for i in rows), n[rows].tobytes(), b)
                    for b, rows in grouped(np.array([xxhash.xxh32_intdigest(w) % buckets for w in texts]))]
        for of_words, keys, counts, bucket in rows_of:
            yield pa.record_batch([pa.array([split]), pa.array([bucket], pa.int64()), pa.array([of_words]), pa.array([keys]),
                                   pa.array([counts])], ["split", "bucket", "words", "keys", "n"])

    return docs.select("split", "trained", "text").mapInArrow(run, "split long, bucket long, words boolean, keys binary, n binary")


def grouped(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(group, places) of every group that occurs."""
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(np.diff(groups[order], prepend=-1))
    yield from zip(groups[order][starts].tolist(), np.split(order, starts[1:]))


def log_gammas(x: np.ndarray) -> np.ndarray:
    """As ``log_gamma``, for arrays."""
    y = x + 8
    return ((y - .5) * np.log(y) - y + log(2 * pi) / 2 + 1 / (12 * y) - 1 / (360 * y ** 3)
            - np.log(np.prod([x + k for k in range(8)], axis=0)))


class Branches:
    """The context tree below depth ``top``, for runs that come with all others of their contexts."""

    def __init__(self, runs: np.ndarray, n: np.ndarray, depth: int, top: int):
        spelled = 256 | runs & 255
        self.bits = np.array([spelled >> 7 - k & 1 for k in range(8)])
        nodes = np.concatenate([runs >> 8 << 8 | spelled >> 8 - k for k in range(8)])
        ones = (self.bits * n).ravel()
        zeros, longer, self.levels = np.tile(n, 8) - ones, None, []
        for length in range(depth, top - 1, -1):
            nodes, of = np.unique(nodes & (1 << 8 * length + 8) - 1, return_inverse=True)
            zeros, ones = (np.bincount(of, c, len(nodes)) for c in (zeros, ones))
            longer = None if length == depth else np.bincount(of, longer, len(nodes))
            own = log_gammas(zeros + .5) + log_gammas(ones + .5) - log_gammas(zeros + ones + 1) - log(pi)
            share = np.ones(len(nodes)) if longer is None else 1 / (1 + np.exp(np.minimum(longer - own, 700)))
            self.levels.append((of, zeros, ones, share))
            self.nodes, self.longer = nodes, longer
            longer = own if longer is None else np.logaddexp(own, longer) - log(2)

    def run_bits(self, estimate: np.ndarray, rest: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Code length of each run, given the mix of all depths down to ``top`` for ``nodes``."""
        for (above, *_), (_, zeros, ones, share) in zip(self.levels[:0:-1], self.levels[-2::-1]):
            estimate = np.where(zeros + ones > 0, (ones + .5) / (zeros + ones + 1), estimate[above])
            chance = chance[above] + rest[above] * share * estimate
            rest = rest[above] * (1 - share)
        one = chance[self.levels[0][0]].reshape(8, -1)
        return -np.log2(np.where(self.bits, one, 1 - one)).sum(axis=0)


def merged(found: DataFrame, depth: int) -> DataFrame:
    """One row per bucket and kind of key, with counts over all splits; for runs also the ``nodes`` at depth ``TOP``."""
    top = min(TOP, depth)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, known, counts = None, [], Counter()

        def row() -> pa.RecordBatch:
            bucket, of_words = at
            nodes = []
            if of_words:
                keys, n = b" ".join(counts), np.fromiter(counts.values(), np.int64, len(counts))
            else:
                keys, n = summed(*(np.concatenate(c) for c in zip(*known)))
                tree = Branches(keys, n, depth, top)
                _, zeros, ones, _ = tree.levels[-1]
                longer = [None] * len(ones) if tree.longer is None else tree.longer.tolist()
                nodes = [dict(zip(("context", "node", "zeros", "ones", "longer"), v)) for v in zip(
                    (tree.nodes >> 8).tolist(), (tree.nodes & 255).tolist(), zeros.tolist(), ones.tolist(), longer)]
                keys = keys.tobytes()
            kind = pa.list_(pa.struct([("context", pa.int64()), ("node", pa.int32()), ("zeros", pa.float64()),
                                       ("ones", pa.float64()), ("longer", pa.float64())]))
            total = (int(n.sum()), int((n > 0).sum())) if of_words else (0, 0)
            return pa.record_batch([pa.array([bucket]), pa.array([of_words]), pa.array([keys]), pa.array([n.tobytes()]),
                                    pa.array([total[0]]), pa.array([total[1]]), pa.array([nodes], kind)],
                                   ["bucket", "words", "keys", "n", "tokens", "distinct", "nodes"])

        for columns in column_batches(few_rows(batches), "bucket", "words", "keys", "n"):
            for bucket, of_words, keys, n in zip(*columns):
                if (bucket, of_words) != at:
                    if at:
                        yield row()
                    at, known, counts = (bucket, of_words), [], Counter()
                n = np.frombuffer(n, np.int64)
                if of_words:
                    counts.update(dict(zip(keys.split(b" "), n.tolist())))
                else:
                    known.append((np.frombuffer(keys, np.int64), n))
                    known = merged_counts(known)
        if at:
            yield row()

    return (found.select("bucket", "words", "keys", "n").repartition("bucket").sortWithinPartitions("bucket", "words")
            .mapInArrow(run, "bucket long, words boolean, keys binary, n binary, tokens long, distinct long, "
                             "nodes array<struct<context:long, node:int, zeros:double, ones:double, longer:double>>"))


def answered(found: DataFrame, model: DataFrame, mixed: DataFrame, depth: int) -> DataFrame:
    """For every packed row of ``found`` its keys with their ``values``: code lengths of runs, counts of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of, values_of, counts = None, None, {}
        for columns in column_batches(few_rows(batches), "split", "words", "keys", "n", "mixed"):
            for split, of_words, keys, n, mix in zip(*columns):
                if split is None and of_words:
                    counts = dict(zip(keys.split(b" "), np.frombuffer(n, np.int64).tolist()))
                elif split is None:
                    keys_of = np.frombuffer(keys, np.int64)
                    top = np.array([tuple(m.values()) for m in mix])
                    top = top[np.argsort(top[:, 0].astype(np.int64))]
                    values_of = Branches(keys_of, np.frombuffer(n, np.int64), depth, min(TOP, depth)).run_bits(*top[:, 1:].T)
                else:
                    values = (np.array([counts[w] for w in keys.split(b" ")], float) if of_words
                              else values_of[np.searchsorted(keys_of, np.frombuffer(keys, np.int64))].astype(np.float32))
                    yield pa.record_batch([pa.array([split]), pa.array([of_words]), pa.array([keys]), pa.array([values.tobytes()])],
                                          ["split", "words", "keys", "values"])

    of_bucket = F.collect_list(F.struct((F.shiftleft("context", 8) + F.col("node")).cast("double").alias("key"),
                                        "estimate", "rest", "chance"))
    tops = mixed.groupBy(F.col("bucket").alias("of")).agg(of_bucket.alias("mixed"))
    parts = model.join(tops, (F.col("bucket") == F.col("of")) & ~F.col("words"), "left").select("bucket", "words", "keys", "n", "mixed")
    both = parts.unionByName(found.drop("n"), allowMissingColumns=True)
    return (both.repartition("bucket").sortWithinPartitions("bucket", "words", F.col("split").isNotNull())
            .select("split", "words", "keys", "n", "mixed").mapInArrow(run, "split long, words boolean, keys binary, values binary"))


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 0.5, by Stirling's series eight steps further up."""
    y = x + 8
    return ((y - 0.5) * F.log(y) - y + log(2 * pi) / 2 + 1 / (12 * y) - 1 / (360 * y * y * y)
            - F.log(reduce(lambda a, b: a * b, (x + k for k in range(8)))))


def log_estimate(zeros: Column, ones: Column) -> Column:
    """Log probability that the Krichevsky-Trofimov estimator gives to a sequence with so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - log(pi)


def last_bytes(context: str, n: int) -> Column:
    return F.col(context).bitwiseAND(F.lit((1 << 8 * n) - 1))


def mixed_chances(nodes: DataFrame, depth: int) -> DataFrame:
    """``nodes`` at ``depth`` with the ``chance`` of a one mixed over all depths down to theirs.

    ``estimate`` is their own and ``rest`` the share that is left to longer
    contexts.  A context without training texts takes over the estimate of the
    next shorter one.
    """
    own = log_estimate(F.col("zeros"), F.col("ones"))
    levels = [nodes]
    for shorter in reversed(range(depth)):
        both = F.greatest(own, "longer") - log(2) + F.log1p(F.exp(-F.abs(own - F.col("longer"))))
        level = (levels[-1].groupBy(last_bytes("context", shorter).alias("context"), "node")
                 .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum(F.coalesce(both, own)).alias("longer")))
        levels.append(stored(level, "contexts"))
    seen = F.col("zeros") + F.col("ones") > 0
    share = F.coalesce(1 / (1 + F.exp(F.col("longer") - own)), F.lit(1.0))
    estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    mixed = (levels[-1].withColumn("estimate", estimate).withColumn("rest", 1 - share)
             .select("context", "node", "estimate", "rest", (share * F.col("estimate")).alias("chance")))
    for n, level in enumerate(reversed(levels[:-1])):
        above = mixed.select(F.col("context").alias("short"), F.col("node").alias("at"), F.col("estimate").alias("above"),
                             F.col("rest").alias("left"), F.col("chance").alias("so_far"))
        mixed = (level.join(above, (last_bytes("context", n) == F.col("short")) & (F.col("node") == F.col("at")))
                 .withColumn("estimate", F.when(seen, estimate).otherwise(F.col("above"))).withColumn("share", share)
                 .select(*(c for c in level.columns if c == "bucket"), "context", "node", "estimate",
                         (F.col("left") * (1 - F.col("share"))).alias("rest"),
                         (F.col("so_far") + F.col("left") * F.col("share") * F.col("estimate")).alias("chance")))
    return mixed


class Lookup:
    """Values by 64-bit key for whole arrays of keys that are all known.

    Each level has one key per slot; keys that find their slot taken go to the next level.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels = []
        while len(keys):
            shift = np.uint64(63 - max(4, int(log2(len(keys)))))
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.levels) * 0x5851F42D4C957F2D & (1 << 64) - 1)
            slots = self.slots(keys, factor, shift)
            held, value = np.full(1 << 64 - int(shift), -1, np.int64), np.zeros(1 << 64 - int(shift))
            held[slots], value[slots] = keys, values
            self.levels.append((factor, shift, held, value))
            left = held[slots] != keys
            keys, values = keys[left], values[left]

    @staticmethod
    def slots(keys: np.ndarray, factor: np.uint64, shift: np.uint64) -> np.ndarray:
        return (keys.view(np.uint64) * factor >> shift).view(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, open_places = np.empty(len(keys)), None
        for factor, shift, held, value in self.levels:
            slots = self.slots(keys, factor, shift)
            if open_places is None:
                found[:] = value[slots]
                open_places = np.flatnonzero(held[slots] != keys)
            else:
                found[open_places] = value[slots]
                open_places = open_places[held[slots] != keys]
            keys = keys[held[slots] != keys]
            if not len(keys):
                break
        return found


def looked_up(docs: DataFrame, answers: DataFrame, depth: int) -> DataFrame:
    """Per document ``bits``, ``n_bytes``, ``n_tokens``, ``n_known`` and ``log_counts`` (sum of log10(count + 1)).

    ``answers`` has the packed ``keys`` and ``values`` of all that occurs in a split.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, bits_of, logs, waiting = None, None, {}, []
        for part in few_rows(batches):
            if part.column("split")[0].as_py() != split:
                split, bits_of, logs, waiting = part.column("split")[0].as_py(), None, {}, []
            answer = part.filter(pc.is_null(part.column("text")))
            if answer.num_rows:
                for of_words, keys, values in zip(*(answer.column(c).to_pylist() for c in ("words", "keys", "values"))):
                    if of_words:
                        logs.update(zip(keys.split(b" "), np.log10(np.frombuffer(values) + 1).tolist()))
                    else:
                        waiting.append((np.frombuffer(keys, np.int64), np.frombuffer(values, np.float32)))
            asked = part.filter(pc.is_valid(part.column("text")))
            if asked.num_rows:
                if bits_of is None:
                    bits_of, waiting = Lookup(*(np.concatenate(c) for c in zip(*waiting))), []
                texts = [t.lower() for t in asked.column("text").to_pylist()]
                bits = np.zeros(len(texts))
                for of, runs in byte_runs(texts, depth):
                    bits += np.bincount(of, bits_of(runs), len(texts))
                counted = []
                for text in texts:  # one at a time: the words of a text take many times its memory
                    found = [logs[w] for w in (*text.split(), b"")]
                    counted.append((len(text), len(found), len(found) - found.count(0), sum(found)))
                yield pa.record_batch([
                    asked.column("doc_id"), asked.column("trained"), pa.array(bits),
                    *(pa.array(c) for c in zip(*counted)),
                ], ["doc_id", "trained", "bits", "n_bytes", "n_tokens", "n_known", "log_counts"])

    both = answers.unionByName(docs, allowMissingColumns=True)
    return (both.repartition("split").sortWithinPartitions("split", F.col("text").isNotNull())
            .mapInArrow(run, "doc_id long, trained boolean, bits double, n_bytes long, n_tokens long, n_known long, log_counts double"))


def text_scores(docs: DataFrame, trained: Column, depth: int = DEPTH) -> DataFrame:
    """Scores of every text of ``docs`` under a model of those that are ``trained`` on.

    Capital letters A to Z count as small ones.  Null texts count as empty; an
    empty text still has an end to be foretold.  Repeated rows are scored, and
    learned from, once each.  An empty table gives no rows; without any training
    text all bytes are equally likely.  ``depth`` is at most 6.

    Returns ``doc_id``, ``trained``, ``bits`` (code length), ``n_bytes`` (without
    the end), ``n_tokens`` (words and one end), ``n_known`` (of them, those that
    training texts have), ``train_tokens`` and ``base_score``, the log10
    probability under counts of single words with one added to each.
    """
    if not 1 <= depth <= 6:
        raise ValueError("the depth must lie between 1 and 6 bytes")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(trained, F.lit(False)).alias("trained"),
                       F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"),
                       row_address(docs).alias("split"))
    n_rows, n_bytes = rows.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    together = max(1, SPLIT_BYTES * n_rows // (n_bytes + 1))
    place = F.col("split").bitwiseAND(F.lit((1 << 33) - 1))
    rows = rows.withColumn("split", F.col("split") - place % together)
    found = stored(occurring(rows, depth, BUCKETS * ceil(sqrt(1 + n_bytes / SPLIT_BYTES))), "byte-runs")
    model = stored(merged(found, depth), "run-counts")
    nodes = stored(model.select("bucket", F.inline("nodes")), "contexts")
    answers = answered(found, model, mixed_chances(nodes, min(TOP, depth)), depth)
    totals = model.agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("train_tokens"), F.coalesce(F.sum("distinct"), F.lit(0)).alias("distinct"))
    base = F.col("log_counts") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("distinct") + 1.0)
    return (looked_up(rows, answers, depth).join(F.broadcast(totals))
            .select("doc_id", "trained", "bits", "n_bytes", "n_tokens", "n_known", "train_tokens", base.alias("base_score")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return text_scores(docs, ~held_out).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        (-F.col("bits") * log(2) / log(10)).alias("score"), (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"))
