"""Mix documents of overlapping sources so that each source gives its target number of words.

Documents are counted by membership pattern, the set of sources they belong
to.  A flow routes the words of the patterns to the quotas of the sources.
Words of the first pass over a pattern cost nothing, those of each further
pass cost more, so repetition is used only where nothing fresh is left.  Only
the patterns and sources reach the driver, never documents.

Which documents of a pattern are taken follows from a seeded hash of id and
text: all those below a cut-off.  The cut-off is found from sums by hash
prefix, several bits per pass, so no source is ever sorted in one task.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import read, row_address, small_table, stored, words

HASH_BITS = 62
#: Most sums that one pass of the cut-off search brings to the driver, as a power of two.
PASS_BITS = 18


def capped_targets(sizes: dict, weights: Sequence[float], share: float, most: float) -> dict:
    """Words wanted of each source: ``share`` of all words by weight, at most ``most`` times the source's own.

    Sources take the weights in turn, in code point order with null last.  What
    a capped source cannot take is dealt to the others by weight again.
    """
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), dict.fromkeys(order, 0.0)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and unit * weight[s] > most * sizes[s]]
        for s in full or sorted(open_, key=order.index):
            target[s] = float(most * sizes[s]) if full else unit * weight[s]
            left -= target[s]
            open_.discard(s)
    return target


def cheapest_flow(patterns: Sequence[tuple[Sequence, float]], quotas: dict, passes: int) -> list[float]:
    """Words to take of each pattern (its sources, its words) so that quotas fill at the least repetition.

    Every further pass opens each pattern's words once more at a higher cost.
    Augmenting all paths of one pass before the next opens is the successive
    cheapest path method, as a path costs what its first edge costs.
    """
    flow: list[dict] = [defaultdict(float) for _ in patterns]
    feeders = defaultdict(set)
    free, need = [0.0] * len(patterns), dict(quotas)
    tiny = 1e-9 * (1 + sum(quotas.values()))
    for _ in range(passes):
        free = [f + size for f, (_, size) in zip(free, patterns)]
        for start in range(len(patterns)):
            while free[start] > tiny:
                came: dict = {("p", start): None}
                queue, end = deque([("p", start)]), None
                while queue and end is None:
                    kind, x = at = queue.popleft()
                    if kind == "s" and need[x] > tiny:
                        end = at
                        break
                    onward = ([("s", s) for s in patterns[x][0]] if kind == "p"
                              else [("p", p) for p in feeders[x] if flow[p][x] > tiny])
                    for y in onward:
                        if y not in came:
                            came[y] = at
                            queue.append(y)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [flow[path[i + 1][1]][path[i][1]] for i in range(1, len(path) - 1, 2)]
                amount = min([free[start], need[end[1]], *back])
                for i in range(0, len(path) - 1, 2):
                    flow[path[i][1]][path[i + 1][1]] += amount
                    feeders[path[i + 1][1]].add(path[i][1])
                    if i + 2 < len(path):
                        flow[path[i + 2][1]][path[i + 1][1]] -= amount
                free[start] -= amount
                need[end[1]] -= amount
    return [sum(f.values()) for f in flow]


def _cut_offs(rows: DataFrame, wanted: dict[str, float]) -> dict[str, int]:
    """Per pattern the hash below which documents hold the wanted words, short of them by less than one document."""
    spark, cut = rows.sparkSession, dict.fromkeys(wanted, 0)
    left, depth = dict(wanted), 0
    while left and depth < HASH_BITS:
        bits = min(HASH_BITS - depth, max(1, PASS_BITS - ceil(log2(len(left) + 1))))
        edge = small_table(spark, [(p, cut[p] >> (HASH_BITS - depth)) for p in left], "pattern string, edge long")
        sums = (rows.join(edge, "pattern").where(F.shiftright("code", HASH_BITS - depth) == F.col("edge"))
                .groupBy("pattern", F.shiftright("code", HASH_BITS - depth - bits).alias("prefix"))
                .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
        depth += bits
        going, by_pattern = {}, defaultdict(list)
        for r in sums:
            by_pattern[r.pattern].append((r.prefix, r.size, r.n))
        for p, buckets in by_pattern.items():
            for prefix, size, n in sorted(buckets):
                cut[p] = prefix << (HASH_BITS - depth)
                if size > left[p]:
                    if n > 1:
                        going[p] = left[p]
                    break
                left[p] -= size
                cut[p] = (prefix + 1) << (HASH_BITS - depth)
        left = going
    return cut


def _measured_mix(docs: DataFrame, sources: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
        passes: int = 2, seed: int = 7, text: str = "text") -> DataFrame:
    """(``doc``, ``size``, ``source_size``, ``target``, ``times``, ``taken``) with whole rows in ``doc``; see ``mix``."""
    spark = docs.sparkSession
    code = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", f"doc.{text}"), 22), 20).bitwiseOR(
        F.shiftrightunsigned(F.xxhash64("row_address"), 44))
    whole_rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), sources.alias("sources"),
                             row_address(docs).alias("row_address"))
    measured = whole_rows.select(
        "doc", F.size(words(F.col(f"doc.{text}"))).cast("long").alias("size"),
        F.to_json(F.array_sort(F.array_distinct("sources"))).alias("pattern"), code.alias("code"))
    rows = stored(measured.select("pattern", "code", "size"), "mix-sizes")
    counted = [(r.pattern, json.loads(r.pattern), float(r.size)) for r in
               rows.where("pattern is not null").groupBy("pattern").agg(F.sum("size").alias("size")).collect()]
    counted.sort()
    sizes: dict = defaultdict(float)
    for _, members, size in counted:
        for s in members:
            sizes[s] += size
    total = sum(size for _, _, size in counted)
    targets = capped_targets(sizes, weights, share * total / max(1.0, sum(sizes.values())), passes)
    take = cheapest_flow([(m, size) for _, m, size in counted], targets, passes)

    whole = {p: min(passes, int((t + 0.5) // size)) if size else 0 for (p, _, size), t in zip(counted, take)}
    rest = {p: max(0.0, t - whole[p] * size) for (p, _, size), t in zip(counted, take)}
    cuts = _cut_offs(rows, {p: r for p, r in rest.items() if r >= 1})
    cut_table = small_table(
        spark, [(p, whole[p], cuts.get(p, 0), rest[p], float(sum(sizes[s] for s in m)), float(sum(targets[s] for s in m)))
         for p, m, _ in counted],
        "pattern string, whole int, cut long, rest double, source_size double, target double")
    # One more document of each pattern closes most of the gap that the cut-off leaves.
    below = rows.join(cut_table, "pattern").where("code < cut").groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    gaps = {**rest, **{r.pattern: rest[r.pattern] - r.size for r in below}}
    gap = small_table(spark, list(gaps.items()), "pattern string, gap double")
    closest = (rows.join(cut_table, "pattern").join(gap, "pattern").where("code >= cut and size > 0 and size < 2 * gap")
               .groupBy("pattern").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "code"))["code"].alias("filler")))
    fillers = {r.pattern: r.filler for r in closest.collect()}
    filler_table = small_table(spark, list(fillers.items()), "pattern string, filler long")

    once_more = (F.col("code") < F.col("cut")) | F.coalesce(F.col("code") == F.col("filler"), F.lit(False))
    times = F.coalesce(F.col("whole") + once_more.cast("int"), F.lit(0))
    return (measured.join(cut_table, "pattern", "left").join(filler_table, "pattern", "left")
            .withColumn("times", F.least(times, F.lit(passes)))
            .select("doc", "size", F.coalesce(F.col("source_size"), F.lit(0)).cast("long").alias("source_size"),
                    F.coalesce("target", F.lit(0.0)).alias("target"), "times",
                    (F.col("size") * F.col("times")).alias("taken")))


def mix(docs: DataFrame, sources: Column, **settings) -> DataFrame:
    """``docs`` with ``size`` (words), ``times`` (how often the mix takes the row) and ``taken`` (words taken).

    ``sources`` is an array of the sources a document belongs to; null is a
    source of its own, and an array without elements is never taken.  Returns
    also ``source_size`` and ``target``, summed over the document's sources.
    Texts without words have size 0 and may be taken or not.  Equal rows are
    taken alike up to their order in the stored table.  An empty table gives no
    rows; columns of ``docs`` with the names of the added ones are replaced.
    ``settings`` are ``weights``, ``share``, ``passes``, ``seed`` and ``text``.
    """
    mixed = _measured_mix(docs, sources, **settings)
    added = mixed.columns[1:]
    return mixed.select(*(F.col("doc")[c].alias(c) for c in docs.columns if c not in added), *added)


def training_mix(docs: DataFrame, sources: Column, **settings) -> DataFrame:
    """The rows of the mix itself: each document as many times as it is taken, with all its columns as they came."""
    copies = F.explode(F.sequence(F.lit(1), "times"))
    return _measured_mix(docs, sources, **settings).where("times > 0").select("doc", copies.alias("copy")).select("doc.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the training mix takes of every document, with the target of its source."""
    return mix(read(spark, tables_dir, "documents"), F.array("source")).select(
        "doc_id", "size", "source_size", "target", "taken", "times", "source")
