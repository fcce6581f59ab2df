"""Secrets in documents: sure patterns alone, weak ones only where parts of one credential stand together.

Assignments of secrets, cloud access keys and long hexadecimal strings are
reported wherever they occur.  Account names, random-looking words and service
addresses are common and harmless alone.  They are reported only when
complementary parts of a credential (who, with what, or where) lie within one
scope: the same paragraph, at most ``SCOPE`` characters apart.  The parts of a
text are kept in order of position, so linking them is an interval join that
looks at neighbours only.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.corpus import column_batches, read

#: Kind, pattern, the group whose length counts, and the fewest characters it must have; in order of precedence.
SURE_PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
#: Set apart, the first digit lets the search skip all other characters, which is much faster.
HEX_RUN = re.compile(r"[0-9a-f][0-9a-f]{23,}")
#: Every assignment holds one of these, in any case.  Few texts do, and finding out costs less than the pattern.
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Weak parts: who (account names), what (words that look random), where (addresses of services).
WEAK_PATTERNS = (
    ("identifier", re.compile(r"""\b(?:user(?:name)?|login|account|client_?id|access_?id)["']?\x20*[:=]\x20*["']?"""
                              r"""([A-Za-z0-9@._-]{3,})""", re.IGNORECASE | re.ASCII)),
    ("material", re.compile(r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_-]{16,}={0,2})(?![A-Za-z0-9+/_=-])")),
    ("endpoint", re.compile(r"\b((?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3|ftp)://"
                            r"[^\s\"'<>]{4,})", re.ASCII)),
)
#: What finds stand for, by order of their kind, sure ones first: an access key says who, other sure finds are secrets.
WHO, SECRET, WHERE = range(3)
ROLES = (SECRET, WHO, SECRET, WHO, SECRET, WHERE)
SCOPE = 200
LEAST_BITS_PER_CHARACTER = 3.5


def looks_random(word: str) -> bool:
    """Digits, capitals and small letters mixed, with characters spread almost evenly."""
    kinds = sum(bool(re.search(p, word)) for p in ("[0-9]", "[A-Z]", "[a-z]"))
    counts = Counter(word).values()
    bits = -sum(n / len(word) * log2(n / len(word)) for n in counts)
    return kinds == 3 and bits >= LEAST_BITS_PER_CHARACTER


def sure_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, order of the kind, end) of the sure patterns, sorted; matches that are too short are dropped."""
    found, small = [], text.lower()
    for order, (kind, pattern, group, least) in enumerate(SURE_PATTERNS):
        if kind == "assign" and not any(name in small for name in ASSIGNED_NAMES):
            continue
        # A run of hexadecimal digits is matched as a whole, so searching for long runs gives the same matches.
        for m in (HEX_RUN if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), order, m.end()))
    return sorted(found)


def linked_spans(text: str, sure: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Weak parts that have a complementary part, weak or sure, within their scope."""
    weak, orders = [], range(len(SURE_PATTERNS), len(ROLES))
    for order in sorted(orders, key=lambda o: ROLES[o] != SECRET):
        # Who and where count only with a secret, so a text without any is not searched for them.
        if ROLES[order] != SECRET and not any(ROLES[o] == SECRET for _, o, _ in weak + sure):
            return []
        kind, pattern = WEAK_PATTERNS[order - len(SURE_PATTERNS)]
        weak += [(m.start(1), order, m.end(1)) for m in pattern.finditer(text)
                 if kind != "material" or looks_random(m[1])]
    starts, ends = [s for s, _, _ in sure], list(accumulate((e for *_, e in sure), max))
    # Of the sure finds that begin before a part ends, the one that reaches furthest tells whether any overlaps it.
    before = [bisect_left(starts, e) for *_, e in weak]
    weak = sorted(w for w, n in zip(weak, before) if not n or ends[n - 1] <= w[0])
    if not weak or len(weak) + len(sure) < 2:
        return []
    by_role: list[list[tuple[int, int]]] = [[], [], []]
    for s, order, e in sorted(weak + sure):
        by_role[ROLES[order]].append((s, e))

    def joined(part: tuple[int, int, int]) -> bool:
        s, order, e = part
        for other in range(3):
            # Who and where belong together only with a secret; a secret belongs with either of them.
            if other == ROLES[order] or SECRET not in (other, ROLES[order]):
                continue
            near = by_role[other]
            at = bisect_left(near, (s, s))
            for a, b in near[max(0, at - 1):at + 1]:
                low, high = min(b, e), max(a, s)
                if high - low <= SCOPE and not any(blank in text[low:high] for blank in ("\n\n", "\n\r\n")):
                    return True
        return False

    return [w for w in weak if joined(w)]


def named(spans: list[tuple[int, int, int]]) -> str:
    kinds = [p[0] for p in SURE_PATTERNS] + [p[0] for p in WEAK_PATTERNS]
    return ",".join(f"{kinds[order]}:{s}:{e}" for s, order, e in spans)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, the number of each sure kind, ``base_spans`` (sure finds) and ``spans`` (all finds).

    Spans are ``kind:start:end`` in code points, by start.  Null and empty
    texts have none.  Every row gives a row, repeated rows and null ids too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in column_batches(batches, "doc_id", "body"):
            out = []
            for t in texts:
                sure = sure_spans(t or "")
                counts = [sum(order == k for _, order, _ in sure) for k in range(len(SURE_PATTERNS))]
                out.append((*counts, named(sure), named(sorted(sure + linked_spans(t or "", sure)))))
            yield pa.record_batch([pa.array(ids, pa.int64()), *(pa.array(c, pa.int64()) for c in list(zip(*out))[:3]),
                                   *(pa.array(c, pa.string()) for c in list(zip(*out))[3:])],
                                  ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("body")).mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of the sure finds for comparing runs."""
    return find_secrets(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")
