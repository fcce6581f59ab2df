from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import xxhash

from ledgerline.llm import simhash as sh
from tests.llm.conftest import ODD_ROWS, prose


def plain_fingerprint(text):
    w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not w:
        return 0
    shingles = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, max_bits):
    """Component of every value by comparing all pairs."""
    label = {v: v for v in values}

    def find(v):
        while label[v] != v:
            v = label[v]
        return v

    for a, b in combinations(sorted(values), 2):
        if (a ^ b).bit_count() <= max_bits:
            label[find(a)] = find(b)
    return {frozenset(v for v in values if find(v) == r) for r in map(find, values)}


def test_fingerprints_equal_the_definition():
    texts = [t for _, t in ODD_ROWS if len(t or "") < 10_000] + [prose(i, i) for i in range(1, 40)] + ["A B C", "a b c"]
    for t in texts:
        assert sh.fingerprint(t.encode() if t is not None else None) == plain_fingerprint(t)


def test_some_posting_holds_every_close_pair():
    for bits in (1, 3, 5):
        choices = sh.posting_positions(bits)
        assert all(any(not set(c) & set(changed) for c in choices) for changed in combinations(range(8), bits))


def test_links_connect_what_all_pairs_connect(spark):
    r = random.Random(3)
    values = {r.getrandbits(64) for _ in range(150)}
    for v in list(values)[:40]:  # chains of neighbours at 1 to 4 bits
        for _ in range(6):
            for bit in r.sample(range(64), r.randint(1, 4)):
                v ^= 1 << bit
            values.add(v)
    signed = [(int(np.uint64(v).astype(np.int64)),) for v in values]
    for block in (4096, 5):  # with and without postings cut into blocks
        links = sh.fingerprint_links(spark.createDataFrame(signed, "fp long"), 3, block).collect()
        pairs = [(a % 2 ** 64, b % 2 ** 64) for a, b in links]
        assert all((a ^ b).bit_count() <= 3 for a, b in pairs)
        label = {v: v for v in values}

        def find(v, label=label):
            while label[v] != v:
                v = label[v]
            return v
        for a, b in pairs:
            label[find(a)] = find(b)
        assert {frozenset(v for v in values if find(v) == x) for x in map(find, values)} == groups(values, 3)


def test_groups_of_odd_rows(spark, odd_docs, no_docs):
    got = {(r.doc_id, r.fp % 2 ** 64): r.component_id for r in sh.near_duplicate_groups(odd_docs).collect()}
    assert got[(None, 0)] == got[(1, 0)] == got[(2, 0)] == got[(3, 0)] == 1
    assert got[(6, plain_fingerprint(ODD_ROWS[8][1]))] == 5
    kept = sh.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    rows = kept.collect()
    assert sorted((r.doc_id or 0, r.text[:5] if r.text else r.text) for r in rows if r.doc_id != 1) == [
        (0, "a b c"), (4, "one"), (4, "other"), (5, ODD_ROWS[8][1][:5]), (7, ODD_ROWS[10][1][:5]), (8, "éè 中文"), (9, "xxxxx")]
    assert all(r.row_address <= 0 and r["size"] == "extra" for r in rows)
    assert sh.near_duplicate_groups(no_docs).count() == sh.one_of_each_group(no_docs).count() == 0
