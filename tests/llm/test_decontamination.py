from __future__ import annotations

import random
import re

import numpy as np
import pytest

from ledgerline.llm import decontamination as dc
from tests.llm.conftest import prose

ITEMS = [(i, prose(1000 + i, 8 + i % 50)) for i in range(80)] + [(80, "two words"), (81, None), (82, " "), (0, prose(1000, 8))]


@pytest.mark.parametrize("at_once", [dc.ITEMS_AT_ONCE, 30])
def test_finds_exactly_the_documents_that_hold_an_item(spark, odd_docs, no_docs, monkeypatch, at_once):
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", at_once)
    docs = [(i, f"{prose(i, i * 5)} {ITEMS[i % 81][1].upper()}! {prose(i + 500, 200)}" if i % 2 else prose(i, 300)) for i in range(1, 160)]
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in dc.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}

    def plain(t):
        return f" {' '.join(re.findall(r'[a-z]+', (t or '').lower()))} "

    assert found == {(d, i) for d, t in docs for i, x in ITEMS if plain(x).strip() and plain(x) in plain(t)}
    assert dc.find_leaks(odd_docs, items).count() == dc.find_leaks(no_docs, items).count() == 0
    assert dc.without_leaks(odd_docs, items.limit(0)).count() == odd_docs.count()


def test_question_and_answer_must_both_occur():
    index = dc.build_index([(1, prose(1, 30), prose(2, 10)), *((i, prose(i, 30), prose(i + 90, 10)) for i in range(3, 40))])
    assert [x[0] for x in dc.leaks(f"{prose(1, 30)} {prose(2, 10)}", index, 0.7, 0.8)] == [1]
    assert dc.leaks(f"{prose(1, 30)} {prose(3, 10)}", index, 0.7, 0.8) == []


@pytest.mark.parametrize("length", [15, 37, 59])
def test_one_changed_word_hides_no_item(length):
    index = dc.build_index([(i, prose(i, length), None) for i in range(40)])
    item = prose(7, length).split()
    for at in range(length):
        changed = " ".join([*item[:at], "changed", *item[at + 1:]])
        assert [x[0] for x in dc.leaks(f"{prose(90, 70)} {changed} {prose(91, 70)}", index, 0.7, 0.8)] == [7]


@pytest.mark.parametrize(("length", "edits"), [(15, 3), (37, 7), (59, 11)])
def test_a_fifth_of_the_words_changed_hides_few_items(length, edits):
    index = dc.build_index([(i, prose(i, length), None) for i in range(60)])
    found = 0
    for i in range(60):
        words = prose(i, length).split()
        for at in random.Random(i).sample(range(length), edits):
            words[at] = "changed"
        found += [x[0] for x in dc.leaks(f"{prose(90, 70)} {' '.join(words)} {prose(91, 70)}", index, 0.7, 0.8)] == [i]
    assert found >= 54


def test_half_an_item_is_no_copy():
    index = dc.build_index([(i, prose(i, 40), None) for i in range(60)])
    for i in range(60):
        words = prose(i, 40).split()
        for part in (words[:26], words[14:], words[::2]):
            assert dc.leaks(f"{prose(90, 70)} {' '.join(part)} {prose(91, 70)}", index, 0.7, 0.8) == []


def test_retrieval_equals_scoring_every_item():
    index = dc.build_index([(i, t, None) for i, t in ITEMS if t])
    for postings in index.classes:
        for seed in range(30):
            query = sorted({index.words[w] for w in (prose(1000 + seed, 40) + " " + prose(seed, 80)).split() if w in index.words})
            total = {}
            for word in query:
                for at in range(postings.starts[word], postings.starts[word + 1]):
                    total[postings.items[at]] = total.get(postings.items[at], 0) + postings.shares[at]
            got = postings.retrieve(np.array(query, np.int64), 0.5)
            assert sorted(got) == sorted(i for i, s in total.items() if s >= 0.5)
