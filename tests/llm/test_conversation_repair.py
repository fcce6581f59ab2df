"""The repair is compared with a search over all edits that keeps whole trails; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerline.llm import conversation_repair as cr

AFTER = {".": "u", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\f\r"


def plain_repair(turns):
    """Least (cost, trail) and its turns for (role, text, fault) rows, from the last turn to the first."""
    def with_inserts(ways):
        for _ in range(4):
            for s in AFTER:
                cost, trail, rest = ways.get(AFTER[s], (10 ** 6, "", ()))
                longer = (cost + 2, "I" + trail, ((FULL[AFTER[s]], ""), *rest))
                ways[s] = min(ways.get(s, longer), longer, key=lambda w: w[:2])
        return ways

    ways = with_inserts({".": (0, "", ()), "a": (0, "", ())})
    for role, text, fault in reversed(turns):
        now = {}
        for s, follows in AFTER.items():
            cost, trail, rest = ways[s]
            options = [(cost + 3, "D" + trail, rest)]
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if role[:1] == follows or (role[:1], s) == ("s", "."):
                    cost, trail, rest = ways[role[:1]]
                    options.append((cost + more, "K" + trail, ((role, text), *rest)))
                cost, trail, rest = ways[follows]
                options.append((cost + 2 + more, "R" + trail, ((FULL[follows], text), *rest)))
            now[s] = min(options, key=lambda w: w[:2])
        ways = with_inserts(now)
    return ways["."]


def plain_report(rows):
    """Report of one conversation of (turn, role, text) rows."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode(), row[2].encode()))
    numbers, seen, turns = [t for t, *_ in rows if t is not None], set(), []
    for _, role, text in rows:
        last = text.strip(BLANKS)[-1:]
        fault = ("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, trail, kept = plain_repair(turns) if turns else (0, "", ())
    faults = [f for *_, f in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, trail,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(13)
    texts = ["Hello.", "Why?", "cut sho", "", " \t", None, "Fine!", "Line\none.", "x" * 50_000]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "tool", "User"]
    talks = {i: [(r.choice([None, 0, 1, 2, 3, 5, 9]), r.choice(roles), r.choice(texts) if r.random() < .4 else f"Text {r.random()}.")
                 for _ in range(r.randint(1, 9))] for i in range(60)}
    talks[60] = [(k, r.choice(roles[:5]), r.choice(["One.", "two", f"{k}."])) for k in range(700)]
    talks[61] = [(None, "user", "Same.")] * 5
    return talks | {62: []}


@pytest.mark.parametrize("piece_bits", [2, cr.PIECE_BITS])
def test_repairs_equal_a_search_over_all_edits(spark, conversations, monkeypatch, piece_bits):
    monkeypatch.setattr(cr, "PIECE_BITS", piece_bits)  # pieces of 4 turns are put together again many times
    rows = [(i, t, role, text, "extra") for i, talk in conversations.items() for t, role, text in talk]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = {row.conv_id: tuple(row)[1:] for row in cr.conversation_repairs(turns, ids).collect()}
    assert got == {i: plain_report(talk) for i, talk in conversations.items()}


def test_empty_tables_and_missing_ids(spark):
    turns = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 2, "assistant", "Yes.")],
                                  "conv_id long, turn long, role string, text string")
    none = turns.where("turn > 5")
    assert cr.conversation_repairs(none, none).count() == 0
    row = cr.conversation_repairs(turns, turns).first()
    assert (row.conv_id, row.cost, row.audit) == (None, 0, "KK")


def test_halves_meet_on_the_least_trail():
    """Every split of the search gives the same states as one pass with whole trails."""
    r = random.Random(5)
    for _ in range(200):
        codes = [r.randrange(12) for _ in range(r.randint(1, 12))]
        tables = [cr.TABLES[c] for c in codes]
        end = cr.last_state(tables)
        before, trail = cr.START, ""
        for code, after in zip(codes, cr.crossings(tables, cr.START, end)):
            trail, before = trail + cr.EDITS[divmod(code, 3)][before][after][1], after
        faults = (None, "truncated", "blank")
        want = plain_repair([({"s": "system", **FULL}.get(cr.INITIALS[c // 3], "tool"), "", faults[c % 3]) for c in codes])
        assert trail + cr.CLOSING[end][1] == want[1]
