"""Repair of damaged conversations with the fewest edits, in linear space.

Turns get lost, emptied, cut short, repeated or filed under the wrong speaker.
The repair keeps, re-roles, deletes and inserts turns so that the roles read:
an optional system turn, then user and assistant in alternation.  Among the
cheapest repairs it takes the one whose audit trail, one letter per edit, comes
first in ASCII order.

While a conversation is read, its repaired roles are in one of four states:
nothing yet, after a system, a user or an assistant turn.  The search is
Hirschberg's: the costs of reaching each state from the front and of going on
from it to the end meet in the middle; the cheapest crossing with the least
trail fixes the state there, and each half is solved in the same way.  Trails
that have consumed equally many turns never begin one another, so an order of
four trails is all that has to be kept beside four costs.

A long conversation is cut into pieces of at most ``PIECE_TURNS`` turns.  A
piece acts in the search like one big turn: sixteen costs, from each state to
each.  The crossings between pieces are found first, then every piece is solved
by itself, so no task holds more than one piece and such summaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.corpus import column_batches, stored

PIECE_TURNS = 4096
PIECE_BITS = PIECE_TURNS.bit_length() - 1
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = ".sua"  # of the role that leads to each state
NEXT = (USER, USER, ASSISTANT, USER)
SOUND, TRUNCATED, DOOMED = range(3)
KEEP, REROLE, DELETE, INSERT, LEFT_TRUNCATED = 0, 2, 3, 2, 1
FAR = 1 << 50  # cost of what cannot be
LEGAL_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

Table = Sequence[Sequence[tuple[int, int]]]


def edits_of(role: int, fault: int) -> list[list[tuple[int, str, str]]]:
    """``[before][after]``: least (cost, edits, new roles) with which a turn leads from one state to another.

    New roles are ``u`` and ``a``, or ``.`` where an edit gives none.
    """
    found = [[(FAR, "", "")] * 4 for _ in STATES]
    for before in STATES:
        at, cost, edits, roles = before, 0, "", ""
        for _ in range(3):  # after at most two inserted turns
            follows = NEXT[at]
            steps = [(at, DELETE, "D", ".")]
            if fault != DOOMED:
                left = LEFT_TRUNCATED if fault == TRUNCATED else 0
                steps.append((follows, REROLE + left, "R", INITIALS[follows]))
                if role == follows or (role == SYSTEM and at == START):
                    steps.append((role, KEEP + left, "K", "."))
            for after, more, edit, new in steps:
                found[before][after] = min(found[before][after], (cost + more, edits + edit, roles + new))
            at, cost, edits, roles = follows, cost + INSERT, edits + "I", roles + INITIALS[follows]
    return found


def with_order(edits: list[list[tuple[int, str, str]]]) -> Table:
    """The same as (cost, order of the trail among those from the same state)."""
    return [[(row[t][0], sorted(e[1] for e in row).index(row[t][1])) for t in STATES] for row in edits]


EDITS = {(role, fault): edits_of(role, fault) for role in STATES for fault in (SOUND, TRUNCATED, DOOMED)}
TABLES = {3 * role + fault: with_order(e) for (role, fault), e in EDITS.items()}
#: What closes a conversation that ends in each state: cost, edits, new roles.
CLOSING = ((0, "", ""), (2 * INSERT, "II", "ua"), (INSERT, "I", "a"), (0, "", ""))


def forward(reached: Sequence[tuple[int, int]], table: Table) -> list[tuple[int, int]]:
    """Cost and trail order of each state after one more table."""
    best = [min((reached[m][0] + table[m][t][0], reached[m][1], table[m][t][1]) for m in STATES) for t in STATES]
    order = sorted(STATES, key=lambda t: best[t][1:])
    return [(min(best[t][0], FAR), order.index(t)) for t in STATES]


def from_state(state: int) -> list[tuple[int, int]]:
    return [(0 if t == state else FAR, t) for t in STATES]


def crossings(tables: Sequence[Table], start: int, end: int) -> list[int]:
    """State after each of ``tables`` on the cheapest, then least, way from ``start`` to ``end``."""
    if len(tables) == 1:
        return [end]
    middle = len(tables) // 2
    reached = from_state(start)
    for table in tables[:middle]:
        reached = forward(reached, table)
    ahead = [0 if t == end else FAR for t in STATES]
    for table in reversed(tables[middle:]):
        ahead = [min(table[m][t][0] + ahead[t] for t in STATES) for m in STATES]
    state = min(STATES, key=lambda m: (reached[m][0] + ahead[m], reached[m][1]))
    return crossings(tables[:middle], start, state) + crossings(tables[middle:], state, end)


def last_state(tables: Sequence[Table]) -> int:
    """State in which the best repair of a whole conversation leaves its last turn."""
    reached = from_state(START)
    for table in tables:
        reached = forward(reached, table)
    return min(STATES, key=lambda t: (reached[t][0] + CLOSING[t][0], reached[t][1]))


def role_state(role: Column) -> Column:
    """State that a role leads to, told by its first letter; 0 for other roles."""
    return F.greatest(F.locate("s", F.left(role, F.lit(1))), 2 * F.locate("u", F.left(role, F.lit(1))),
                      3 * F.locate("a", F.left(role, F.lit(1))))


def inspected(turns: DataFrame) -> DataFrame:
    """``turns`` in order of conversation and turn, with ``place`` and the first fault of each.

    Nulls of role and text count as one space.  Turns without a number come
    first; equal numbers are ordered by role, then text.  The order comes from a
    range partitioning, so a very long conversation is spread over tasks.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    ordered = (rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
               .sortWithinPartitions("conv_id", "turn", "role", "text")
               .withColumn("place", F.monotonically_increasing_id()))
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), F.lit(1))
    placed = stored(ordered.withColumn("last", last), "conversation-turns")
    seen = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("place")
    fault = (F.when(F.col("last") == "", "blank").when(F.row_number().over(seen) > 1, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return placed.select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


def in_pieces(turns: DataFrame) -> DataFrame:
    """One row per piece of a conversation: ``piece`` (place of its first turn), ``places`` and ``codes``."""
    code = 3 * role_state(F.col("role")) + F.when(F.col("fault") == "truncated", TRUNCATED).when(
        F.col("fault").isNotNull(), DOOMED).otherwise(SOUND)
    rows = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    return (turns.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("block")).agg(rows.alias("rows"))
            .select("conv_id", F.col("rows")[0]["place"].alias("piece"), F.col("rows.place").alias("places"),
                    F.col("rows.code").alias("codes")))


@F.pandas_udf(T.ArrayType(T.LongType()))
def piece_table(codes: pd.Series) -> pd.Series:
    """Costs and trail orders from each state to each over a whole piece, as 32 numbers."""
    def table(of: Sequence[int]) -> list[int]:
        ends = [from_state(s) for s in STATES]
        for code in of:
            ends = [forward(reached, TABLES[code]) for reached in ends]
        return [x for reached in ends for pair in reached for x in pair]
    return codes.map(table)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def piece_states(tables: pd.Series) -> pd.Series:
    """States between the pieces of a conversation: before the first, and after each."""
    def states(of: Sequence[Sequence[int]]) -> list[int]:
        unpacked = [[[(int(t[8 * m + 2 * k]), int(t[8 * m + 2 * k + 1])) for k in STATES] for m in STATES] for t in of]
        return [START, *crossings(unpacked, START, last_state(unpacked))]
    return tables.map(states)


@F.pandas_udf(T.ArrayType(T.StructType().add("edits", T.StringType()).add("roles", T.StringType())))
def piece_edits(codes: pd.Series, start: pd.Series, end: pd.Series) -> pd.Series:
    """Edits of each turn of a piece, and the new roles that they give."""
    def edits(of: Sequence[int], before: int, last: int) -> list[dict[str, str]]:
        found = []
        for code, after in zip(of, crossings([TABLES[c] for c in of], before, last)):
            _, letters, roles = EDITS[divmod(int(code), 3)][before][after]
            found.append({"edits": letters, "roles": roles})
            before = after
        return found
    return pd.Series([edits(*piece) for piece in zip(codes, start, end)], dtype=object)


def with_edits(turns: DataFrame) -> DataFrame:
    """``inspected`` turns with ``edits``, the letters of what is done at each, and ``roles``, the new roles.

    Edits are K (keep), R (give another role), D (delete) and I (insert an empty
    turn); inserted turns stand before the turn, those that close a conversation
    after its last one.
    """
    pieces = stored(in_pieces(turns), "conversation-pieces")
    of_conversation = F.array_sort(F.collect_list(F.struct("piece", "table")))
    borders = (pieces.select("conv_id", "piece", piece_table("codes").alias("table"))
               .groupBy("conv_id").agg(of_conversation.alias("pieces"))
               .withColumn("states", piece_states("pieces.table"))
               .select("states", F.size("pieces").alias("n"), F.posexplode("pieces.piece").alias("i", "piece"))
               .select("piece", F.get("states", "i").alias("start"), F.get("states", F.col("i") + 1).alias("end"),
                       (F.col("i") + 1 == F.col("n")).alias("is_last")))
    closing = F.when(F.col("is_last") & (F.col("at") + 1 == F.col("n")), F.col("end")).otherwise(START)
    edits = (pieces.join(borders, "piece")
             .select("places", "end", "is_last", F.size("places").alias("n"), piece_edits("codes", "start", "end").alias("done"))
             .select("places", "end", "is_last", "n", F.posexplode("done").alias("at", "done"))
             .select(F.get("places", "at").alias("place"), *(
                 F.concat(f"done.{name}", F.element_at(F.array(*(F.lit(c[k]) for c in CLOSING)), closing + 1)).alias(name)
                 for k, name in ((1, "edits"), (2, "roles")))))
    return turns.join(edits, "place")


def repaired_turns(edited: DataFrame) -> DataFrame:
    """Turns of the repaired conversations, in order of ``place`` and ``step``; ``edit`` tells where each comes from."""
    step = F.col("step") + 1
    edit, new = F.substring("edits", step, F.lit(1)), F.substring("roles", step, F.lit(1))
    return (edited.withColumn("step", F.explode(F.sequence(F.lit(0), F.length("edits") - 1)))
            .select("conv_id", "place", "step", edit.alias("edit"),
                    F.when(new == "u", "user").when(new == "a", "assistant").otherwise(F.col("role")).alias("role"),
                    F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))
            .where("edit <> 'D'"))


def text_digests(lines: DataFrame) -> DataFrame:
    """SHA-256 per ``conv_id`` of its ``line``s, joined by newlines in order of ``place`` and ``step``.

    Lines stream through the hash in order, so a conversation may be of any length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest(of: object, state: object) -> pa.RecordBatch:
            return pa.record_batch([pa.array([of], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "digest"])

        open_id, state = None, None
        for ids, texts in column_batches(batches, "conv_id", "line"):
            for conv_id, line in zip(ids, texts):
                if state is None or conv_id != open_id:
                    if state is not None:
                        yield digest(open_id, state)
                    open_id, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line)
        if state is not None:
            yield digest(open_id, state)

    return (lines.select(F.col("conv_id").cast("long"), "place", "step", F.col("line").cast("binary").alias("line"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .mapInArrow(run, "conv_id long, digest string"))


def illegal_pairs(turns: DataFrame) -> DataFrame:
    """(``conv_id``, ``illegal``): neighbouring turns whose roles may not follow each other."""
    def pairs(states: Column) -> Column:
        legal = [(F.get(states, F.lit(0)) == a) & (F.get(states, F.lit(1)) == b) for a, b in LEGAL_PAIRS]
        return F.when(legal[0] | legal[1] | legal[2], 0).otherwise(1)

    inside = F.zip_with(F.slice("roles", 1, F.greatest(F.size("roles") - 1, F.lit(0))),
                        F.slice("roles", 2, F.size("roles")), lambda a, b: pairs(F.array(a, b)))
    pieces = (turns.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("place", role_state(F.col("role")).alias("state")))).alias("rows"))
              .select("conv_id", "block", F.col("rows.state").alias("roles"))
              .select("conv_id", "block", F.get("roles", F.lit(0)).alias("first"), F.element_at("roles", -1).alias("last"),
                      F.aggregate(inside, F.lit(0), lambda total, one: total + one).cast("long").alias("within")))
    before = F.lag("last").over(Window.partitionBy("conv_id").orderBy("block"))
    between = F.when(before.isNull(), 0).otherwise(pairs(F.array(before, F.col("first"))))
    return (pieces.withColumn("between", between).groupBy("conv_id")
            .agg(F.sum(F.col("within") + F.col("between")).alias("illegal")))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Damage found in each conversation and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not used.  ``conversations`` names every ``conv_id`` to report, also those of
    which no turn is left: they get zeros, an empty audit and the digest of an
    empty text.  Repeated turns count as duplicates.  An empty table of
    conversations gives no rows.

    Returns ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours whose
    roles may not follow each other), ``cost``, ``audit`` and
    ``repaired_sha256`` of the repaired ``role:text`` lines.
    """
    seen = stored(inspected(turns), "inspected-turns")
    edited = stored(with_edits(seen), "edited-turns")
    kept_truncated = (F.col("fault") == "truncated") & ~F.contains("edits", F.lit("D"))
    cost = sum(F.regexp_count("edits", F.lit(letter)) * each for letter, each in (("R", REROLE), ("D", DELETE), ("I", INSERT)))
    trail = F.array_sort(F.collect_list(F.struct("place", "edits")))
    found = edited.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.sum(cost + F.when(kept_truncated, LEFT_TRUNCATED).otherwise(0)).alias("cost"),
        F.concat_ws("", trail["edits"]).alias("audit"))
    lines = repaired_turns(edited).withColumn("line", F.concat_ws(":", "role", "text"))
    report = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    for part in (found, illegal_pairs(seen), text_digests(lines)):
        part = part.withColumnRenamed("conv_id", "of")
        report = report.join(part, F.col("id").eqNullSafe(F.col("of")), "left").drop("of")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c)
               for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return report.select(F.col("id").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
