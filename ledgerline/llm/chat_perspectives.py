"""Training dialogues from the point of view of every participant.

A conversation of several speakers gives one example per speaker: that speaker
is the assistant, all others are users with their names, and the mask marks
what the assistant says, so a model learns each voice in turn.  System turns are
instructions to everyone and stay as they are.

A dialogue is one text, whatever a training context holds.  Only conversations of
very many turns come as consecutive parts, so that no task holds one of any
length.  Every speaker gets all parts, and joined they are the whole dialogue.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.corpus import read, row_address

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNNAMED = "unknown"
PART_TURNS = 1024
#: Turns that make a dialogue: repeats of fewer turn numbers share a piece, and four times as many rows are a crowd.
DIALOGUE_TURNS = 64
#: Repeats of one turn number that a task numbers, and those beyond the usual ones that share a piece.
REPEATS_AT_ONCE = 100_000
SURPLUS_TOGETHER = 8
#: Turns before a part that it shows as context, rows of one turn number among them, and first and latest instructions.
CONTEXT_TURNS = 8
REPEATS_CARRIED = 4
INSTRUCTIONS_CARRIED = 32


def in_parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """``turns`` with ``part``, a stretch of ``part_turns`` successive turns, and ``piece`` within it.

    A part whose turn numbers repeat very often is split by repeats: the first
    rows of all its turns form a dialogue, the second rows the next one, and so
    on, several at a time if the part has few turns.  What single turn numbers
    have beyond the usual repeats of their part follows in pieces of its own.
    Conversations of several pieces also get ``last``, their last part.
    """
    whole, in_part = Window.partitionBy("conv"), Window.partitionBy("conv", "part")
    place = F.row_number().over(whole.orderBy("turn")) - 1
    dialogue = min(part_turns, DIALOGUE_TURNS)
    crowded = F.col("rows") > 4 * F.greatest(F.lit(dialogue), "numbers")
    numbers = (turns.groupBy("conv", "turn").agg(F.count("*").alias("n"))
               .withColumns({"place": place, "last": F.floor((F.count("*").over(whole) - 1) / part_turns)})
               .withColumn("part", F.floor(F.col("place") / part_turns))
               .withColumns({"rows": F.sum("n").over(in_part), "numbers": F.count("*").over(in_part),
                             "usual": F.floor(F.median("n").over(in_part))})
               .withColumn("together", F.greatest(F.lit(1), F.floor(dialogue / F.col("numbers"))))
               .where((F.col("last") > 0) | crowded).withColumn("n", F.when(crowded, F.col("n"))).drop("rows", "numbers"))
    rows = turns.withColumn("row_address", row_address(turns)).join(numbers, ["conv", "turn"], "left")
    return with_pieces(rows.withColumn("part", F.coalesce("part", F.lit(0))))


def all_speakers(rows: DataFrame) -> DataFrame:
    """``voices`` of every part of conversations of several pieces: all who speak in the conversation."""
    return (rows.where(F.col("last").isNotNull() & (F.col("speaker") != SYSTEM)).select("conv", "last", "speaker").distinct()
            .select("conv", "speaker", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("part"))
            .groupBy("conv", "part").agg(F.collect_list("speaker").alias("voices")))


def carried_turns(rows: DataFrame, part_turns: int, context_turns: int, instructions: int) -> DataFrame:
    """``before`` of every part: the instructions so far and the last turns of the part before it.

    Of more than twice ``instructions`` the first and the latest ones are carried on.
    """
    system = F.col("t.speaker") == SYSTEM
    ends = (F.col("place") % part_turns >= part_turns - context_turns) & (F.col("part") < F.col("last"))
    kept = (rows.where(F.col("last").isNotNull() & (F.col("repeat") < REPEATS_CARRIED) & (system | ends))
            .select("conv", "part", "last", "t", system.alias("system")).distinct())
    order = Window.partitionBy("conv", "system").orderBy("t")
    until = (F.when(~F.col("system"), F.col("part") + 1).when(F.row_number().over(order) <= instructions, F.col("last"))
             .otherwise(F.coalesce(F.lead("part", instructions).over(order), F.col("last"))))
    start = F.when(F.col("system"), F.col("part")).otherwise(F.col("part") + 1)
    return (kept.withColumn("until", until).select("conv", "t", F.explode(F.sequence(start, "until")).alias("part"))
            .groupBy("conv", "part").agg(F.collect_list("t").alias("before")))


def with_pieces(rows: DataFrame) -> DataFrame:
    """``piece`` from the repeats ``n`` of a turn number, those ``usual`` in its part, and how many stay ``together``."""
    # Very many repeats are numbered in several tasks, each taking every so-manieth number.
    tasks = F.ceil(F.coalesce("n", F.lit(1)) / REPEATS_AT_ONCE)
    rows = rows.withColumn("tasks", tasks).withColumn("task", F.pmod(F.xxhash64("row_address"), "tasks"))
    repeat = F.row_number().over(Window.partitionBy("conv", "turn", "task").orderBy(F.col("speaker") != SYSTEM, "speaker", "text")) - 1
    rows = rows.withColumn("repeat", repeat * F.col("tasks") + F.col("task"))
    beyond = F.ceil(F.col("usual") / F.col("together")) + F.floor((F.col("repeat") - F.col("usual")) / SURPLUS_TOGETHER)
    piece = (F.when(F.col("n").isNull(), 0).when(F.col("repeat") < F.col("usual"), F.floor(F.col("repeat") / F.col("together")))
             .otherwise(beyond))
    return rows.withColumn("piece", piece)


def turn_text(turn: Column, speaker: Column) -> Column:
    """One turn as (``head``, ``body``, ``learn``) from the point of view of ``speaker``."""
    own = turn["speaker"] == speaker
    role = (F.when(own, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM)
            .otherwise(F.concat(F.lit("user name="), turn["speaker"])))
    return F.struct(F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
                    F.concat(turn["text"], F.lit(TURN_END + "\n")).alias("body"), (own & turn["new"]).alias("learn"), turn["new"].alias("new"))


def spans(pieces: Column, which: str, with_head: bool = False) -> Column:
    """(``start``, ``end``) in characters of every body, or whole turn, whose field ``which`` is true."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(acc: Column, p: Column) -> Column:
        start = acc["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct((acc["at"] if with_head else start).alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p[which], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(pieces, nothing, add, lambda acc: acc["spans"])


def plain(text: Column) -> Column:
    """``text`` without the marks that delimit turns, so that no turn can pose as another."""
    for mark in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(mark), F.lit(mark.replace("|", "")))
    return text


def perspectives(turns: DataFrame, part_turns: int = PART_TURNS, context_turns: int = CONTEXT_TURNS,
                 instructions: int = INSTRUCTIONS_CARRIED) -> DataFrame:
    """The whole dialogue for every speaker of a conversation, in one row unless it has over ``part_turns`` turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Returns ``conv_id``, ``part``, ``piece``, ``speaker``, ``text`` (the rendered
    dialogue), ``mask`` (spans of characters to learn), ``n_turns`` and ``new``
    (spans of the turns that no earlier row of the speaker holds).  Turns
    go by number, nulls as turn 0; equal numbers go by speaker and text, and
    repeated rows stay.  A null or blank role is the speaker "unknown", a null
    text an empty turn, and turns with a null ``conv_id`` form a conversation.
    Blanks in names become underscores.  Conversations with only system turns
    give no rows.

    Later parts begin with ``instructions`` first and as many latest ones so far
    and the ``context_turns`` turns before them, which are not learned again but
    count in ``n_turns``.  The ``new`` spans of a speaker's rows, joined by part
    and piece, are the whole dialogue.
    """
    name = F.regexp_replace(F.trim(F.coalesce("role", F.lit(""))), r"[\s<>|]+", "_")
    # A struct, as null ids are equal within it.
    said = turns.select(F.struct("conv_id").alias("conv"), F.coalesce("turn", F.lit(0)).alias("turn"),
                        F.when(name == "", UNNAMED).otherwise(name).alias("speaker"),
                        plain(F.coalesce("text", F.lit(""))).alias("text"))
    rows = in_parts(said, part_turns).withColumn("t", F.struct("turn", "speaker", "text"))
    own = rows.groupBy("conv", "part", "piece").agg(F.collect_list("t").alias("own"))

    def marked(turns: Column, new: bool) -> Column:
        return F.transform(turns, lambda t: F.struct(t["turn"], t["speaker"], t["text"], F.lit(new).alias("new")))

    before = F.array_except(F.coalesce("before", F.array().cast(own.schema["own"].dataType)), "own")
    carried = carried_turns(rows, part_turns, context_turns, instructions)
    dialogues = own.join(carried, ["conv", "part"], "left").join(all_speakers(rows), ["conv", "part"], "left").select(
        "conv.conv_id", "part", "piece", "own", "voices",
        F.sort_array(F.concat(marked(F.col("own"), True), marked(before, False))).alias("turns"))
    spoke = F.array_distinct(F.filter(F.transform(F.sort_array("own"), lambda t: t["speaker"]), lambda s: s != SYSTEM))
    rendered = (dialogues.withColumn("speaker", F.explode(F.coalesce("voices", spoke)))
                .withColumn("pieces", F.transform("turns", lambda t: turn_text(t, F.col("speaker")))))
    return rendered.select(
        "conv_id", "part", "piece", "speaker",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
        spans(F.col("pieces"), "learn").alias("mask"), F.size("turns").alias("n_turns"),
        spans(F.col("pieces"), "new", with_head=True).alias("new"))


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once for each of its speakers."""
    return perspectives(read(spark, tables_dir, "conversations"))
