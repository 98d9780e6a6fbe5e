"""Turn dialogues into training texts, once from each participant's point of view.

For every participant the dialogue is rendered with that speaker as the
assistant and everyone else as a named user. The mask says which characters
the model should learn to write: the assistant's messages. All work is done
by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"
_ANY_NUMBER = 2**62


def _inert(text: Column) -> Column:
    """Text in which the format's own markers cannot end or open a message."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def render_perspectives(
    turns: DataFrame,
    part_turns: int = 64,
    whole_turns: int | None = None,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speaker: str = "system",
) -> DataFrame:
    """One training text per dialogue part and participant.

    Columns: the conversation id, ``part``, ``perspective`` (the speaker who
    is the assistant), ``n_turns``, ``text`` and ``mask``, a list of
    ``(start, end)`` in characters, end exclusive, covering the assistant's
    messages and their closing markers.

    A dialogue is one part, however long, unless ``whole_turns`` says how many turns a part
    may have at most; a longer one is then cut into parts of ``part_turns`` turns. Each later part starts with all earlier
    system messages and the turns of the part before, as context outside the
    mask and not counted in ``n_turns``, and is rendered for every participant
    of the dialogue. ``system_speaker`` instructs and is never a perspective.

    Repeated rows count once. Equal turn numbers are ordered by speaker and
    text. A turn without a number or without a conversation cannot be placed
    and stands alone, as a dialogue of one turn in part -1. A null speaker is
    ``unknown``, a null text is empty.
    """
    speaker = F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown"))
    messages = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).cast("bigint").alias("turn"),
        _inert(speaker).alias("speaker"),
        _inert(F.col(text_col).cast("string")).alias("text"),
    ).distinct()
    placed = F.col("conversation").isNotNull() & F.col("turn").isNotNull()
    dialogue = Window.partitionBy("conversation", "loose")
    in_order = dialogue.orderBy("part")
    place = F.row_number().over(dialogue.orderBy("turn", "speaker", "text")) - 1
    part = F.when(F.col("total") > (whole_turns or _ANY_NUMBER), F.floor(F.col("place") / part_turns)).otherwise(F.lit(0))
    older = F.flatten(F.collect_list("instructions").over(in_order.rowsBetween(Window.unboundedPreceding, -2)))
    none = F.expr("cast(array() as array<struct<turn:bigint,speaker:string,text:string>>)")
    parts = (
        messages.withColumn("loose", F.when(~placed, F.xxhash64("turn", "speaker", "text")))
        .withColumn("place", place)
        .withColumn("total", F.count(F.lit(1)).over(dialogue))
        .withColumn("part", F.when(F.col("loose").isNull(), part).otherwise(F.lit(-1)))
        .groupBy("conversation", "loose", "part")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("own"))
        .withColumn("instructions", F.filter("own", lambda m: m["speaker"] == system_speaker))
        .withColumn("context", F.concat(older, F.coalesce(F.lag("own").over(in_order), none)))
        .withColumn("speakers", F.array_distinct(F.flatten(F.collect_list(F.array_distinct("own.speaker")).over(dialogue))))
        .withColumn("messages", F.concat("context", "own"))
        .withColumn("perspective", F.explode("speakers"))
        .where(F.col("perspective") != system_speaker)
    )

    def head(m: Column) -> Column:
        role = (
            F.when(m["speaker"] == F.col("perspective"), F.lit("assistant"))
            .when(m["speaker"] == system_speaker, F.lit("system"))
            .otherwise(F.concat(F.lit("user name="), m["speaker"]))
        )
        return F.concat(F.lit(_OPEN), role, F.lit("\n"))

    rendered = parts.withColumn(
        "rendered",
        F.transform(
            "messages",
            lambda m, i: F.struct(
                head(m).alias("head"),
                F.concat(m["text"], F.lit(_CLOSE)).alias("body"),
                ((m["speaker"] == F.col("perspective")) & (i >= F.size("context"))).alias("learned"),
            ),
        ),
    )
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start:int,end:int>>) as spans)")

    def advance(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"), F.when(m["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    return rendered.select(
        F.col("conversation").alias(conversation_col),
        "part",
        "perspective",
        F.size("own").alias("n_turns"),
        F.array_join(F.transform("rendered", lambda m: F.concat(m["head"], m["body"])), "\n").alias("text"),
        F.aggregate("rendered", empty, advance, lambda state: state["spans"]).alias("mask"),
    )
