"""Render dialogues for chat training, once from the side of every speaker.

Each participant in turn becomes the assistant, whose words are trained on;
the others appear as users under their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.sqltext import let

SYSTEM, UNNAMED = "system", "unknown"
#: Turn numbers in one row of the result; a longer dialogue goes on in the next part.
TURNS_PER_PART = 64
#: Turn numbers before a later part that it repeats, so that its first replies have a context.
CONTEXT_TURNS = 16

#: The messages ``m`` with the marks of their speakers, in front of and behind the text.
MESSAGES = f"""transform(array_sort(messages), x -> struct(
    CASE WHEN x.speaker = '{SYSTEM}' THEN '<|im_start|>system\\n'
         WHEN x.speaker = perspective THEN '<|im_start|>assistant\\n'
         ELSE concat('<|im_start|>user name=', x.speaker, '\\n') END AS head,
    x.text AS body, x.own AND x.speaker = perspective AS trained))"""
#: Text and trained character spans of ``m``; what the assistant says is trained with its end mark.
RENDERED = let("m", MESSAGES, """struct(
    array_join(transform(m, x -> concat(x.head, x.body, '<|im_end|>\\n')), '') AS text,
    aggregate(m, struct(0 AS at, CAST(array() AS array<struct<start: int, end: int>>) AS spans), (a, x) -> struct(
        a.at + length(x.head) + length(x.body) + 11 AS at,
        CASE WHEN x.trained THEN concat(a.spans, array(struct(
            a.at + length(x.head) AS start, a.at + length(x.head) + length(x.body) + 10 AS end))) ELSE a.spans END AS spans),
        a -> a.spans) AS trained)""")


def unmarked(text: Column) -> Column:
    """The text with a space put into whatever reads like a mark, so that no message can open or end a turn."""
    return F.regexp_replace(text, r"<\|(?=im_(start|end)\|>)", "< |")


def rotated(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """One row per dialogue, participant and part: conv_id, perspective, part, text and trained.

    ``turns`` has conv_id, turn, text and the speaker's column; others are
    ignored.  ``trained`` lists the spans (start, end in characters) to learn
    from.  The system's messages are instructions, not a participant's, so a
    dialogue of these alone has no row.  Repeated rows count once, other
    messages of one turn go by speaker and text, a null text is an empty
    message, speakers without a name are one participant called "unknown"
    and a null turn comes first.

    Part n holds turns from 64 n on, so no row grows with the length of a
    dialogue.  A later part opens with the dialogue's first system message
    and the turns numbered up to 16 before its own; both are context there
    and only trained on where they first stand.
    """
    turns = turns.select(
        "conv_id", "turn", F.regexp_replace(unmarked(F.coalesce(speaker, F.lit(UNNAMED))), r"\s", " ").alias("speaker"),
        unmarked(F.coalesce("text", F.lit(""))).alias("text")).distinct()
    people = (turns.filter(F.col("speaker") != SYSTEM)
              .select(F.col("conv_id").alias("id"), F.col("speaker").alias("perspective")).distinct())
    part = F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(0)).cast("int")
    ahead = F.coalesce(F.floor((F.col("turn") + CONTEXT_TURNS) / TURNS_PER_PART), F.lit(0)).cast("int")
    placed = F.array(F.struct(part.alias("part"), F.lit(True).alias("own")))
    placed = F.when(ahead > part, F.concat(placed, F.array(F.struct(ahead.alias("part"), F.lit(False).alias("own"))))).otherwise(placed)
    messages = turns.select("*", F.inline(placed))
    # The instruction is repeated where the context does not reach back to it.
    opening = (turns.filter(F.col("speaker") == SYSTEM).groupBy(F.col("conv_id").alias("id"))
               .agg(F.min(F.struct("turn", "speaker", "text")).alias("first")))
    later = turns.select("conv_id", part.alias("part")).filter("part > 0").distinct()
    reach = F.col("part") * TURNS_PER_PART - CONTEXT_TURNS
    repeated = (later.join(opening, later["conv_id"].eqNullSafe(opening["id"]))
                .filter(F.coalesce(F.col("first.turn") < reach, F.lit(True)))
                .select("conv_id", "first.*", "part", F.lit(False).alias("own")))
    messages = messages.unionByName(repeated)
    return (messages.join(people, messages["conv_id"].eqNullSafe(people["id"]))
            .groupBy("conv_id", "perspective", "part")
            .agg(F.collect_list(F.struct("turn", "speaker", "text", "own")).alias("messages"), F.max("own").alias("own"))
            .filter("own")
            .withColumn("chat", F.expr(RENDERED))
            .select("conv_id", "perspective", "part", "chat.text", "chat.trained"))


def rotated_conversations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored conversation from the side of each of its speakers."""
    return rotated(spark.read.parquet(f"{source_dir}/conversations.parquet"))
