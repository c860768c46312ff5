"""Render dialogues once from every participant's point of view.

In the rendering for a speaker, that speaker's turns are the assistant's and
the only ones to be learned; everyone else appears as a user with a name, and
system turns as they are. A dialogue of n speakers gives n training texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.text import whole
from salesframe.operators.ordering import global_order
from salesframe.sources.tables import read_table

TURN_END = "<|end|>\n"
UNNAMED = "unknown"


def _harmless(text: Column) -> Column:
    """Break up header and end marks with a zero-width space."""
    return F.replace(F.replace(text, F.lit("<|"), F.lit("<\u200b|")), F.lit("|>"), F.lit("|\u200b>"))


def _in_parts(said: DataFrame, turns_per_part: int, system: str) -> DataFrame:
    """The turns with the ``part`` of their dialogue, and the first system turns again in each later part.

    Turns are numbered over all dialogues, then from the first of each, so a long dialogue is many tasks' work.
    """
    placed = global_order(said, [F.col(c) for c in ("dialogue", "turn", "speaker", "said")])
    first = placed.groupBy(F.col("dialogue").alias("_dialogue")).agg(F.min("g_row_number").alias("_first"))
    parted = placed.join(first, F.col("dialogue").eqNullSafe(F.col("_dialogue"))).select(
        *said.columns, F.floor((F.col("g_row_number") - F.col("_first")) / turns_per_part).alias("part"),
        F.lit(1).alias("repeated"))
    later = parted.where("part > 0").select(F.col("dialogue").alias("_dialogue"), F.col("part").alias("_part")).distinct()
    again = parted.where((F.col("part") == 0) & (F.col("speaker") == system)).join(
        later, F.col("dialogue").eqNullSafe(F.col("_dialogue"))).select(
        *said.columns, F.col("_part").alias("part"), F.lit(0).alias("repeated"))
    return parted.union(again)


def rotate_perspectives(turns: DataFrame, turns_per_part: int = 1_000, dialogue_col: str = "conv_id",
                        turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text",
                        system: str = "system") -> DataFrame:
    """(dialogue, perspective, part, n_turns, text, learned): the dialogue as each of its speakers saw it.

    ``learned`` lists the character ranges (begin, end) of ``text`` that count
    for the loss: what the speaker of this perspective says, with the end mark
    but without the header. Marks inside a turn or a name are broken up by a
    zero-width space, so no turn can pose as another speaker.

    Turns go by number, then by speaker and text; an exact repeat of a turn
    counts once, a turn without a number comes first. A missing speaker is
    "unknown", a missing text empty. Dialogues with only system turns have no
    perspective. A dialogue of more than ``turns_per_part`` turns continues in
    the next ``part``, so no task has to hold a whole one; each further part
    begins with the system turns of the first, which ``n_turns`` includes.
    Very long turns stay whole. Other columns are not read. No turns, no rows.
    """
    said = turns.select(
        F.col(dialogue_col).alias("dialogue"), F.col(turn_col).alias("turn"),
        _harmless(F.coalesce(speaker_col, F.lit(UNNAMED))).alias("speaker"),
        _harmless(whole(F.col(text_col))).alias("said")).distinct()
    speakers = said.where(F.col("speaker") != system).select(
        F.col("dialogue").alias("_dialogue"), F.col("speaker").alias("perspective")).distinct()
    seen = _in_parts(said, turns_per_part, system).join(speakers, F.col("dialogue").eqNullSafe(F.col("_dialogue")))
    own = F.col("speaker") == F.col("perspective")
    header = (F.when(own, "<|assistant|>\n").when(F.col("speaker") == system, "<|system|>\n")
              .otherwise(F.concat(F.lit("<|user name="), F.col("speaker"), F.lit("|>\n"))))
    parts = seen.groupBy("dialogue", "perspective", "part").agg(F.sort_array(F.collect_list(F.struct(
        "repeated", "turn", "speaker", "said", own.alias("own"), header.alias("header")))).alias("turns"))
    pieces = F.transform("turns", lambda t: F.struct(
        t["own"].alias("own"), F.length(t["header"]).alias("header"),
        (F.length(t["header"]) + F.length(t["said"]) + len(TURN_END)).alias("length")))
    walked = F.aggregate(
        pieces, F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin: int, end: int>>").alias("learned")),
        lambda a, p: F.struct((a["at"] + p["length"]).alias("at"), F.when(p["own"], F.array_append(
            a["learned"], F.struct((a["at"] + p["header"]).alias("begin"), (a["at"] + p["length"]).alias("end"))))
            .otherwise(a["learned"]).alias("learned")))
    return parts.select(
        F.col("dialogue").alias(dialogue_col), "perspective", "part", F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["header"], t["said"], F.lit(TURN_END))), "")
        .alias("text"), walked["learned"].alias("learned"))


def chat_perspectives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered for each of its participants."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
