"""Chat formatting of dialogues from the perspective of each participant.

For every speaker of a conversation the dialogue is rendered once with that speaker as the
assistant and all others as named users; only the assistant's messages are marked for
training. System messages stay what they are and make no participant.

A rendering is kept as rows, one per message, with its place among the characters of the
whole: a conversation of any length is spread over tasks and never held in one. Joining the
``segment`` column in order of ``start`` gives the text.

Defined results: a null text is empty; a turn without a role is spoken by ``unknown``; turns
without a number come last; turns with the same number follow by role and text; a row that
repeats another exactly counts once; turns without a conversation id form one conversation.
Control marks inside texts and names are broken up, so that no message can end itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_BLOCK = 1024


def _plain(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def render_perspectives(turns: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text", system: str = "system") -> DataFrame:
    """One row per conversation, speaker and message: ``conv_id, speaker, turn, role, name, segment,
    train, start, end, content_start, content_end`` (character offsets, end exclusive)."""
    said = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"),
                        F.coalesce(F.col(role), F.lit("unknown")).alias("by"),
                        F.coalesce(F.col(text), F.lit("")).alias("text")).distinct()
    said = said.withColumn("conversation", F.struct("conv_id"))  # a struct, so that missing ids meet
    speakers = said.filter(F.col("by") != system).select("conversation", F.col("by").alias("speaker")).distinct()
    seen = said.join(speakers, "conversation")
    own = F.col("by") == F.col("speaker")
    seen = seen.withColumns({
        "role": F.when(F.col("by") == system, system).when(own, "assistant").otherwise("user"),
        "name": F.when((F.col("by") != system) & ~own, F.col("by")), "train": own,
        # Blocks of turn numbers keep a very long conversation out of a single task.
        "block": F.floor(F.col("turn") / TURNS_PER_BLOCK)})
    head = F.concat(F.lit("<|start|>"), "role", F.coalesce(F.concat(F.lit(" name="), _plain(F.col("name"))), F.lit("")), F.lit("\n"))
    seen = seen.withColumns({"head": head, "body": _plain(F.col("text"))}).withColumn(
        "segment", F.concat("head", "body", F.lit("<|end|>\n")))

    view = ["conversation", "speaker"]
    sizes = seen.groupBy(*view, "block").agg(F.sum(F.length("segment")).alias("size"))
    earlier = Window.partitionBy(*view).orderBy(F.col("block").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(c).alias(f"_{c}") for c in (*view, "block")],
                           F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    placed = seen.join(offsets, (F.col("conversation") == F.col("_conversation")) & (F.col("speaker") == F.col("_speaker"))
                       & F.col("block").eqNullSafe(F.col("_block")))
    inside = (Window.partitionBy(*view, "block").orderBy(F.col("turn").asc_nulls_last(), "by", "text")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.col("offset") + F.sum(F.length("segment")).over(inside)
    start = end - F.length("segment")
    return placed.select("conv_id", "speaker", "turn", "role", "name", "segment", "train", start.alias("start"), end.alias("end"),
                         (start + F.length("head")).alias("content_start"),
                         (start + F.length("head") + F.length("body")).alias("content_end"))


def conversation_perspectives(spark, data_dir: str) -> DataFrame:
    """Every perspective of the ``conversations`` table."""
    return render_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
