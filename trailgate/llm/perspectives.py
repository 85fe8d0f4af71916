"""Turn multi-party conversations into chat examples, one for every participant.

In a participant's example that speaker is the assistant and everyone else is a named user; system
messages stay what they are. What the assistant says is marked for training, everything else is
context. The text follows the ChatML layout; its markers are broken up where a message or a name
contains them, so no message can pass for another.

A conversation is rendered in parts of a fixed range of turn numbers, so a very long one never becomes
one row. The parts in order make up the whole example; each later one begins with the first system message again. Messages of one turn are ordered by speaker and text. A repeated row is one message. A missing text is an
empty message, a missing speaker is called "unknown", messages without a turn number come before turn 0 and rows
without a conversation id form one conversation. Conversations with only system messages have no
participants and give no examples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 64
SYSTEM = "system"


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|", "< |")


def _segments(messages: Column, speaker: Column) -> Column:
    """Header, body and training flag of each message as seen by ``speaker``."""

    def render(message: Column) -> Column:
        own = message["role"] == speaker
        name = _plain(F.regexp_replace(message["role"], r"\s+", " "))
        role = F.when(message["role"] == SYSTEM, SYSTEM).when(own, "assistant").otherwise(F.concat(F.lit("user name="), name))
        return F.struct(
            F.concat(F.lit("<|im_start|>"), role, F.lit("\n")).alias("header"),
            F.concat(_plain(message["text"]), F.lit("<|im_end|>\n")).alias("body"),
            own.alias("train"),
        )

    return F.transform(messages, render)


def _trained_spans(segments: Column) -> Column:
    """Character ranges (start, stop) of the bodies to train on."""
    spans = "array<struct<start: int, stop: int>>"

    def add(done: Column, segment: Column) -> Column:
        start = done["at"] + F.length(segment["header"])
        stop = start + F.length(segment["body"])
        span = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(
            stop.alias("at"), F.when(segment["train"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans")
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    return F.aggregate(segments, start, add, lambda done: done["spans"])


def render_perspectives(turns: DataFrame) -> DataFrame:
    """Examples of all participants of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, speaker, part, n_messages (of the part itself), text and train_spans.
    """
    said = turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    parts = said.groupBy("conv_id", F.floor(F.col("turn") / TURNS).alias("part")).agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("messages")
    )
    speakers = said.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct()
    system = said.where(F.col("role") == SYSTEM).groupBy(F.col("conv_id").alias("ruled")).agg(F.min(F.struct("turn", "role", "text")).alias("system"))
    speakers = speakers.join(system, F.col("of").eqNullSafe(F.col("ruled")), "left")
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    again = F.col("part") > F.floor(F.col("system.turn") / TURNS)
    shown = F.when(again, F.concat(F.array("system"), F.col("messages"))).otherwise(F.col("messages"))
    rendered = views.withColumn("segments", _segments(shown, F.col("speaker")))
    text = F.array_join(F.transform("segments", lambda s: F.concat(s["header"], s["body"])), "")
    return rendered.select(
        "conv_id",
        "speaker",
        "part",
        F.size("messages").alias("n_messages"),
        text.alias("text"),
        _trained_spans(F.col("segments")).alias("train_spans"),
    )
