"""Chat formatting: rows of turns to one training string per conversation.

A formatted conversation is a chain of blocks::

    <|start|>role<|text|>first text<|next|>second text<|end|>

Adjacent turns of one role share a block; ``<|next|>`` keeps their texts
apart, so every turn can be read back. Control strings inside roles and texts
(of this template and of other common chat templates) get a backslash after
their first character, and one more if they already have some, which
``unescaped`` takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its formatted string and loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, ties by role and text; repeated
    rows stay. Null roles and texts count as empty, and null turn numbers come
    first.

    Result: ``conv_id``; ``formatted``; ``segments``, an array of
    ``(text, loss)`` whose texts joined are ``formatted`` and whose ``loss``
    marks the assistants' texts, the only parts a model is trained to write.
    """
    turn = F.struct(
        F.col("turn").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # First turn of each run of equal roles; a run ends where the next begins.
    starts = F.expr(
        "filter(sequence(0, size(turns) - 1), i -> i = 0 or turns[i].role != turns[greatest(i - 1, 0)].role)"
    )
    runs = F.expr(
        "transform(starts, (s, k) -> slice(turns, s + 1,"
        " if(k + 1 < size(starts), starts[least(k + 1, size(starts) - 1)], size(turns)) - s))"
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(run: Column) -> Column:
        role = run[0]["role"]
        no = F.lit(False)
        return F.concat(
            F.array(segment(F.concat(F.lit("<|start|>"), escaped(role), F.lit("<|text|>")), no)),
            F.flatten(
                F.transform(
                    run,
                    lambda t, i: F.array(
                        segment(F.when(i > 0, F.lit("<|next|>")).otherwise(F.lit("")), no),
                        segment(escaped(t["text"]), role == ASSISTANT),
                    ),
                )
            ),
            F.array(segment(F.lit("<|end|>"), no)),
        )

    return (
        ordered.withColumn("starts", starts)
        .withColumn("runs", runs)
        .select("conv_id", F.flatten(F.transform("runs", block)).alias("segments"))
        .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``(role, text)``."""
    blocks = F.filter(F.split(formatted, r"<\|start\|>", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescaped(F.substring_index(block, "<|text|>", 1))
        # Cutting the block by lengths is exact: no marker can occur inside a text.
        texts = F.regexp_replace(F.regexp_replace(block, r"(?s)^.*?<\|text\|>", ""), r"<\|end\|>$", "")
        return F.transform(
            F.split(texts, r"<\|next\|>", -1), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each one by what its output says.

    Every figure is read back from the formatted string or its mask: the
    number of turns, a SHA-256 over role and text lines, and the length and
    SHA-256 of the text under the loss mask.
    """
    lines = F.array_join(
        F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    loss = F.array_join(
        F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"])), ""
    )
    return (
        format_conversations(turns)
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("read"), loss.alias("loss"))
        .select(
            "conv_id",
            F.size("read").cast("long").alias("n_turns"),
            F.sha2(lines, 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
