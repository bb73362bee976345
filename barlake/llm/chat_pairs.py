"""Preference pairs for training: a chosen and a rejected conversation, rendered as text.

The longest run of turns with which both conversations begin is rendered once, as the
prompt. What follows on either side is a completion. Its mask tells which stretches are
learned from: what the assistant says, up to and with the mark that ends its turn.

A conversation is its turns in order of their numbers; repeated rows are one turn, and turns
with one number stand in order of role and text. A null role or text is empty, a null turn
number comes first. Turns without a conversation id belong to none. Conversations that are
equal have empty completions; one that is missing has no turns, so its pair has an empty
prompt. Marks inside a text are broken up, so no text can pose as a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
_END = "<|end|>"


def _turns(conversations: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation with the array of its turns."""
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|", "< |").alias("text"))
    rows = conversations.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).alias("id"), said.alias("said"))
    return rows.groupBy("id").agg(F.transform(F.sort_array(F.collect_set("said")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(f"{_END}\n"))), "")


def _learned(turns: Column) -> Column:
    """Stretches (code points, end exclusive) of the rendered turns that are learned from."""
    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")

    def add(so_far: Column, turn: Column) -> Column:
        start = so_far["at"] + F.length(_head(turn))
        end = start + F.length(turn["text"]) + len(_END)
        span = F.when(turn["role"] == LEARNED_ROLE, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(none)
        return F.struct((end + 1).alias("at"), F.concat(so_far["spans"], span).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda all_turns: all_turns["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for every conversation id on either side.

    ``prompt_turns`` is the number of shared turns and ``prompt`` their text; ``chosen`` and
    ``rejected`` are the completions, ``chosen_mask`` and ``rejected_mask`` the stretches of
    them that are learned from.
    """
    sides = [_turns(side, conv_id, turn, role, text).withColumnRenamed("turns", name) for side, name in ((chosen, "a"), (rejected, "b"))]
    both = sides[0].join(sides[1], "id", "full").select("id", *(F.coalesce(c, F.array()).alias(c) for c in "ab"))
    shorter = F.least(F.size("a"), F.size("b"))
    differs = F.array_position(F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y)), False)
    counted = both.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(shorter).cast("int"))
    rest = {c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c) - F.col("prompt_turns"), F.lit(0))) for c in "ab"}
    return counted.select(
        F.col("id").alias(conv_id),
        "prompt_turns",
        _rendered(F.slice("a", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _rendered(rest["a"]).alias("chosen"),
        _learned(rest["a"]).alias("chosen_mask"),
        _rendered(rest["b"]).alias("rejected"),
        _learned(rest["b"]).alias("rejected_mask"),
    )
