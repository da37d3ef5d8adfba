"""Chat preference pairs as one prompt and two masked completions.

A chosen and a rejected conversation usually share their first turns.  The
longest common prefix of turns is rendered once as the prompt; what follows in each conversation is its
completion, given as segments that say whether a model learns from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_END = "<|end|>\n"


def _head(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(_END))


def render(turns: Column) -> Column:
    """Turns as one text: ``<|role|>``, the turn's text and ``<|end|>`` for each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), _body(t))), "")


def masked(turns: Column) -> Column:
    """Turns as ``array<struct<text, trained>>``: only what an assistant wrote, with its end mark, is trained on."""
    pair = lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")),
    )
    return F.flatten(F.transform(turns, pair))


def conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, from rows of ``conv_id, turn, role, text``.

    Rows that repeat a turn number follow each other by role and text; a
    NULL turn number comes first.
    """
    turn = F.struct("turn", "role", "text")
    ordered = F.sort_array(F.collect_list(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pair_id, common_turns, prompt, chosen, rejected`` for every preference pair.

    ``pairs`` has ``pair_id`` and two arrays of ``struct<role, text>``, ``chosen`` and
    ``rejected``; other columns are ignored.  A NULL array counts as empty, and
    NULL roles and texts are equal to each other and render as nothing.  A
    conversation that is a prefix of the other has an empty completion, as have
    both of an equal pair.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    both = pairs.select("pair_id", *[F.coalesce(c, none).alias(c) for c in ("chosen", "rejected")])
    same = F.transform("chosen", lambda t, i: (i < F.size("rejected")) & t.eqNullSafe(F.get("rejected", i)))
    first = F.array_position(same, F.lit(False))
    split = both.withColumn("common_turns", F.when(first == 0, F.size("chosen")).otherwise(first - 1).cast("int"))
    rest = lambda c: F.slice(c, F.col("common_turns") + 1, F.size(c))
    return split.select(
        "pair_id",
        "common_turns",
        render(F.slice("chosen", F.lit(1), F.col("common_turns"))).alias("prompt"),
        masked(rest("chosen")).alias("chosen"),
        masked(rest("rejected")).alias("rejected"),
    )
