"""Preference pairs for training on chosen and rejected conversations.

Two versions of a conversation share their first turns. The shared turns are
rendered once as the prompt; what follows becomes two completions, each with
the character spans that count in training (what the assistant says) so that
the rest can be masked.

Defined results: turns are taken in order of their number, null first, equal
numbers by role and text; null role or text renders as empty; versions that
are equal give an empty pair of completions; a conversation that only one
side has gives no row. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias(name))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


CLOSING = "<|end|>\n"


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSING))), "")


def _trained_spans(turns: Column, role: str) -> Column:
    """Start and end (exclusive) of what ``role`` says, its closing mark included."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        said = state["at"] + F.length(_opening(turn))
        end = said + F.length(turn["text"]) + F.lit(len(CLOSING))
        span = F.array(F.struct(said.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation that both ``chosen`` and ``rejected`` hold.

    Both have conv_id, turn, role and text, one row per turn. Returns conv_id,
    n_shared_turns, prompt, and for either version its completion and the
    spans of it that are trained.
    """
    pairs = _conversations(chosen, "a").join(_conversations(rejected, "b"), "conv_id")
    shorter = F.least(F.size("a"), F.size("b"))

    def same(i: Column) -> Column:
        x, y = F.get("a", i), F.get("b", i)
        return (x["role"] == y["role"]) & (x["text"] == y["text"])

    differs = F.array_position(F.transform(F.sequence(F.lit(0), shorter - 1), same), False).cast("int")
    pairs = pairs.withColumn("n", F.when(differs > 0, differs - 1).otherwise(shorter))
    pairs = pairs.withColumns(
        {
            "prompt_turns": F.slice("a", F.lit(1), F.col("n")),
            "a": F.slice("a", F.col("n") + 1, F.size("a")),
            "b": F.slice("b", F.col("n") + 1, F.size("b")),
        }
    )
    return pairs.select(
        "conv_id",
        F.col("n").alias("n_shared_turns"),
        _rendered(F.col("prompt_turns")).alias("prompt"),
        _rendered(F.col("a")).alias("chosen"),
        _trained_spans(F.col("a"), trained_role).alias("chosen_trained"),
        _rendered(F.col("b")).alias("rejected"),
        _trained_spans(F.col("b"), trained_role).alias("rejected_trained"),
    )
