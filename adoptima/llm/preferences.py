"""Formatting preference data: a shared prompt with a chosen and a rejected completion.

Both conversations of a pair usually begin with the same turns. The longest
common prefix is found and rendered once as the prompt; what follows differs
and is rendered as the two completions. A mask says which characters of a
completion are trained on: those that the assistant wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is rendered, around its text.
TURN_START, TURN_MIDDLE, TURN_END = "<|", "|>\n", "\n"
TRAINED_ROLE = "assistant"


def conversation_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of role and text in order.

    Turns with the same number are ordered by role and text; repeated rows
    count once. Turns without a ``conv_id`` belong to no conversation and are
    left out; a null role is "user", a null text is empty.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return (
        turns.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))
    )


def _rendered(turns: Column) -> Column:
    """Each turn as one string."""
    return F.transform(
        turns, lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit(TURN_MIDDLE), t["text"], F.lit(TURN_END))
    )


def _trained_spans(turns: Column) -> Column:
    """Start and end, in the rendered turns, of the text of each turn that is trained on."""
    frame = len(TURN_START) + len(TURN_MIDDLE)

    def add(state: Column, turn: Column) -> Column:
        start = state["length"] + F.length(turn["role"]) + frame
        end = start + F.length(turn["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + len(TURN_END)).alias("length"),
            F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    first = F.struct(F.lit(0).alias("length"), none.alias("spans"))
    return F.aggregate(turns, first, add, lambda state: state["spans"])


def preference_examples(pairs: DataFrame) -> DataFrame:
    """Format pairs of conversations, one row per row of ``pairs``.

    ``pairs`` has ``pair_id``, ``chosen`` and ``rejected``, arrays of turns with
    ``role`` and ``text``; a null array is an empty conversation, a null role is
    "user", a null text is empty. Returns
    ``pair_id``, ``n_common`` (turns they share from the start), ``prompt`` (those
    turns), ``chosen`` and ``rejected`` (the turns that follow) and, for each,
    ``chosen_mask`` and ``rejected_mask``: spans of the completion (code points,
    end exclusive) to train on. Equal conversations leave two empty completions.
    """
    nothing = F.expr("cast(array() as array<struct<role:string,text:string>>)")

    def filled(turns: str) -> Column:
        return F.transform(
            F.coalesce(turns, nothing),
            lambda t: F.struct(
                F.coalesce(t["role"], F.lit("user")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
            ),
        )

    named = pairs.select("pair_id", filled("chosen").alias("better"), filled("rejected").alias("worse"))
    same = F.zip_with("better", "worse", lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, False)
    common = F.when(differs > 0, differs - 1).otherwise(F.size("better")).cast("int")
    rest = named.withColumn("n_common", common).select(
        "pair_id", "n_common", F.slice("better", 1, F.col("n_common")).alias("shared"),
        *[
            F.slice(side, F.col("n_common") + 1, F.greatest(F.size(side), F.lit(1))).alias(side)
            for side in ("better", "worse")
        ],
    )
    return rest.select(
        "pair_id", "n_common", F.array_join(_rendered(F.col("shared")), "").alias("prompt"),
        F.array_join(_rendered(F.col("better")), "").alias("chosen"),
        F.array_join(_rendered(F.col("worse")), "").alias("rejected"),
        _trained_spans(F.col("better")).alias("chosen_mask"), _trained_spans(F.col("worse")).alias("rejected_mask"),
    )
