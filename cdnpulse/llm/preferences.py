"""Format pairs of conversations for preference training.

A pair is a chosen and a rejected conversation.  Their longest common run of
first turns is rendered once, as the prompt; what follows on either side becomes
a completion, cut into segments that say whether they are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|turn|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """Number of first turns that two arrays of turns share in role and text."""
    same = F.zip_with(chosen, rejected, lambda a, b: (
        a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])))
    first_other = F.array_position(same, F.lit(False))
    return F.when(first_other == 0, F.size(same)).otherwise(first_other - 1).cast("int")


def render(turns: Column) -> Column:
    """The text of an array of turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def masked_segments(turns: Column) -> Column:
    """``text, trained`` segments of an array of turns, in order.  Only what the
    assistant says, with the end of its turn, is trained on."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), t["role"].eqNullSafe(F.lit(TRAINED_ROLE)).alias("trained")))))


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from rows ``pair_id, side, turn, role, text``, with side
    ``chosen`` or ``rejected``: ``pair_id, common_turns, prompt, chosen,
    rejected``.

    Turns are ordered by number; repeated rows count once, and turns with equal
    numbers are ordered by role and text.  Null roles and texts render as empty,
    rows of another side or without one are left out, and other columns are
    ignored.  Equal conversations give empty completions, and a missing side
    gives an empty prompt.  A conversation has to fit into one row, as its
    rendered text does."""

    def side(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.struct("turn", "role", "text"))))

    pairs = (turns.where(F.col("side").isin("chosen", "rejected")).groupBy("pair_id")
             .agg(side("chosen").alias("c"), side("rejected").alias("r"))
             .withColumn("common_turns", common_turns(F.col("c"), F.col("r"))))

    def rest(conversation: str) -> Column:
        return masked_segments(F.slice(conversation, F.col("common_turns") + 1, F.size(conversation) + 1))

    return pairs.select("pair_id", "common_turns", render(F.slice("c", F.lit(1), F.col("common_turns"))).alias("prompt"),
                        rest("c").alias("chosen"), rest("r").alias("rejected"))
