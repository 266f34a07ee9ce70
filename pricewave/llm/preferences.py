"""Preference pairs for training: one shared prompt, and the two completions with what to learn from marked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before and after each turn's text.
TURN_START, TURN_END = "<|{}|>\n", "<|end|>\n"
LEARNED_ROLE = "assistant"


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair: str = "pair_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per pair: ``pair_id, prompt, prompt_turns, chosen, rejected``.

    Both tables hold the turns of one conversation for each pair. The turns that
    both begin with, equal in role and text, are rendered once as ``prompt``.
    The others become the completions: arrays of ``(text, learned)`` pieces in
    order, where ``learned`` marks the assistant's words and end marks, and all
    else is masked from the loss. Joining prompt and pieces gives the whole
    rendered conversation.

    Turns are ordered by number, those with the same number by role and text;
    repeated turns stay. A missing role or text counts as empty. Equal
    conversations have empty completions. A pair without an id or present in one
    table only is left out, as it has nothing to compare. Other columns are
    ignored. A row holds one pair, so it grows with the longest conversation,
    not with the number of pairs.
    """
    def gathered(turns: DataFrame, name: str) -> DataFrame:
        said = F.struct(F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
        return turns.where(F.col(pair).isNotNull()).groupBy(F.col(pair).alias("pair_id")).agg(F.sort_array(F.collect_list(said)).alias(name))

    both = gathered(chosen, "chosen").join(gathered(rejected, "rejected"), "pair_id")
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    same = F.zip_with(
        F.slice("chosen", 1, shorter), F.slice("rejected", 1, shorter),
        lambda a, b: (a.role == b.role) & (a.text == b.text),
    )
    differs_at = F.array_position(same, F.lit(False)).cast("int")
    prefix = F.when(differs_at > 0, differs_at - 1).otherwise(shorter)
    split = both.withColumn("prompt_turns", prefix)
    return split.select(
        "pair_id",
        F.array_join(F.transform(F.slice("chosen", 1, F.col("prompt_turns")), lambda t: F.concat(_opening(t), t.text, F.lit(TURN_END))), "").alias("prompt"),
        "prompt_turns",
        *(_pieces(F.slice(name, F.col("prompt_turns") + 1, F.size(name))).alias(name) for name in ("chosen", "rejected")),
    )


def _opening(turn: Column) -> Column:
    before, after = TURN_START.split("{}")
    return F.concat(F.lit(before), turn.role, F.lit(after))


def _pieces(turns: Column) -> Column:
    def two(turn: Column) -> Column:
        return F.array(
            F.struct(_opening(turn).alias("text"), F.lit(False).alias("learned")),
            F.struct(F.concat(turn.text, F.lit(TURN_END)).alias("text"), (turn.role == LEARNED_ROLE).alias("learned")),
        )

    return F.flatten(F.transform(turns, two))
