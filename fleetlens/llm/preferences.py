"""Preference examples: one shared prompt and two masked completions per pair of conversations.

The longest common turn prefix of the chosen and the rejected conversation is rendered once as the
prompt.  What follows on either side becomes a completion, in segments that say whether a model
should learn them: only what the assistant wrote is learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_PER_ROW = 64
LEARNT_ROLE = "assistant"
OPEN, BETWEEN, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"


def _segments(turns: Column) -> Column:
    """Header, learnt or masked body, and end mark of each turn, as (text, learn)."""
    def render(turn: Column) -> Column:
        own = turn["role"] == LEARNT_ROLE
        header = F.concat(F.lit(OPEN), turn["role"], F.lit(BETWEEN))
        return F.array(F.struct(header.alias("text"), F.lit(False).alias("learn")),
                       F.struct(F.concat(turn["text"], F.lit(CLOSE)).alias("text"),
                                own.alias("learn")))
    return F.flatten(F.transform(turns, render))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(_segments(turns), lambda s: s["text"]), "")


def format_pairs(turns: DataFrame) -> DataFrame:
    """Format `turns` (pair_id, side, turn, role, text), where side is 'chosen' or 'rejected'.

    Returns pair_id, part, prompt, chosen and rejected; the completions are arrays of (text, learn)
    whose texts join to the rendered conversation.  A conversation gives one row for each
    TURNS_PER_ROW turn numbers it has turns in, normally one, so that none has to fit a single row
    however long it is; the parts in order make up the example.

    A turn is common when role and text agree.  Null roles and texts count as empty; rows without a
    turn number follow the numbered ones; rows that repeat count once, and different rows under one
    number stand in order of role and text.  Identical conversations give empty completions; a side
    that is missing gives an empty one.  Rows with another side, or none, take no part.
    """
    last = 1 << 62
    content = F.struct(F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    number = F.coalesce(F.col("turn").cast("long"), F.lit(last))
    side = {s: F.sort_array(F.collect_set(F.when(F.col("side") == s, F.col("content")))).alias(s)
            for s in ("chosen", "rejected")}
    aligned = (turns.where(F.col("side").isin("chosen", "rejected"))
               .select("pair_id", "side", number.alias("turn"), content.alias("content"))
               .groupBy("pair_id", "turn").agg(*side.values()))
    parting = aligned.where("chosen <> rejected").groupBy(F.col("pair_id").alias("of")).agg(
        F.min("turn").alias("parting"))
    marked = aligned.join(parting, F.col("pair_id").eqNullSafe(F.col("of")), "left")
    common = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    marked = marked.select("pair_id", F.floor(F.col("turn") / TURNS_PER_ROW).alias("part"),
                           F.struct("turn", common.alias("common"), "chosen", "rejected")
                           .alias("turns"))
    grouped = marked.groupBy("pair_id", "part").agg(
        F.sort_array(F.collect_list("turns")).alias("turns"))
    shared = F.filter("turns", lambda t: t["common"])
    own = F.filter("turns", lambda t: ~t["common"])
    return grouped.select(
        "pair_id", "part",
        _text(F.flatten(F.transform(shared, lambda t: t["chosen"]))).alias("prompt"),
        _segments(F.flatten(F.transform(own, lambda t: t["chosen"]))).alias("chosen"),
        _segments(F.flatten(F.transform(own, lambda t: t["rejected"]))).alias("rejected"))
