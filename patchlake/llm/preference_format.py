"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both begin with are rendered once, as the prompt. What follows
becomes two completions, cut into segments that say whether they count for the
loss: only the text of ``TRAINED`` roles and its end mark do.

Turns are ordered by turn number, ties by role and text. A turn with a null
text or role is rendered as empty. Conversations that are equal have two empty
completions; a conversation without its counterpart has no pair and is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED = ("assistant",)
OPEN, CLOSE = "<|{role}|>\n", "<|end|>\n"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias(name))


def _opening(role: Column) -> Column:
    before, after = OPEN.split("{role}")
    return F.concat(F.lit(before), role, F.lit(after))


def _segments(turns: Column) -> Column:
    """Two segments a turn: the role's mark, then text and end mark."""
    return F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                F.struct(_opening(t["role"]).alias("text"), F.lit(False).alias("trained")),
                F.struct(F.concat(t["text"], F.lit(CLOSE)).alias("text"), t["role"].isin(*TRAINED).alias("trained")),
            ),
        )
    )


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(conv_id, n_shared, prompt, chosen, rejected) for turns (conv_id, turn, role, text) of each side."""
    pairs = _turns(chosen, "good").join(_turns(rejected, "bad"), "conv_id")
    same = F.zip_with("good", "bad", lambda a, b: F.coalesce(a == b, F.lit(False)))
    pairs = pairs.withColumn("n_shared", F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.size("good")).cast("int"))
    rest = lambda name: _segments(F.slice(name, F.col("n_shared") + 1, F.greatest(F.size(name) - F.col("n_shared"), F.lit(0))))
    prompt = F.array_join(F.transform(F.slice("good", 1, F.col("n_shared")), lambda t: F.concat(_opening(t["role"]), t["text"], F.lit(CLOSE))), "")
    return pairs.select("conv_id", "n_shared", prompt.alias("prompt"), rest("good").alias("chosen"), rest("bad").alias("rejected"))
