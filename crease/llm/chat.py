"""Turning logged conversations into training texts.

Chat logs often hold a snapshot of the whole conversation after every reply,
so most logged conversations are the beginning of a longer one. Only the
longest are kept: a running hash over the turns identifies every beginning of
every conversation, and an anti-join removes the conversations that equal the
beginning of another. What is left is rendered with a chat template.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.running import running_sums
from crease.tables import reliable_checkpoint

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turn_hashes(conversations: DataFrame) -> DataFrame:
    """Each distinct turn as two 64-bit hashes of its number, role and text.

    They are summed as decimals, so that long conversations cannot overflow.
    """
    turn = [F.coalesce(F.col(c).cast("string"), F.lit("\x00")) for c in ("turn", "role", "text")]
    return conversations.select(
        "conv_id",
        "turn",
        F.xxhash64(*turn).cast("decimal(20,0)").alias("h1"),
        F.xxhash64(F.lit("second"), *turn).cast("decimal(20,0)").alias("h2"),
        F.lit(1).cast("bigint").alias("one"),
    ).distinct()


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies) of the conversations that are not the beginning of a longer one.

    Of equal conversations the smallest id stays, and ``n_copies`` says how
    many there are.
    """
    turns = reliable_checkpoint(_turn_hashes(conversations))
    whole = turns.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"), F.sum("h1").alias("p1"), F.sum("h2").alias("p2")
    )
    sizes = whole.select("conv_id", F.col("n_turns").alias("_rows"))
    running = running_sums(
        turns, ["conv_id"], ["turn", "h1", "h2"], {"n": "one", "p1": "h1", "p2": "h2"}, sizes=sizes
    ).select("conv_id", "n", "p1", "p2")
    lengths = whole.select(F.col("conv_id").alias("id"), "n_turns")
    beginnings = (
        running.join(lengths, running["conv_id"].eqNullSafe(lengths["id"]))
        .where("n < n_turns")
        .select(F.col("n").alias("n_turns"), "p1", "p2")
        .distinct()  # combined before the shuffle: very many conversations may begin alike
    )
    distinct = whole.groupBy("n_turns", "p1", "p2").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    return distinct.join(beginnings, ["n_turns", "p1", "p2"], "left_anti").select("conv_id", "n_turns", "n_copies")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Every maximal conversation as one text: (conv_id, n_turns, n_copies, text).

    ``conversations`` has a row per turn: conv_id, turn (its number), role and
    text. Turns are ordered by number, then role and text; exact repeats of a
    turn count once. A null role becomes ``user``, a null text an empty one,
    and rows with a null conv_id form one conversation. Template marks inside a
    text are broken up so that it cannot end its own turn.
    """
    turns = conversations.select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    safe = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("<| im_"))
    rendered = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("user")), F.lit("\n"), safe, F.lit(TURN_END + "\n"))
    # turns of other conversations leave before any text is gathered
    chosen = turns.join(kept, turns["conv_id"].eqNullSafe(kept["kept_id"])).drop("kept_id")
    lines = F.array_sort(F.collect_set(F.struct("turn", "role", "text", rendered.alias("line"))))
    return chosen.groupBy("conv_id", "n_turns", "n_copies").agg(
        F.array_join(F.transform(lines, lambda t: t["line"]), "").alias("text")
    )
