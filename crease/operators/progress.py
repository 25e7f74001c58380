"""Ball-order statistics inside an innings: partnerships and run chases.

Balls of an innings are ordered by (over, ball, logged_at); balls equal on
all three are simultaneous. Running totals use ``running_sums``, which stays
parallel even when one (match_id, inning) holds a large share of all balls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import is_wicket_ball, legal_ball
from crease.operators.running import MAX_GROUP_ROWS, running_sums
from crease.tables import broadcast_if_small

BALL_ORDER = ["over", "ball", "logged_at"]

# Legal balls in a twenty-over innings.
BALLS_PER_INNINGS = 120


def partnerships(
    deliveries: DataFrame, blocks: int | None = None, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Runs and balls of each partnership (the balls between consecutive wickets).

    A ball's partnership number is one more than the wicket balls strictly
    before it. Balls are first reduced to one row per instant (match_id,
    inning, over, ball, logged_at), so the ordered step sees instants.
    """
    instants = deliveries.groupBy("match_id", "inning", *BALL_ORDER).agg(
        F.sum("total_runs").cast("bigint").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count(F.when(is_wicket_ball(), True)).alias("wickets"),
    )
    # rows per innings straight from the balls: a light two-column count
    sizes = deliveries.groupBy("match_id", "inning").agg(F.count(F.lit(1)).alias("_rows"))
    numbered = running_sums(
        instants,
        ["match_id", "inning"],
        BALL_ORDER,
        {"wickets_before": "wickets"},
        blocks=blocks,
        include_ties=False,
        max_group_rows=max_group_rows,
        sizes=sizes,
    )
    return numbered.groupBy(
        "match_id", "inning", (F.col("wickets_before") + 1).cast("int").alias("partnership")
    ).agg(
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("balls").cast("bigint").alias("balls"),
        F.max(F.col("wickets") > 0).alias("ended_by_wicket"),
    )


CHASE_COLUMNS = [*BALL_ORDER, "target", "runs_so_far", "runs_needed", "legal_balls_left", "wickets_down"]


def chase_states(
    deliveries: DataFrame, blocks: int | None = None, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """State of every run chase at each second-innings ball.

    target = first-innings runs + 1. runs_so_far, wickets_down and the legal
    balls bowled count this ball, every earlier ball and every simultaneous
    ball of the second innings. Only matches with first-innings balls appear.
    A match of ordinary size is one window over both innings; match ids with
    more than ``max_group_rows`` balls are split over many tasks.
    """
    balls = deliveries.where(F.col("inning").isin(1, 2) & F.col("match_id").isNotNull())
    sizes = balls.groupBy("match_id").agg(F.count(F.lit(1)).alias("_rows"))
    large = broadcast_if_small(sizes.where(F.col("_rows") > int(max_group_rows)).select("match_id"))
    if large.isEmpty():
        return _ordinary_chases(balls)
    ordinary = _ordinary_chases(balls.join(large, "match_id", "left_anti"))
    return ordinary.unionByName(_large_chases(balls.join(large, "match_id", "left_semi"), blocks, max_group_rows))


def _ordinary_chases(balls: DataFrame) -> DataFrame:
    """Chase states from one window per match: the first innings comes before every ball of the chase."""
    so_far = Window.partitionBy("match_id").orderBy("inning", *BALL_ORDER)
    first, chase = F.col("inning") == 1, F.col("inning") == 2
    running = balls.select(
        "match_id",
        "inning",
        *BALL_ORDER,
        F.count(F.when(first, 1)).over(so_far).alias("_first"),
        (F.sum(F.when(first, F.col("total_runs"))).over(so_far) + 1).alias("target"),
        F.sum(F.when(chase, F.col("total_runs"))).over(so_far).alias("runs_so_far"),
        F.count(F.when(chase & legal_ball(), 1)).over(so_far).alias("_legal"),
        F.count(F.when(chase & is_wicket_ball(), 1)).over(so_far).alias("wickets_down"),
    )
    return (
        running.where(chase & (F.col("_first") > 0))
        .withColumn("runs_needed", F.col("target") - F.col("runs_so_far"))
        .withColumn("legal_balls_left", F.lit(BALLS_PER_INNINGS) - F.col("_legal"))
        .select("match_id", *CHASE_COLUMNS)
    )


def _large_chases(balls: DataFrame, blocks: int | None, max_group_rows: int) -> DataFrame:
    """Chase states of match ids too large for one task.

    Running totals are taken over instants (balls with equal match, over, ball
    and log time) and joined back to every ball of the instant.
    """
    targets = (
        balls.where(F.col("inning") == 1)
        .groupBy("match_id")
        .agg((F.sum("total_runs") + 1).cast("bigint").alias("target"))
    )
    # balls of matches without a first innings drop out at the join with the targets below
    chase = balls.where(F.col("inning") == 2)
    # one row per instant, so repeated copies of a ball never pile up in one block
    instants = chase.groupBy("match_id", *BALL_ORDER).agg(
        F.sum("total_runs").cast("bigint").alias("_runs"),
        F.count(F.when(legal_ball(), True)).alias("_legal"),
        F.count(F.when(is_wicket_ball(), True)).alias("_wicket"),
    )
    sizes = chase.groupBy("match_id").agg(F.count(F.lit(1)).alias("_rows"))
    running = running_sums(
        instants,
        ["match_id"],
        BALL_ORDER,
        {"runs_so_far": "_runs", "_legal_so_far": "_legal", "wickets_down": "_wicket"},
        blocks=blocks,
        max_group_rows=max_group_rows,
        sizes=sizes,
    )
    per_instant = running.join(targets, "match_id").select(
        "match_id",
        *BALL_ORDER,
        "target",
        F.col("runs_so_far").cast("bigint").alias("runs_so_far"),
        (F.col("target") - F.col("runs_so_far")).cast("bigint").alias("runs_needed"),
        (F.lit(BALLS_PER_INNINGS) - F.col("_legal_so_far")).cast("bigint").alias("legal_balls_left"),
        F.col("wickets_down").cast("bigint").alias("wickets_down"),
    )
    # one row per instant on both sides, as large as the feed: a sort-merge join, never a broadcast
    return chase.select("match_id", *BALL_ORDER).join(per_instant.hint("merge"), ["match_id", *BALL_ORDER]).select("match_id", *CHASE_COLUMNS)


def chase_tracker(
    deliveries: DataFrame, blocks: int | None = None, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Runs so far, runs still needed and legal balls left at each second-innings ball."""
    return chase_states(deliveries, blocks, max_group_rows).select(
        "match_id", "over", "ball", "logged_at", "target", "runs_so_far", "runs_needed", "legal_balls_left"
    )


def highest_partnerships(deliveries: DataFrame, limit: int = 10, blocks: int | None = None) -> DataFrame:
    """The partnerships with the most runs over all innings (ties at the cut kept)."""
    from crease.operators.scoring import top_with_ties

    parts = partnerships(deliveries, blocks=blocks)
    return top_with_ties(parts, "runs", limit).select(
        "rank", "match_id", "inning", "partnership", "runs", "balls", "ended_by_wicket"
    )
