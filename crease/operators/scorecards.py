"""The scorecard of every innings as one document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import bowler_wicket, legal_ball
from crease.operators.corrections import feed_balls
from crease.operators.quality import spelling_map
from crease.operators.silences import BALLS_PER_TASK
from crease.tables import broadcast_if_small, saved

INNINGS = ["match_id", "inning"]


def _in_order(entries: str, fields: list[str]) -> F.Column:
    """The collected ``entries`` in their own order, reduced to ``fields``."""
    return F.transform(F.array_sort(entries), lambda e: F.struct(*[e[f].alias(f) for f in fields]))


def _batting(balls: DataFrame) -> DataFrame:
    """(match_id, inning, batting): the batsmen in the order of their first balls, and how they got out."""
    cards = balls.groupBy(*INNINGS, "batsman").agg(
        F.min(F.struct("over", "ball")).alias("first"),
        F.sum("batsman_runs").cast("bigint").alias("runs"),
        F.count(F.when(F.col("wide_runs") == 0, 1)).alias("balls"),
        F.count(F.when(F.col("batsman_runs") == 4, 1)).alias("fours"),
        F.count(F.when(F.col("batsman_runs") == 6, 1)).alias("sixes"),
    )
    wickets = balls.where("dismissal_kind IS NOT NULL AND player_dismissed IS NOT NULL")
    outs = wickets.groupBy(*INNINGS, F.col("player_dismissed").alias("batsman")).agg(
        F.min(F.struct("over", "ball", F.col("dismissal_kind").alias("how_out"), "fielder", "bowler")).alias("wicket")
    )
    entry = F.struct("first", "batsman", "runs", "balls", "fours", "sixes", "wicket.how_out", "wicket.fielder", "wicket.bowler")
    fields = ["batsman", "runs", "balls", "fours", "sixes", "how_out", "fielder", "bowler"]
    lists = cards.join(outs, [*INNINGS, "batsman"], "left").groupBy(*INNINGS).agg(F.collect_list(entry).alias("entries"))
    return lists.select(*INNINGS, _in_order("entries", fields).alias("batting"))


def _bowling(balls: DataFrame) -> DataFrame:
    """(match_id, inning, bowling): the figures of the bowlers in the order of their first balls."""
    conceded = F.col("total_runs") - F.col("bye_runs") - F.col("legbye_runs") - F.col("penalty_runs")
    figures = balls.groupBy(*INNINGS, "bowler").agg(
        F.min(F.struct("over", "ball")).alias("first"),
        F.count(F.when(legal_ball(), 1)).alias("legal_balls"),
        F.sum(conceded).cast("bigint").alias("runs_conceded"),
        F.count(F.when(bowler_wicket(), 1)).alias("wickets"),
    )
    fields = ["bowler", "legal_balls", "runs_conceded", "wickets"]
    lists = figures.groupBy(*INNINGS).agg(F.collect_list(F.struct("first", *fields)).alias("entries"))
    return lists.select(*INNINGS, _in_order("entries", fields).alias("bowling"))


def _totals(balls: DataFrame) -> DataFrame:
    """(match_id, inning, batting_team, runs, wickets, extras, fall_of_wickets)."""
    sides = balls.groupBy(*INNINGS, "batting_team").agg(F.count(F.lit(1)).alias("n"))
    # most balls first, then the smallest name
    sides = sides.groupBy(*INNINGS).agg(F.min(F.struct(-F.col("n"), "batting_team"))["batting_team"].alias("batting_team"))

    places = balls.groupBy(*INNINGS, "over", "ball").agg(
        F.sum("total_runs").cast("bigint").alias("ball_runs"),
        F.sum("extra_runs").cast("bigint").alias("ball_extras"),
        F.collect_list(F.when(F.col("dismissal_kind").isNotNull(), F.struct(F.col("player_dismissed").alias("player")))).alias("outs"),
    )
    so_far = F.sum("ball_runs").over(Window.partitionBy(*INNINGS).orderBy("over", "ball"))
    fallen = F.transform("outs", lambda o: F.struct("over", "ball", o["player"].alias("player"), F.col("so_far").alias("runs")))
    totals = places.withColumn("so_far", so_far).groupBy(*INNINGS).agg(
        F.sum("ball_runs").alias("runs"), F.sum("ball_extras").alias("extras"), F.flatten(F.collect_list(fallen)).alias("fallen")
    )
    numbered = F.transform(
        F.array_sort("fallen"), lambda w, i: F.struct((i + 1).alias("number"), w["runs"].alias("runs"), w["over"].alias("over"), w["ball"].alias("ball"), w["player"].alias("player"))
    )
    totals = totals.select(*INNINGS, "runs", F.size("fallen").cast("bigint").alias("wickets"), "extras", numbered.alias("fall_of_wickets"))
    return sides.join(totals, INNINGS)


def match_scorecards(deliveries: DataFrame, team_names: DataFrame) -> DataFrame:
    """One row per innings: its totals, batting and bowling lists and the fall of wickets.

    Balls count in their latest version; those without a match (``match_id`` 0)
    are left out. Any dismissal text but an empty one makes a wicket.

    The balls are shuffled once, by innings, into as many parts as their number
    asks for, and saved; each list reads only the columns it needs. A scorecard
    holds a few entries per player and wicket.
    """
    assigned = deliveries.where("match_id != 0")
    names = broadcast_if_small(spelling_map(assigned, ["batting_team", "bowling_team"], team_names))
    parts = assigned.count() // BALLS_PER_TASK + 1
    balls = saved(feed_balls(assigned.repartition(parts, *INNINGS), names), "scorecard_balls")
    cards = _totals(balls).join(_batting(balls), INNINGS).join(_bowling(balls), INNINGS)
    return cards.select(*INNINGS, "batting_team", "runs", "wickets", "extras", "batting", "bowling", "fall_of_wickets")
