"""The league table of each season, with net run rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import is_no_result, legal_ball
from crease.operators.corrections import feed_balls
from crease.operators.match_records import distinct_records, one_record_per_match
from crease.operators.progress import BALLS_PER_INNINGS
from crease.operators.quality import apply_team_names, team_name_map
from crease.tables import broadcast_if_small

# Dismissals that end an innings; a side bowled out is charged with all its balls.
ALL_OUT = 10


def innings_rates(balls: DataFrame) -> DataFrame:
    """(match_id, batting_team, runs, balls) of each regulation innings, all its balls for a side bowled out."""
    totals = balls.where(F.col("inning").isin(1, 2)).groupBy("match_id", "inning", "batting_team").agg(
        F.sum("total_runs").alias("runs"),
        F.count(F.when(legal_ball(), 1)).alias("legal"),
        F.count("dismissal_kind").alias("dismissals"),
    )
    faced = F.when(F.col("dismissals") >= ALL_OUT, F.lit(BALLS_PER_INNINGS)).otherwise(F.col("legal"))
    return totals.select("match_id", "batting_team", "runs", faced.alias("balls"))


def season_points_table(deliveries: DataFrame, matches: DataFrame, team_names: DataFrame) -> DataFrame:
    """Points, net run rate and position of every team in every season.

    A win gives two points, a match without result one. The net run rate
    leaves out matches without result and those under the rain rule; it is
    null for a team that never batted or never bowled in the others.
    """
    names = broadcast_if_small(team_name_map(deliveries, matches, team_names))
    records = apply_team_names(one_record_per_match(distinct_records(matches)), ["team1", "team2", "winner"], names)
    sides = records.select(
        "match_id",
        "season",
        "dl_applied",
        F.coalesce(is_no_result("result"), F.lit(False)).alias("off"),
        "winner",
        F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team"),
        F.array("team1", "team2").alias("teams"),
    ).where(F.col("team").isNotNull())
    won = ~F.col("off") & F.coalesce(F.col("winner") == F.col("team"), F.lit(False))
    table = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(won, 1)).alias("won"),
        F.count(F.when(F.col("off"), 1)).alias("no_result"),
    )

    rated = sides.where(~F.col("off") & (F.col("dl_applied") == 0))
    innings = rated.join(innings_rates(feed_balls(deliveries, names)), "match_id")
    innings = innings.where(F.array_contains("teams", F.col("batting_team")))
    own = F.col("batting_team") == F.col("team")
    total = lambda side, column: F.sum(F.when(side, F.col(column)))
    rate = lambda side: F.try_divide(6 * total(side, "runs"), total(side, "balls"))
    rates = innings.groupBy(F.col("season").alias("rate_season"), F.col("team").alias("rate_team")).agg(
        (rate(own) - rate(~own)).alias("net_run_rate")
    )
    same = table["season"].eqNullSafe(rates["rate_season"]) & (table["team"] == rates["rate_team"])
    points = (2 * F.col("won") + F.col("no_result")).alias("points")
    rows = table.join(rates, same, "left").select("*", (F.col("played") - F.col("won") - F.col("no_result")).alias("lost"), points)
    order = Window.partitionBy("season").orderBy(F.desc("points"), F.desc_nulls_last("net_run_rate"))
    return rows.select(
        "season", F.rank().over(order).alias("position"), "team", "played", "won", "lost", "no_result", "points", "net_run_rate"
    )
