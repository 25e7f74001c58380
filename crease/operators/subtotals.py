"""Totals of the cleaned feed at every level of detail, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.corrections import feed_balls
from crease.operators.match_records import distinct_records, one_record_per_match
from crease.operators.quality import team_name_map
from crease.tables import broadcast_if_small


def scoring_subtotals(deliveries: DataFrame, matches: DataFrame, team_names: DataFrame) -> DataFrame:
    """Runs, wickets and players by season, team and venue, and by every smaller choice of these.

    ``level`` is 4 for rows without season, plus 2 for those without team, plus
    1 for those without venue; 7 is the grand total. What a level leaves out is
    null. Only balls of recorded matches count; venues are in upper case.
    """
    names = broadcast_if_small(team_name_map(deliveries, matches, team_names))
    seasons = matches.groupBy("match_id").agg(F.min("season").alias("season"))
    venues = one_record_per_match(distinct_records(matches)).select("match_id", F.upper("venue").alias("venue"))
    places = broadcast_if_small(seasons.join(venues, "match_id"))
    balls = feed_balls(deliveries, names).join(places, "match_id")
    # summed per batsman and match first, so that the eight levels multiply few rows
    batting = balls.groupBy("season", F.col("batting_team").alias("team"), "venue", "match_id", "batsman").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_runs").alias("scored"), F.count("dismissal_kind").alias("out")
    )
    return batting.cube("season", "team", "venue").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct("batsman").alias("batsmen"),
        F.sum("n").alias("balls"),
        F.sum("scored").alias("runs"),
        F.sum("out").alias("wickets"),
    ).select("level", "season", "team", "venue", "matches", "batsmen", "balls", "runs", "wickets")
