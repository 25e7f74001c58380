"""Small hand-made inputs shared by the tests (invented teams and matches)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("match_id", LongType()),
        StructField("inning", IntegerType()),
        StructField("batting_team", StringType()),
        StructField("bowling_team", StringType()),
        StructField("over", IntegerType()),
        StructField("ball", IntegerType()),
        StructField("batsman", StringType()),
        StructField("non_striker", StringType()),
        StructField("bowler", StringType()),
        StructField("is_super_over", IntegerType()),
        StructField("wide_runs", IntegerType()),
        StructField("bye_runs", IntegerType()),
        StructField("legbye_runs", IntegerType()),
        StructField("noball_runs", IntegerType()),
        StructField("penalty_runs", IntegerType()),
        StructField("batsman_runs", IntegerType()),
        StructField("extra_runs", IntegerType()),
        StructField("total_runs", IntegerType()),
        StructField("player_dismissed", StringType()),
        StructField("dismissal_kind", StringType()),
        StructField("fielder", StringType()),
        StructField("logged_at", TimestampType()),
    ]
)

MATCH_SCHEMA = StructType(
    [
        StructField("match_id", LongType()),
        StructField("season", IntegerType()),
        StructField("city", StringType()),
        StructField("date", DateType()),
        StructField("team1", StringType()),
        StructField("team2", StringType()),
        StructField("toss_winner", StringType()),
        StructField("toss_decision", StringType()),
        StructField("result", StringType()),
        StructField("dl_applied", IntegerType()),
        StructField("winner", StringType()),
        StructField("win_by_runs", IntegerType()),
        StructField("win_by_wickets", IntegerType()),
        StructField("player_of_match", StringType()),
        StructField("venue", StringType()),
        StructField("umpire1", StringType()),
        StructField("umpire2", StringType()),
        StructField("umpire3", StringType()),
    ]
)

T0 = dt.datetime(2020, 4, 1, 14, 0, 0)


def ball(match_id, inning, team, runs, kind=None, over=1, number=1, batsman="A. Bat", bowler="B. Bowl",
         logged_at=None, batsman_runs=None, wide=0, noball=0, bye=0, legbye=0, penalty=0, dismissed=None,
         non_striker="C. Other", bowling_team="Other"):
    """One delivery row; unspecified run columns make a consistent ball."""
    extras = wide + noball + bye + legbye + penalty
    bat = runs - extras if batsman_runs is None else batsman_runs
    return (
        match_id, inning, team, bowling_team, over, number, batsman, non_striker, bowler,
        1 if inning in (3, 4) else 0, wide, bye, legbye, noball, penalty, bat, extras, runs,
        dismissed, kind, None, logged_at or T0,
    )


def match(match_id, team1, team2, result, dl_applied, winner, by_runs, by_wickets, season=2020,
          venue="Ground", date=None, toss_winner=None, toss_decision="bat", player=None):
    return (
        match_id, season, "City", date or dt.date(2020, 4, 1), team1, team2, toss_winner or team1,
        toss_decision, result, dl_applied, winner, by_runs, by_wickets, player, venue, "U1", "U2", None,
    )


def deliveries_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def matches_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, MATCH_SCHEMA)
