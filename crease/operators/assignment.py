"""Finding the matches of balls that the feed could not assign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A ball may be logged this long after the first one of its innings.
LATEST_HOURS = 72


def unassigned_ball_matches(deliveries: DataFrame, latest_hours: int = LATEST_HOURS) -> DataFrame:
    """The match of every distinct ball without one (``match_id`` 0), found by players and time.

    A match fits if the ball's batsman bats and its bowler bowls in the same
    innings of it, and the ball was logged within ``latest_hours`` of that
    innings' first ball. ``found_match_id`` is set if just one match fits;
    ``place_taken`` says whether that match already has a ball at this place.

    Balls and matches meet by player and stretch of time, so each ball is
    compared only with the few matches of its batsman in those days.
    """
    lost = deliveries.where("match_id = 0").distinct()
    held = deliveries.where("match_id != 0")
    width = latest_hours * 3600
    stretch = lambda time: F.floor(F.unix_seconds(time) / width)

    starts = held.groupBy("match_id", "inning").agg(F.min("logged_at").alias("first_logged"))
    batting = held.select("match_id", "inning", "batsman").distinct().join(starts, ["match_id", "inning"])
    # the time in which a match's balls may come reaches into two stretches
    windows = batting.withColumn("stretch", F.explode(F.array(stretch("first_logged"), stretch("first_logged") + 1)))
    asked = lost.select("inning", "batsman", "bowler", "logged_at", stretch("logged_at").alias("stretch")).distinct()
    near = asked.join(windows, ["inning", "batsman", "stretch"]).where(
        (F.col("logged_at") >= F.col("first_logged")) & (F.col("logged_at") <= F.col("first_logged") + F.make_dt_interval(F.lit(0), F.lit(latest_hours)))
    )
    fits = near.join(held.select("match_id", "inning", "bowler").distinct(), ["match_id", "inning", "bowler"], "left_semi")
    key = ["inning", "batsman", "bowler", "logged_at"]
    counted = fits.groupBy(*key).agg(F.count(F.lit(1)).alias("fits"), F.min("match_id").alias("only"))
    found = lost.join(counted, key, "left").withColumn("found_match_id", F.when(F.col("fits") == 1, F.col("only")))

    taken = held.select(F.col("match_id").alias("found_match_id"), "inning", "over", "ball", F.lit(True).alias("taken")).distinct()
    return found.join(taken, ["found_match_id", "inning", "over", "ball"], "left").select(
        "inning",
        "over",
        "ball",
        "batsman",
        "bowler",
        "total_runs",
        "logged_at",
        F.coalesce("fits", F.lit(0)).cast("bigint").alias("fitting_matches"),
        "found_match_id",
        F.when(F.col("found_match_id").isNotNull(), F.coalesce("taken", F.lit(False))).alias("place_taken"),
    )
