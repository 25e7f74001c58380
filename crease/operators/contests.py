"""Bowlers working in pairs, and players rated by whom they faced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import is_wicket_ball
from crease.operators.quality import BALL_KEY, dedupe_deliveries
from crease.tables import reliable_checkpoint, saved

# Pull of every rating towards the average, as strong as this many average balls.
PRIOR_BALLS = 100.0
# Ratings are final when none moves by more than this many runs per ball.
TOLERANCE = 1e-10


def _ratings(faced: DataFrame, role: str, opponent: str, against: DataFrame, base: float) -> DataFrame:
    """(player, balls, runs, rating): the best ratings of one role, given those of the opponents; their mean is zero."""
    known = against.select(F.col("player").alias(opponent), F.col("rating").alias("against"))
    beyond = F.sum(F.col("runs") - F.col("n") * (F.lit(base) + F.col("against")))
    found = reliable_checkpoint(
        faced.join(known, opponent).groupBy(F.col(role).alias("player")).agg(
            F.sum("n").alias("balls"),
            F.sum("runs").alias("runs"),
            (beyond / (F.sum("n") + PRIOR_BALLS)).alias("rating"),
        )
    )
    return found.withColumn("rating", F.col("rating") - F.lit(found.agg(F.avg("rating")).first()[0]))


def opponent_adjusted_ratings(deliveries: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Runs per ball of every batter and bowler, as expected against an average opponent.

    A ridge regression of the runs of each ball, wides left out, on its batter
    and its bowler. Balls are first summed per pair of players; then batters
    and bowlers are rated in turn, each with the latest ratings of the others,
    until nothing moves. Ratings stay in tables with one row per player.
    """
    balls = deliveries.where("wide_runs = 0").groupBy("batsman", "bowler")
    faced = reliable_checkpoint(balls.agg(F.count(F.lit(1)).alias("n"), F.sum("batsman_runs").alias("runs")))
    total, runs = faced.agg(F.sum("n"), F.sum("runs")).first()
    if not total:
        empty = "role string, player string, balls bigint, raw_runs double, adjusted_runs double"
        return deliveries.sparkSession.createDataFrame([], empty)
    base, change = runs / total, float("inf")
    bowlers = faced.select(F.col("bowler").alias("player"), F.lit(0.0).alias("rating")).distinct()
    explained = F.sum(F.col("balls") * F.col("rating"))
    while change > tolerance:
        batters = _ratings(faced, "batsman", "bowler", bowlers, base)
        latest = _ratings(faced, "bowler", "batsman", batters, base)
        before = bowlers.select("player", F.col("rating").alias("before"))
        moved, by_bowlers = latest.join(before, "player").agg(F.max(F.abs(F.col("rating") - F.col("before"))), explained).first()
        now = (runs - batters.agg(explained).first()[0] - by_bowlers) / total
        bowlers, base, change = latest, now, max(moved, abs(now - base))
    rated = batters.withColumn("role", F.lit("bat")).unionByName(bowlers.withColumn("role", F.lit("bowl")))
    return rated.select(
        "role", "player", "balls", (F.col("runs") / F.col("balls")).alias("raw_runs"), (F.lit(base) + F.col("rating")).alias("adjusted_runs")
    )


def _over_summary(balls: F.Column) -> F.Column:
    """An over as (balls, wickets, marks), from an array of (ball, dot, wicket) in which a ball may occur more than once.

    ``marks`` has a point for each dot ball and an x for each other one, in
    order, and nothing for a ball of which it is unknown.
    """
    numbers = F.sort_array(F.array_distinct(F.transform(balls, lambda b: b["ball"])))
    is_any = lambda number, of: F.exists(balls, lambda b: b["ball"].eqNullSafe(number) & of(b))
    mark = lambda n: F.when(is_any(n, lambda b: ~b["dot"]), "x").when(is_any(n, lambda b: b["dot"]), ".").otherwise("")
    return F.struct(
        F.size(numbers).alias("balls"),
        F.size(F.filter(numbers, lambda n: is_any(n, lambda b: b["wicket"]))).alias("wickets"),
        F.array_join(F.transform(numbers, mark), "").alias("marks"),
    )


def bowling_partnership_pressure(deliveries: DataFrame) -> DataFrame:
    """Dot-ball streaks and wicket clusters of every two bowlers who worked in consecutive overs.

    Consecutive overs of a pair form a spell; a streak of dot balls ends with
    it. Several rows of one ball count as one. A cluster is two wickets or more
    within two consecutive overs of a spell. Rows are reduced to balls before
    bowlers are paired, so a pair holds no more than the balls of an innings.
    Pairs are made of whole overs, each a short text with a mark for every ball:
    a row for each ball of each pair would take many times the memory.
    """
    runless = (F.col("wide_runs") == 0) & (F.col("noball_runs") == 0) & (F.col("total_runs") == 0)
    innings, pair = ["match_id", "inning"], ["match_id", "inning", "bowler_1", "bowler_2"]
    rows = deliveries.select(*BALL_KEY, "logged_at", runless.alias("dot"), is_wicket_ball().alias("wicket"))
    balls = dedupe_deliveries(rows.repartition(*innings, "over")).groupBy(*innings, "over", "bowler", "ball").agg(
        F.min("dot").alias("dot"), F.max("wicket").alias("wicket")
    )
    lists = balls.groupBy(*innings, "over", "bowler").agg(F.collect_list(F.struct("ball", "dot", "wicket")).alias("balls"))
    bowled = saved(lists.withColumn("summary", _over_summary(F.col("balls"))), "bowled_overs")

    # with whom a bowler shares an over or the next one; only the latter makes a link
    later = F.inline(F.array(F.struct(F.col("over"), F.lit(False).alias("linked")), F.struct((F.col("over") - 1).alias("over"), F.lit(True).alias("linked"))))
    others = bowled.select(*innings, F.col("bowler").alias("other"), F.col("balls").alias("other_balls"), F.col("summary").alias("other_summary"), later)
    needed = {"other_balls": F.when(~F.col("linked"), F.col("other_balls")), "other_summary": F.when(F.col("linked"), F.col("other_summary"))}
    met = bowled.join(others.withColumns(needed), [*innings, "over"]).where("bowler != other AND (linked OR bowler < other)")
    # every over of a pair, and whether its spell began before it
    part = lambda over, summary, continued: F.struct(
        over.alias("over"), (~F.col("linked")).alias("shared"), summary.alias("summary"), "linked", continued.alias("continued")
    )
    here, following = part(F.col("over"), F.col("summary"), F.lit(False)), part(F.col("over") + 1, F.col("other_summary"), F.lit(True))
    shared = part(F.col("over"), _over_summary(F.concat("balls", "other_balls")), F.lit(False))
    overs = met.select(
        *innings,
        F.least("bowler", "other").alias("bowler_1"),
        F.greatest("bowler", "other").alias("bowler_2"),
        F.inline(F.when(F.col("linked"), F.array(here, following)).otherwise(F.array(shared))),
    ).repartition(*pair)
    # where both bowled in an over, the summary of their balls together counts
    overs = overs.groupBy(*pair, "over").agg(
        F.max("linked").alias("linked"), F.max("continued").alias("continued"), F.max(F.struct("shared", "summary"))["summary"].alias("summary")
    )
    theirs = overs.where("linked").select(*pair, "over", "continued", "summary.*")

    two_overs = Window.partitionBy(*pair).orderBy("over").rangeBetween(-1, 0)
    spell_marks = F.when(F.col("continued"), F.col("marks")).otherwise(F.concat(F.lit("|"), "marks"))
    pairs = theirs.withColumn("recent_wickets", F.sum("wickets").over(two_overs)).groupBy(*pair).agg(
        F.count(F.lit(1)).alias("overs"),
        F.sum("balls").alias("balls"),
        F.sum("wickets").alias("wickets"),
        F.count_if(F.col("continued") & (F.col("recent_wickets") >= 2)).alias("wicket_clusters"),
        F.array_sort(F.collect_list(F.struct("over", spell_marks.alias("marks")))).alias("marked"),
    )
    streaks = F.split(F.array_join("marked.marks", ""), "[x|]+")
    lengths = pairs.withColumn("dots", F.transform(streaks, lambda streak: F.length(streak).cast("bigint")))
    return lengths.select(
        *pair,
        "overs",
        "balls",
        F.aggregate("dots", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("dot_balls"),
        F.size(F.filter("dots", lambda n: n >= 2)).cast("bigint").alias("dot_streaks"),
        F.array_max("dots").alias("longest_dot_streak"),
        "wickets",
        "wicket_clusters",
    )
