"""Times at which the feed of an unfinished innings fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import WICKETS_PER_SIDE, is_wicket_ball, legal_ball
from crease.operators.progress import BALLS_PER_INNINGS
from crease.operators.quality import BALL_KEY

SILENT_MINUTES = 10
INNINGS = ["match_id", "inning"]
# Balls that a task gets, on average: every step of it holds their rows in memory.
BALLS_PER_TASK = 250_000


def watched_balls(deliveries: DataFrame) -> DataFrame:
    """The balls that silences are found from: regulation innings of known matches."""
    return deliveries.where((F.col("match_id") != 0) & F.col("inning").isin(1, 2))


def feed_silences(deliveries: DataFrame, minutes: int = SILENT_MINUTES) -> DataFrame:
    """One row per innings and log time after which no ball of it was logged for more than ``minutes``.

    Only silences of an innings that was unfinished by what had been logged
    until then count: fewer than 120 legal balls, fewer than ten wickets and,
    in a chase, no more runs than the first innings. A ball sent again counts
    in its latest version at that time. ``resumed_at`` is null after the last
    ball. Repeated rows and the order of rows change nothing.

    Each version of a ball adds its runs when it is logged and takes them back
    when the next version is. Running sums of these changes give the state at
    any time, so no ball is compared with another. All steps work within the
    one shuffle by match, into as many parts as the number of balls asks for.
    """
    watched = watched_balls(deliveries)
    balls = watched.repartition(watched.count() // BALLS_PER_TASK + 1, "match_id").distinct()
    later = Window.partitionBy(*BALL_KEY).orderBy(F.unix_micros("logged_at")).rangeBetween(1, Window.unboundedFollowing)
    versions = balls.withColumn("replaced_at", F.min("logged_at").over(later))
    changes = versions.select(
        *INNINGS,
        "over",
        "ball",
        "total_runs",
        legal_ball().cast("int").alias("legal"),
        is_wicket_ball().cast("int").alias("wicket"),
        F.inline(F.array(F.struct(F.col("logged_at").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("replaced_at").alias("at"), F.lit(-1).alias("sign")))),
    ).where("at IS NOT NULL")
    change = lambda column: F.sum(F.col(column) * F.col("sign"))
    places = changes.groupBy(*INNINGS, "over", "ball", "at").agg(
        change("total_runs").alias("runs"), change("legal").alias("legal"), change("wicket").alias("wicket")
    )

    # several rows may share a place in the over, which counts once
    place = Window.partitionBy(*INNINGS, "over", "ball").orderBy("at")
    for column in ("legal", "wicket"):
        places = places.withColumn(column, (F.sum(column).over(place) > 0).cast("int"))
        places = places.withColumn(f"{column}_change", F.col(column) - F.lag(column, 1, 0).over(place))
    times = places.groupBy(*INNINGS, "at").agg(
        F.sum("runs").alias("runs"), F.sum("legal_change").alias("legal"), F.sum("wicket_change").alias("wickets")
    )

    innings, match = Window.partitionBy(*INNINGS).orderBy("at"), Window.partitionBy("match_id").orderBy("at")
    states = times.select(
        *INNINGS,
        F.col("at").alias("silent_since"),
        F.lead("at").over(innings).alias("resumed_at"),
        F.sum("legal").over(innings).alias("legal_balls"),
        F.sum("wickets").over(innings).alias("wickets"),
        F.sum("runs").over(innings).alias("runs"),
        # null as long as the first innings has no ball
        F.sum(F.when(F.col("inning") == 1, F.col("runs"))).over(match).alias("first_runs"),
    )
    chased = (F.col("inning") == 2) & F.coalesce(F.col("runs") > F.col("first_runs"), F.lit(False))
    finished = (F.col("legal_balls") >= BALLS_PER_INNINGS) | (F.col("wickets") >= WICKETS_PER_SIDE) | chased
    silent = F.col("resumed_at").isNull() | (F.col("resumed_at") > F.col("silent_since") + F.make_dt_interval(mins=F.lit(minutes)))
    return states.where(silent & ~finished).select(*INNINGS, "silent_since", "resumed_at", "legal_balls", "wickets")
