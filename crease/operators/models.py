"""Learned models over the ball feed, trained and applied with Spark ML.

- ``win_probability_model``: the chasing side's chance of winning from the
  state of the chase at each second-innings ball (logistic regression).
- ``projected_total_model``: a first innings' final total forecast from its
  score and wickets after each over (linear regression).
- ``player_role_clusters``: players grouped into roles from their career
  batting and bowling profiles (k-means on standardised features).

Features come from the distributed statistics elsewhere in the package, so
training data never passes through the driver; matches are split into
training and held-out sets by a hash of match_id, so every ball of a match
lands on the same side and the split is the same on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import bowler_wicket, is_no_result, legal_ball, name_key
from crease.operators.match_records import distinct_records, one_record_per_match
from crease.operators.progress import chase_states
from crease.operators.scoring import over_by_over_progression
from crease.tables import reliable_checkpoint

# One match in this many goes to the held-out set.
HOLDOUT_EVERY = 5

ROLE_COUNT = 5

WIN_FEATURES = ["runs_needed", "legal_balls_left", "wickets_left", "required_rate", "target"]
TOTAL_FEATURES = ["over", "cum_runs", "cum_wickets", "run_rate"]
ROLE_FEATURES = [
    "bat_balls",
    "strike_rate",
    "boundary_share",
    "powerplay_share",
    "death_share",
    "bowl_balls",
    "economy",
    "wicket_rate",
    "death_bowl_share",
]


def split_of(match_id: str = "match_id", every: int = HOLDOUT_EVERY) -> F.Column:
    """'test' for one match in ``every`` (by a hash of the id), else 'train'."""
    h = F.pmod(F.xxhash64(F.col(match_id)), F.lit(every))
    return F.when(h == 0, F.lit("test")).otherwise(F.lit("train"))


def decided_winners(matches: DataFrame) -> DataFrame:
    """(match_id, winner) of matches with a recorded winner, one record per match."""
    recs = one_record_per_match(distinct_records(matches))
    return recs.where(~is_no_result("result") & F.col("winner").isNotNull() & (F.trim("winner") != "")).select(
        "match_id", "winner"
    )


def chasing_sides(deliveries: DataFrame) -> DataFrame:
    """(match_id, side): the name key on most balls of each second innings, so that a match has one chasing side."""
    named = deliveries.where((F.col("inning") == 2) & F.col("batting_team").isNotNull())
    # keys are costly, so they are made once per spelling of a match, not per ball
    spellings = named.groupBy("match_id", "batting_team").agg(F.count(F.lit(1)).alias("balls"))
    balls = spellings.groupBy("match_id", name_key("batting_team").alias("side")).agg(F.sum("balls").alias("balls"))
    return balls.groupBy("match_id").agg(F.max(F.struct("balls", "side")).alias("most")).select("match_id", "most.side")


def chase_examples(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Second-innings ball states labelled with whether the chasing side won."""
    winners = decided_winners(matches).select("match_id", name_key("winner").alias("winning_side"))
    labels = winners.join(chasing_sides(deliveries), "match_id")
    labelled = chase_states(deliveries).join(labels, "match_id")
    return labelled.select(
        "match_id",
        "over",
        "ball",
        "logged_at",
        F.col("runs_needed").cast("double").alias("runs_needed"),
        F.col("legal_balls_left").cast("double").alias("legal_balls_left"),
        (F.lit(10) - F.col("wickets_down")).cast("double").alias("wickets_left"),
        (F.col("runs_needed") * 6.0 / F.greatest(F.col("legal_balls_left"), F.lit(1))).alias("required_rate"),
        F.col("target").cast("double").alias("target"),
        (F.col("winning_side") == F.col("side")).cast("double").alias("chasing_won"),
        split_of().alias("split"),
    )


def win_probability_model(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Chasing side's win probability at every labelled second-innings ball.

    The model is fitted on the training matches; rows of both sets are
    returned with their ``split`` so held-out accuracy can be measured. The
    examples are saved first, as fitting reads them many times.
    """
    examples = reliable_checkpoint(chase_examples(deliveries, matches))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=WIN_FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="chasing_won", maxIter=50, regParam=0.001),
        ]
    )
    model = pipeline.fit(examples.where(F.col("split") == "train"))
    scored = model.transform(examples)
    return scored.select(
        "match_id",
        "over",
        "ball",
        "logged_at",
        "runs_needed",
        "legal_balls_left",
        "wickets_left",
        "chasing_won",
        vector_to_array("probability").getItem(1).alias("win_probability"),
        "split",
    )


def over_examples(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Score after each over of recorded first innings, labelled with the final total."""
    recorded = matches.select("match_id").distinct()
    overs = over_by_over_progression(deliveries.where(F.col("inning") == 1)).join(recorded, "match_id", "left_semi")
    finals = overs.groupBy("match_id").agg(F.max("cum_runs").cast("double").alias("final_total"))
    return overs.join(finals, "match_id").select(
        "match_id",
        F.col("over").cast("double").alias("over"),
        F.col("cum_runs").cast("double").alias("cum_runs"),
        F.col("cum_wickets").cast("double").alias("cum_wickets"),
        (F.col("cum_runs") / F.col("over")).cast("double").alias("run_rate"),
        "final_total",
        split_of().alias("split"),
    )


def projected_total_model(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Forecast of each first innings' final total after every over."""
    examples = over_examples(deliveries, matches)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=TOTAL_FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="final_total", regParam=0.01),
        ]
    )
    model = pipeline.fit(examples.where(F.col("split") == "train"))
    return model.transform(examples).select(
        "match_id",
        F.col("over").cast("int").alias("over"),
        "cum_runs",
        "cum_wickets",
        "final_total",
        F.col("prediction").alias("projected_total"),
        "split",
    )


def player_profiles(deliveries: DataFrame) -> DataFrame:
    """Career batting and bowling profile per player name (0 where a player never batted or bowled)."""
    over = F.col("over")
    faced = F.col("wide_runs") == 0
    batting = deliveries.groupBy(F.col("batsman").alias("player")).agg(
        F.count(F.when(faced, True)).alias("bat_balls"),
        F.sum("batsman_runs").alias("bat_runs"),
        F.count(F.when(F.col("batsman_runs").isin(4, 6), True)).alias("boundaries"),
        F.count(F.when(faced & (over <= 6), True)).alias("pp_balls"),
        F.count(F.when(faced & (over >= 16), True)).alias("death_balls"),
    )
    conceded = F.col("total_runs") - F.col("bye_runs") - F.col("legbye_runs") - F.col("penalty_runs")
    bowling = deliveries.groupBy(F.col("bowler").alias("player")).agg(
        F.count(F.when(legal_ball(), True)).alias("bowl_balls"),
        F.sum(conceded).alias("conceded"),
        F.count(F.when(bowler_wicket(), True)).alias("bowl_wickets"),
        F.count(F.when(legal_ball() & (over >= 16), True)).alias("death_bowled"),
    )
    both = batting.join(bowling, "player", "full")
    z = F.lit(0.0)

    def ratio(num, den, scale=1.0):
        return F.when(F.coalesce(F.col(den), F.lit(0)) > 0, F.col(num) * scale / F.col(den)).otherwise(z)

    return both.select(
        "player",
        F.coalesce(F.col("bat_balls"), F.lit(0)).cast("double").alias("bat_balls"),
        ratio("bat_runs", "bat_balls", 100.0).alias("strike_rate"),
        ratio("boundaries", "bat_balls").alias("boundary_share"),
        ratio("pp_balls", "bat_balls").alias("powerplay_share"),
        ratio("death_balls", "bat_balls").alias("death_share"),
        F.coalesce(F.col("bowl_balls"), F.lit(0)).cast("double").alias("bowl_balls"),
        ratio("conceded", "bowl_balls", 6.0).alias("economy"),
        ratio("bowl_wickets", "bowl_balls").alias("wicket_rate"),
        ratio("death_bowled", "bowl_balls").alias("death_bowl_share"),
    )


def _role_names(centers: list[dict]) -> dict[int, str]:
    """Name each cluster from its mean profile.

    Mostly-bowling clusters are strike or economy bowlers (by wicket rate);
    mostly-batting clusters are openers (most powerplay balls), finishers
    (most death-over balls at a high strike rate) or middle order.
    """
    names = {}
    bowl = [c for c in centers if c["bowl_balls"] > c["bat_balls"]]
    bat = [c for c in centers if c["bowl_balls"] <= c["bat_balls"]]
    if bowl:
        top = max(bowl, key=lambda c: c["wicket_rate"])
        for c in bowl:
            names[c["cluster"]] = "strike bowler" if c is top else "economy bowler"
    if bat:
        opener = max(bat, key=lambda c: c["powerplay_share"])
        rest = [c for c in bat if c is not opener]
        finisher = max(rest, key=lambda c: c["death_share"] * c["strike_rate"]) if rest else None
        for c in bat:
            if c is opener:
                names[c["cluster"]] = "opener"
            elif c is finisher:
                names[c["cluster"]] = "finisher"
            else:
                names[c["cluster"]] = "middle order"
    return names


def player_role_clusters(deliveries: DataFrame, k: int = ROLE_COUNT, seed: int = 7) -> DataFrame:
    """Players grouped into ``k`` roles from their career profiles.

    Only the ``k`` cluster means come back to the driver, to name the roles.
    """
    profiles = player_profiles(deliveries)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=ROLE_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    clustered = pipeline.fit(profiles).transform(profiles).drop("raw_features", "features")
    means = clustered.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in ROLE_FEATURES]).collect()
    names = _role_names([r.asDict() for r in means])
    mapping = F.create_map(*[x for cid, name in names.items() for x in (F.lit(cid), F.lit(name))])
    return clustered.withColumn("role", mapping[F.col("cluster")])
