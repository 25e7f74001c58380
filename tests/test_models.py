"""Learned models: held-out quality on the sample data."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from crease.operators.models import player_role_clusters, projected_total_model, win_probability_model
from crease.tables import load


def test_win_probability_ranks_held_out_chases(spark, sf001):
    d, m = load(spark, sf001, "deliveries"), load(spark, sf001, "matches")
    scored = win_probability_model(d, m).cache()
    test = scored.where(F.col("split") == "test")
    assert test.count() > 0 and scored.where(F.col("split") == "train").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="win_probability", labelCol="chasing_won").evaluate(test)
    assert auc > 0.75
    bounds = scored.agg(F.min("win_probability"), F.max("win_probability")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0


def test_fitting_does_not_read_the_balls_again(spark, sf001):
    d, m = load(spark, sf001, "deliveries"), load(spark, sf001, "matches")
    assert d.inputFiles() and not win_probability_model(d, m).inputFiles()


def test_projected_total_beats_the_mean_on_held_out_innings(spark, sf001):
    d, m = load(spark, sf001, "deliveries"), load(spark, sf001, "matches")
    pred = projected_total_model(d, m).cache()
    test = pred.where(F.col("split") == "test")
    mean_train = pred.where(F.col("split") == "train").agg(F.avg("final_total")).first()[0]
    errors = test.agg(
        F.sqrt(F.avg((F.col("projected_total") - F.col("final_total")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean_train) - F.col("final_total")) ** 2)).alias("mean"),
    ).first()
    assert errors.model < errors.mean


def test_every_player_gets_a_named_role(spark, sf001):
    d = load(spark, sf001, "deliveries")
    roles = player_role_clusters(d).cache()
    names = {r.role for r in roles.select("role").distinct().collect()}
    assert names <= {"opener", "finisher", "middle order", "strike bowler", "economy bowler"}
    assert None not in names
    players = d.select(F.col("batsman").alias("p")).union(d.select("bowler")).distinct().count()
    assert roles.count() == players


def test_role_names_follow_the_profiles(spark, sf001):
    d = load(spark, sf001, "deliveries")
    roles = player_role_clusters(d)
    bowlers = F.col("role").isin("strike bowler", "economy bowler")
    means = roles.groupBy(bowlers.alias("bowling_role")).agg(
        F.avg("bowl_balls").alias("bowl"), F.avg("bat_balls").alias("bat")
    ).collect()
    by = {r.bowling_role: r for r in means}
    assert set(by) == {True, False}
    assert by[True].bowl > by[False].bowl
    assert by[True].bat < by[False].bat
