"""Approximate answers for dashboards: distinct counts and quantiles.

Both use mergeable sketches that Spark combines map-side (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind ``percentile_approx``),
so a season or a quantile never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.scoring import match_seasons

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_batsmen(deliveries: DataFrame, matches: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of different batsmen per season.

    Balls are first reduced to distinct (match_id, batsman), then joined with
    the seasons of the match records.
    """
    pairs = deliveries.select("match_id", "batsman").distinct()
    return (
        pairs.join(match_seasons(matches), "match_id")
        .groupBy("season")
        .agg(F.approx_count_distinct("batsman", rsd).cast("bigint").alias("batsmen"))
    )


def first_innings_totals_recorded(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Inning-1 runs per (match_id, batting_team) for matches that have a record."""
    return (
        deliveries.where(F.col("inning") == 1)
        .groupBy("match_id", "batting_team")
        .agg(F.sum("total_runs").cast("bigint").alias("total"))
        .join(matches.select("match_id").distinct(), "match_id", "left_semi")
    )


def approx_innings_total_quantiles(
    deliveries: DataFrame, matches: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of first-innings totals; each value is one of the totals."""
    totals = first_innings_totals_recorded(deliveries, matches)
    qs = [float(q) for q in quantiles]
    est = totals.agg(F.percentile_approx("total", qs, accuracy).alias("_v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.value").cast("bigint").alias("value"))
