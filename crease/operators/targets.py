"""Revised targets for chases that rain may end early."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import WICKETS_PER_SIDE, is_wicket_ball, legal_ball
from crease.operators.quality import dedupe_deliveries

OVERS = 20
LEGAL_BALLS = 6


def over_rates(balls: DataFrame) -> dict[int, tuple[float, float]]:
    """Runs and wickets a legal ball in each of the overs 1 to ``OVERS``, all matches together."""
    totals = balls.groupBy("over").agg(
        F.sum("total_runs").alias("runs"), F.count(F.when(is_wicket_ball(), 1)).alias("wickets"), F.count(F.when(legal_ball(), 1)).alias("legal")
    )
    found = {row["over"]: row for row in totals.where("legal > 0").collect()}  # a row per over of an innings
    rates = {over: (row["runs"] / row["legal"], min(1.0, row["wickets"] / row["legal"])) for over, row in found.items()}
    return {over: rates.get(over, (0.0, 0.0)) for over in range(1, OVERS + 1)}


def expected_runs(rates: dict[int, tuple[float, float]]) -> list[list[float]]:
    """``[balls][wickets]``: the runs expected from so many more legal balls with so many wickets left.

    Worked out backwards from the end of the innings: each ball brings its
    over's runs and takes a wicket with that over's chance.
    """
    table = [[0.0] * (WICKETS_PER_SIDE + 1)]
    for balls in range(1, OVERS * LEGAL_BALLS + 1):
        runs, out = rates[OVERS - (balls - 1) // LEGAL_BALLS]
        after = table[-1]
        table.append([0.0] + [runs + out * after[w - 1] + (1 - out) * after[w] for w in range(1, WICKETS_PER_SIDE + 1)])
    return table


def rain_revised_targets(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """What the chasing side needs in each rain-hit match if play ends early, by overs and wickets left.

    ``par_runs`` is the first innings' total less the share of an innings'
    expected runs that the chasing side has yet to make; ``target`` is the
    smallest whole number above it.
    """
    balls = dedupe_deliveries(deliveries.where(f"inning = 1 AND over BETWEEN 1 AND {OVERS} AND match_id != 0"))
    table = expected_runs(over_rates(balls))
    whole = table[-1][-1]
    left = [
        F.struct(
            F.lit(overs).alias("overs_left"),
            F.lit(wickets).alias("wickets_left"),
            F.lit(table[overs * LEGAL_BALLS][wickets] / whole if whole else None).cast("double").alias("share"),
        )
        for overs in range(1, OVERS)
        for wickets in range(1, WICKETS_PER_SIDE + 1)
    ]
    affected = matches.where("dl_applied = 1").select("match_id")
    totals = balls.groupBy("match_id").agg(F.sum("total_runs").alias("first_innings_runs")).join(affected, "match_id", "left_semi")
    rows = totals.select("match_id", "first_innings_runs", F.inline(F.array(*left)))
    par = F.col("first_innings_runs") * (1 - F.col("share"))
    return rows.select(
        "match_id", "overs_left", "wickets_left", "first_innings_runs", par.alias("par_runs"), (F.floor(par) + 1).cast("int").alias("target")
    )
