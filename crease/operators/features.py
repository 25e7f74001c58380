"""What was known before each match: training rows for forecasting winners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import is_no_result
from crease.operators.match_records import distinct_records, one_record_per_match
from crease.operators.quality import apply_team_names, dedupe_deliveries, team_name_map
from crease.operators.running import MAX_GROUP_ROWS, running_sums
from crease.tables import broadcast_if_small, reliable_checkpoint


def _innings_runs(deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """(match_id, inning, batting_team, runs) of the regulation innings, from the latest version of each ball."""
    balls = dedupe_deliveries(deliveries.where(F.col("inning").isin(1, 2)))
    # the raw spellings are few per innings, so names are looked up after adding up
    totals = balls.groupBy("match_id", "inning", "batting_team").agg(F.sum("total_runs").alias("runs"))
    return apply_team_names(totals, ["batting_team"], names).groupBy("match_id", "inning", "batting_team").agg(F.sum("runs").alias("runs"))


def pre_match_features(
    deliveries: DataFrame, matches: DataFrame, team_names: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """One row per match and listed team: its record so far, its scoring, the venue's, and whether it won.

    Only matches of earlier days count, so no row knows anything of its own day
    or later. Matches without result are left out throughout. Shares and means
    over nothing are null. ``won`` is what a model should forecast.

    Sums up to a day are running totals, split over many tasks for a team or
    venue with more than ``max_group_rows`` matches.
    """
    names = broadcast_if_small(team_name_map(deliveries, matches, team_names))
    records = one_record_per_match(distinct_records(matches)).where(~is_no_result("result"))
    records = apply_team_names(records, ["team1", "team2", "toss_winner", "winner"], names)
    totals = reliable_checkpoint(_innings_runs(deliveries, names))

    is_team = lambda column: F.coalesce(F.col(column) == F.col("team"), F.lit(False))
    both = F.array(
        F.struct(F.col("team1").alias("team"), F.col("team2").alias("opponent")),
        F.struct(F.col("team2").alias("team"), F.col("team1").alias("opponent")),
    )
    sides = records.select("match_id", "date", "toss_winner", "winner", F.inline(F.array_distinct(both)))
    scored = totals.groupBy("match_id", F.col("batting_team").alias("team")).agg(
        F.sum("runs").alias("runs"), F.count(F.lit(1)).alias("innings")
    )
    rows = sides.join(scored, ["match_id", "team"], "left").select(
        "match_id",
        "date",
        "team",
        "opponent",
        is_team("toss_winner").alias("won_toss"),
        is_team("winner").alias("won"),
        F.lit(1).alias("one"),
        is_team("winner").cast("int").alias("win"),
        F.coalesce("runs", F.lit(0)).alias("runs"),
        F.coalesce("innings", F.lit(0)).alias("innings"),
    )

    def earlier(table: DataFrame, by: list[str], sums: dict[str, str]) -> DataFrame:
        return running_sums(table, by, ["date"], sums, include_ties=False, max_group_rows=max_group_rows)

    known = earlier(reliable_checkpoint(rows), ["team"], {"played": "one", "wins": "win", "runs_before": "runs", "innings_before": "innings"})
    known = earlier(known, ["team", "opponent"], {"meetings": "one", "meeting_wins": "win"})

    firsts = totals.where("inning = 1").groupBy("match_id").agg(F.sum("runs").alias("first_runs"))
    grounds = records.select("match_id", "date", F.lower("venue").alias("venue")).join(firsts, "match_id", "left").select(
        "match_id", "date", "venue", F.coalesce("first_runs", F.lit(0)).alias("runs"), F.col("first_runs").isNotNull().cast("int").alias("scored")
    )
    grounds = earlier(reliable_checkpoint(grounds), ["venue"], {"venue_sum": "runs", "venue_matches": "scored"})

    share = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double"))
    return known.join(grounds.select("match_id", "venue_sum", "venue_matches"), "match_id").select(
        "match_id",
        "date",
        "team",
        "opponent",
        F.col("played").cast("bigint").alias("played"),
        share("wins", "played").alias("win_share"),
        share("meeting_wins", "meetings").alias("opponent_win_share"),
        share("runs_before", "innings_before").alias("runs_per_innings"),
        share("venue_sum", "venue_matches").alias("venue_runs"),
        "won_toss",
        "won",
    )
