"""Ready-to-run jobs over a data folder.

Each function takes a SparkSession and a folder holding the tables as
``<folder>/<table>.parquet`` and returns the job's result as a DataFrame.
Jobs that write tables put them in a fresh folder below the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import (
    assignment,
    contests,
    corrections,
    features,
    history,
    innings,
    league,
    match_records,
    progress,
    quality,
    scorecards,
    scoring,
    sketches,
    subtotals,
    targets,
)
from crease.operators.outcomes import REPORT_COLUMNS, attach_matches, match_outcomes, report_from_totals
from crease.operators.outcomes import match_results as report
from crease.plans import report_jobs
from crease.sources import lines as text_lines
from crease.sources.csv_report import read_report_csv, write_report_csv
from crease.sources.versions import current_rows, write_version
from crease.tables import load, reliable_checkpoint, scratch_path


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [load(spark, folder, n) for n in names]


# --- the match report and its parts -------------------------------------------------------


def match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per-match report: scores, winner and margin by the outcome rules."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return report(d, m)


def match_outcome_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The report with the rule (R1 to R7) that decided each row."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return match_outcomes(d, m)


def innings_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Balls of innings 1 to 4 with side and dismissal flag."""
    (d,) = _tables(spark, folder, "deliveries")
    return innings.innings_deliveries(d)


def innings_totals_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Innings totals through SQL over one view per inning."""
    (d,) = _tables(spark, folder, "deliveries")
    return innings.innings_totals_sql(spark, d)


def first_innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Inning-1 totals per match and batting team (side 1)."""
    (d,) = _tables(spark, folder, "deliveries")
    return innings.side_totals(d, 1)


def second_innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Inning-2 totals per match and batting team (side 2)."""
    (d,) = _tables(spark, folder, "deliveries")
    return innings.side_totals(d, 2)


def super_over_first_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Inning-3 (super over) totals per match and batting team (side 1)."""
    (d,) = _tables(spark, folder, "deliveries")
    return innings.side_totals(d, 3)


def super_over_second_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Inning-4 (super over) totals per match and batting team (side 2)."""
    (d,) = _tables(spark, folder, "deliveries")
    return innings.side_totals(d, 4)


def regulation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Innings 1 and 2 totals of each match on one row."""
    (d,) = _tables(spark, folder, "deliveries")
    return innings.regulation_pairs(d)


def super_over_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Innings 3 and 4 totals of each match on one row."""
    (d,) = _tables(spark, folder, "deliveries")
    return innings.super_over_pairs(d)


def all_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Super-over and regulation pairs as one bag."""
    (d,) = _tables(spark, folder, "deliveries")
    return innings.all_pairs(d)


def pairs_with_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match records with their innings pairs (null-padded when a match has none)."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return attach_matches(d, m)


def score_text(spark: SparkSession, folder: str) -> DataFrame:
    """Both scores of every innings pair as runs/wickets text."""
    from crease.functions.cricket import score_text as text

    (d,) = _tables(spark, folder, "deliveries")
    pairs = innings.all_pairs(d)
    return pairs.select(
        "match_id",
        text("total_runs_team_1", "wickets_team_1").alias("score_team_1"),
        text("total_runs_team_2", "wickets_team_2").alias("score_team_2"),
    )


def runs_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Run difference of every innings pair as text."""
    from crease.functions.cricket import runs_margin as margin

    (d,) = _tables(spark, folder, "deliveries")
    return innings.all_pairs(d).select(
        "match_id", margin("total_runs_team_1", "total_runs_team_2").alias("runs_margin")
    )


def wickets_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Wickets left by side 2 of every innings pair as text."""
    from crease.functions.cricket import wickets_margin as margin

    (d,) = _tables(spark, folder, "deliveries")
    return innings.all_pairs(d).select("match_id", margin("wickets_team_2").alias("wickets_margin"))


def recorded_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Margin recorded on each match record as text."""
    from crease.functions.cricket import recorded_margin as margin

    (m,) = _tables(spark, folder, "matches")
    return m.select("match_id", margin().alias("recorded_margin"))


def rain_rule_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Rain-affected matches: recorded result next to the innings as played."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return scoring.rain_rule_matches(d, m)


def result_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Matches decided on totals whose computed result differs from the record."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return quality.result_audit(d, m)


# --- text exports --------------------------------------------------------------------------


def load_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ball rows from the raw ball export."""
    (lines,) = _tables(spark, folder, "delivery_lines")
    return text_lines.load_delivery_lines(lines)


def load_match_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed match records from the raw match export."""
    (lines,) = _tables(spark, folder, "match_lines")
    return text_lines.load_match_lines(lines)


def validate_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ball lines the typed reader could not accept, with a reason; both kinds of lines are kept as tables."""
    (lines,) = _tables(spark, folder, "delivery_lines")
    accepted, rejected = scratch_path(spark, "accepted_deliveries"), scratch_path(spark, "rejected_delivery_lines")
    checked = text_lines.delivery_line_reasons(lines)
    text_lines.write_validated_lines(checked, text_lines.parse_delivery_lines, accepted, rejected)
    return spark.read.parquet(rejected).select("file_name", "line_no", "reason")


def validate_match_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Match lines the typed reader could not accept, with a reason; both kinds of lines are kept as tables."""
    (lines,) = _tables(spark, folder, "match_lines")
    accepted, rejected = scratch_path(spark, "accepted_matches"), scratch_path(spark, "rejected_match_lines")
    checked = text_lines.match_line_reasons(lines)
    text_lines.write_validated_lines(checked, text_lines.parse_match_lines, accepted, rejected)
    return spark.read.parquet(rejected).select("file_name", "line_no", "reason")


def match_results_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Report from the text exports, written as one headed CSV file and read back."""
    dl, ml = _tables(spark, folder, "delivery_lines", "match_lines")
    return report_jobs.export_report_csv(spark, dl, ml, scratch_path(spark, "match_results_csv"))


def write_match_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Report written as one headed CSV file to a new folder and read back."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    path = scratch_path(spark, "match_results_csv")
    write_report_csv(report(d, m), path)
    return read_report_csv(spark, path, list(REPORT_COLUMNS))


def write_match_results_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Report written as a season-partitioned table and read back."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    path = scratch_path(spark, "match_results_by_season")
    report_jobs.write_report_by_season(d, m, path)
    back = spark.read.parquet(path)
    return back.select(*REPORT_COLUMNS, F.col("season").cast("int").alias("season"))


# --- ball statistics -----------------------------------------------------------------------


def extras_by_bowling_team(spark: SparkSession, folder: str) -> DataFrame:
    """Extras conceded per (season, bowling_team)."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return scoring.extras_by_bowling_team(d, m)


def dismissal_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Dismissals per kind, with case and surrounding spaces ignored."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.dismissal_kind_counts(d)


def boundary_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fours and sixes per (match_id, inning, batting_team)."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.boundary_counts(d)


def dot_ball_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of legal balls without a run, per bowler."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.dot_ball_share(d)


def over_by_over_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and wickets of every over with running totals within the innings."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.over_by_over_progression(d)


def phase_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, wickets and balls per (match_id, inning, phase)."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.phase_totals(d)


def partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and balls of each partnership (the balls between consecutive wickets)."""
    (d,) = _tables(spark, folder, "deliveries")
    return progress.partnerships(d)


def chase_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Runs so far, runs still needed and legal balls left at each second-innings ball."""
    (d,) = _tables(spark, folder, "deliveries")
    return progress.chase_tracker(d)


def late_balls(spark: SparkSession, folder: str) -> DataFrame:
    """Balls logged 48 hours or more after the start of the match day, per match."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return scoring.late_balls(d, m)


def batting_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Batting card per (match_id, inning, batsman)."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.batting_scorecard(d)


def bowling_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Bowling figures per (match_id, inning, bowler)."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.bowling_figures(d)


def career_batting(spark: SparkSession, folder: str) -> DataFrame:
    """Career batting per batsman: innings, runs, balls, dismissals, average, strike rate."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.career_batting(d)


def career_bowling(spark: SparkSession, folder: str) -> DataFrame:
    """Career bowling per bowler: balls, runs conceded, wickets, economy, average."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.career_bowling(d)


def top_run_scorers_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """The leading run scorers of each season (ties at the cut kept)."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return scoring.top_run_scorers_by_season(d, m)


def top_wicket_takers_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """The leading wicket takers of each season (ties at the cut kept, zero wickets left out)."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return scoring.top_wicket_takers_by_season(d, m)


def batting_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Fifties, hundreds and highest innings score per batsman."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.batting_milestones(d)


def tied_match_super_overs(spark: SparkSession, folder: str) -> DataFrame:
    """Both super-over totals of every match with super-over balls, with the recorded winner."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return scoring.tied_match_super_overs(d, m)


def season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Matches, balls, runs, wickets, fours and sixes per season."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return scoring.season_summary(d, m)


def highest_innings_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The highest regulation innings totals among recorded matches (ties at the cut kept)."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return scoring.highest_innings_totals(d, m)


def venue_first_innings_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and highest first-innings total per venue."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return scoring.venue_first_innings_scores(d, m)


def approx_distinct_batsmen(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of different batsmen per season."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return sketches.approx_distinct_batsmen(d, m)


def approx_innings_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of first-innings totals; each value is one of the totals."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return sketches.approx_innings_total_quantiles(d, m)


# --- match records ----------------------------------------------------------------------


def player_of_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct matches naming each player as player of the match."""
    (m,) = _tables(spark, folder, "matches")
    return match_records.player_of_match_counts(m)


def team_form(spark: SparkSession, folder: str) -> DataFrame:
    """Wins in each team's previous five decided matches, before every match."""
    (m,) = _tables(spark, folder, "matches")
    return match_records.team_form(m)


def team_elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Final Elo rating and number of rated matches per team."""
    (m,) = _tables(spark, folder, "matches")
    return match_records.team_elo_ratings(m)


def team_season_record(spark: SparkSession, folder: str) -> DataFrame:
    """Played, won, lost and no-result records per (season, team)."""
    (m,) = _tables(spark, folder, "matches")
    return match_records.team_season_record(m)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Record between every two teams that met: matches, wins of each, no-results."""
    (m,) = _tables(spark, folder, "matches")
    return match_records.head_to_head(m)


def toss_decision_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How often the toss winner won the match, per toss decision."""
    (m,) = _tables(spark, folder, "matches")
    return match_records.toss_decision_outcomes(m)


def duplicate_match_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Match ids on more than one record, with record and distinct-version counts."""
    (m,) = _tables(spark, folder, "matches")
    return match_records.duplicate_match_ids(m)


# --- data quality -------------------------------------------------------------------------


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (ball, broken rule), identified by match, inning, over, ball and log time."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    clean, quarantine = scratch_path(spark, "clean_deliveries"), scratch_path(spark, "quarantined_deliveries")
    quality.write_validated_deliveries(d, m, clean, quarantine)
    return spark.read.parquet(quarantine).select("match_id", "inning", "over", "ball", "logged_at", "rule")


def dedupe_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per ball: the latest logged version(s), exact repeats once."""
    (d,) = _tables(spark, folder, "deliveries")
    path = scratch_path(spark, "current_deliveries")
    quality.dedupe_deliveries(d).write.parquet(path)
    return spark.read.parquet(path)


def orphan_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Balls, runs and log-time span per match_id that has no match record."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return quality.orphan_deliveries(d, m)


def matches_without_innings(spark: SparkSession, folder: str) -> DataFrame:
    """Match records lacking inning 1 or inning 2, and whether the report would fail on them."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return quality.matches_without_innings(d, m)


def normalize_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical team name (or null) for every team spelling found in the data."""
    d, m, t = _tables(spark, folder, "deliveries", "matches", "team_names")
    path = scratch_path(spark, "team_spellings")
    quality.normalize_team_names(d, m, t).write.parquet(path)
    names = spark.read.parquet(path)
    quality.write_canonical_names(
        d, m, names, scratch_path(spark, "canonical_deliveries"), scratch_path(spark, "canonical_matches")
    )
    return names


def unknown_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Team spellings the alias list cannot resolve, with how many cells hold each."""
    d, m, t = _tables(spark, folder, "deliveries", "matches", "team_names")
    return quality.unknown_team_names(d, m, t)


def match_results_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The match report over cleaned inputs."""
    d, m, t = _tables(spark, folder, "deliveries", "matches", "team_names")
    return report_jobs.clean_match_results(d, m, t)


# --- match change feed --------------------------------------------------------------------


def merge_match_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Current match table after the change feed, written and read back."""
    m, u = _tables(spark, folder, "matches", "match_updates")
    path = scratch_path(spark, "current_matches")
    report_jobs.write_current_matches(m, u, path)
    return spark.read.parquet(path)


def match_results_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stored report brought up to date by recomputing only the changed matches."""
    d, m, u = _tables(spark, folder, "deliveries", "matches", "match_updates")
    path = scratch_path(spark, "match_report")
    changed = reliable_checkpoint(u.select("match_id").distinct())
    # the stored report so far; matches about to change are left to the refresh
    write_version(report(d, m.join(changed, "match_id", "left_anti")), path, 0)
    report_jobs.refresh_report(path, 1, d, report_jobs.merge_match_updates(m, u), changed)
    return current_rows(spark, path, ["match_id"])


# --- learned models -------------------------------------------------------------------------


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chasing side's win probability at each second-innings ball (held-out matches marked)."""
    from crease.operators import models

    d, m = _tables(spark, folder, "deliveries", "matches")
    return models.win_probability_model(d, m)


def projected_total_model(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast first-innings total after each over (held-out matches marked)."""
    from crease.operators import models

    d, m = _tables(spark, folder, "deliveries", "matches")
    return models.projected_total_model(d, m)


def player_role_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Players grouped into roles from their career profiles."""
    from crease.operators import models

    (d,) = _tables(spark, folder, "deliveries")
    return models.player_role_clusters(d)


def batsman_bowler_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Every batsman against every bowler who bowled to him."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.batsman_bowler_matchups(d)


def fielding_dismissals(spark: SparkSession, folder: str) -> DataFrame:
    """Dismissals each fielder took part in: catches, run-outs and stumpings."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.fielding_dismissals(d)


def match_results_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """The report over innings totals and records saved bucketed by match_id (a plan without any shuffle)."""
    import uuid

    d, m = _tables(spark, folder, "deliveries", "matches")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    prefix = f"crease_{uuid.uuid4().hex[:12]}_"
    totals, records = report_jobs.write_bucketed_inputs(d, m, prefix, buckets, scratch_path(spark, "bucketed"))
    return report_from_totals(spark.table(totals), spark.table(records))


def death_over_bowling(spark: SparkSession, folder: str) -> DataFrame:
    """Bowling in the closing overs per bowler: legal balls, runs conceded, wickets, economy."""
    (d,) = _tables(spark, folder, "deliveries")
    return scoring.death_over_bowling(d)


def highest_partnerships(spark: SparkSession, folder: str) -> DataFrame:
    """The partnerships with the most runs over all innings (ties at the cut kept)."""
    (d,) = _tables(spark, folder, "deliveries")
    return progress.highest_partnerships(d)


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Overs that the feed delivered only in part, with the ball numbers it missed."""
    (d,) = _tables(spark, folder, "deliveries")
    return quality.feed_gaps(d)


def match_record_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each match record with the time it was valid, written and read back."""
    m, u = _tables(spark, folder, "matches", "match_updates")
    path = scratch_path(spark, "match_record_history")
    corrections.match_record_history(m, u).write.parquet(path)
    return spark.read.parquet(path)


def results_changed_by_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that re-sent balls changed, as they were before and after."""
    d, m, t = _tables(spark, folder, "deliveries", "matches", "team_names")
    return corrections.results_changed_by_corrections(d, m, t)


def season_points_table(spark: SparkSession, folder: str) -> DataFrame:
    """League table of each season: points, net run rate and position."""
    d, m, t = _tables(spark, folder, "deliveries", "matches", "team_names")
    return league.season_points_table(d, m, t)


def ball_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every ball of the feed and of the text exports in one clean table stored by season."""
    tables = _tables(spark, folder, "deliveries", "delivery_lines", "matches", "match_lines", "team_names")
    balls, path = history.ball_history(*tables), scratch_path(spark, "ball_history")
    history.write_by_season(balls, path)
    return spark.read.schema(balls.schema).parquet(path).select(balls.columns)


def opponent_adjusted_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per ball of every batter and bowler, allowing for the opponents they faced."""
    (d,) = _tables(spark, folder, "deliveries")
    return contests.opponent_adjusted_ratings(d)


def bowling_partnership_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Dot-ball streaks and wicket clusters of every two bowlers in consecutive overs."""
    (d,) = _tables(spark, folder, "deliveries")
    return contests.bowling_partnership_pressure(d)


def team_elo_ratings_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Elo rating of every team in every season, each season starting afresh."""
    (m,) = _tables(spark, folder, "matches")
    return match_records.team_elo_ratings_by_season(m)


def rain_revised_targets(spark: SparkSession, folder: str) -> DataFrame:
    """What the chasing side needs in rain-hit matches if play ends early, by overs and wickets left."""
    d, m = _tables(spark, folder, "deliveries", "matches")
    return targets.rain_revised_targets(d, m)


def unassigned_ball_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The match of every ball that the feed could not assign, found by players and time."""
    (d,) = _tables(spark, folder, "deliveries")
    return assignment.unassigned_ball_matches(d)


def scoring_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, wickets and players by season, team and venue, with all subtotals."""
    d, m, t = _tables(spark, folder, "deliveries", "matches", "team_names")
    return subtotals.scoring_subtotals(d, m, t)


def season_results_as_published(spark: SparkSession, folder: str) -> DataFrame:
    """Each season's match report as it stood when the season ended."""
    d, m, u = _tables(spark, folder, "deliveries", "matches", "match_updates")
    return corrections.season_results_as_published(d, m, u)


def match_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """The full scorecard of every innings, written as JSON documents and read back."""
    d, t = _tables(spark, folder, "deliveries", "team_names")
    cards, path = scorecards.match_scorecards(d, t), scratch_path(spark, "match_scorecards")
    cards.write.json(path)
    return spark.read.schema(cards.schema).json(path)


def pre_match_features(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of both teams and the venue before each match, for forecasting winners."""
    d, m, t = _tables(spark, folder, "deliveries", "matches", "team_names")
    return features.pre_match_features(d, m, t)
