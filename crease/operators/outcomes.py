"""Attaching match records to innings pairs and deciding each outcome.

The report has one row per (match record, innings pair) of its match, or one
row for a match record without any pair. The outcome rules are applied in
order and the first that holds decides the row:

- R1 result is exactly ``no result``: the record's teams, every other column ``no result``.
- R2 result is exactly ``tie`` and side 1 is ahead: side 1 wins by the run difference.
- R3 result is exactly ``tie`` and side 2 is ahead: side 2 wins by wickets left.
- R4 result is exactly ``tie`` and the totals are level: ``tie`` by ``super over``.
- R5 ``dl_applied`` is 1 (rain rule): the recorded winner by the recorded margin.
- R6 side 1 is ahead: side 1 wins by the run difference.
- R7 anything else, level totals included: side 2 wins by wickets left.

A match record without a pair that is not ``no result`` cannot be decided and
fails the job with an error naming the match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import recorded_margin, runs_margin, score_text, wickets_margin
from crease.operators.innings import pairs_by_match, pairs_from_arrays, side_arrays_from_totals

MATCH_COLUMNS = (
    "team1",
    "team2",
    "result",
    "dl_applied",
    "winner",
    "win_by_runs",
    "win_by_wickets",
)

REPORT_COLUMNS = (
    "match_id",
    "team_1",
    "score_team_1",
    "team_2",
    "score_team_2",
    "Winning_Team",
    "Win_by",
)


def attach_matches(
    deliveries: DataFrame, matches: DataFrame, extra: list[str] | None = None, pairs: DataFrame | None = None
) -> DataFrame:
    """Every match record with each innings pair of its match.

    A record without pairs gives one row with null pair columns; pairs whose
    match has no record are dropped; repeated records repeat their rows. The
    match_id is the record's. ``extra`` names further match columns to keep.
    ``pairs`` may give the per-match pair arrays directly (see
    ``innings.pairs_by_match``), in which case ``deliveries`` is not read.

    The pairs are built per match (one row per match_id, a small array of
    pairs) so the join is one row against one row per match and the pair
    side arrives already partitioned by match_id.
    """
    extra = list(extra or [])
    records = matches.select("match_id", *MATCH_COLUMNS, *[c for c in extra if c not in MATCH_COLUMNS])
    per_match = pairs if pairs is not None else pairs_by_match(deliveries)
    joined = records.join(per_match, "match_id", "left")
    exploded = joined.select("*", F.explode_outer("pairs").alias("p")).drop("pairs")
    return exploded.select(
        "match_id",
        F.col("p.one.team").alias("batting_team_1"),
        F.col("p.one.runs").alias("total_runs_team_1"),
        F.col("p.one.wickets").alias("wickets_team_1"),
        F.col("p.two.team").alias("batting_team_2"),
        F.col("p.two.runs").alias("total_runs_team_2"),
        F.col("p.two.wickets").alias("wickets_team_2"),
        *MATCH_COLUMNS,
        *[c for c in extra if c not in MATCH_COLUMNS],
    )


PENDING = "pending"


def outcome_rule(strict: bool = True) -> F.Column:
    """Name of the first outcome rule that holds for a pair-with-match row.

    A record without a pair that is not 'no result' fails the job when
    ``strict``; otherwise its rule is ``pending`` (used while balls are still
    arriving, when the missing innings may yet come).
    """
    r1, r2 = F.col("total_runs_team_1"), F.col("total_runs_team_2")
    # wicket counts are never null for a real pair, so null marks a record without one
    no_pair = F.col("wickets_team_1").isNull()
    return (
        F.when(F.col("result") == "no result", F.lit("R1"))
        .when(
            no_pair,
            F.raise_error(
                F.concat(
                    F.lit("match "),
                    F.col("match_id").cast("string"),
                    F.lit(" has no innings pair and is not labelled 'no result'"),
                )
            )
            if strict
            else F.lit(PENDING),
        )
        .when((F.col("result") == "tie") & (r1 > r2), F.lit("R2"))
        .when((F.col("result") == "tie") & (r1 < r2), F.lit("R3"))
        .when(F.col("result") == "tie", F.lit("R4"))
        .when(F.col("dl_applied") == 1, F.lit("R5"))
        .when(r1 > r2, F.lit("R6"))
        .otherwise(F.lit("R7"))
        .cast("string")
    )


def decide_outcomes(joined: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``rule`` and the report columns to pair-with-match rows.

    With ``strict=False`` undecidable rows are dropped instead of failing.
    """
    with_rule = joined.withColumn("rule", outcome_rule(strict))
    if not strict:
        with_rule = with_rule.where(F.col("rule") != PENDING)
    rule = F.col("rule")
    nr = F.lit("no result")
    score1 = score_text("total_runs_team_1", "wickets_team_1")
    score2 = score_text("total_runs_team_2", "wickets_team_2")
    by_runs = runs_margin("total_runs_team_1", "total_runs_team_2")
    by_wickets = wickets_margin("wickets_team_2")
    side1, side2 = F.col("batting_team_1"), F.col("batting_team_2")
    winner = (
        F.when(rule == "R1", nr)
        .when(rule.isin("R2", "R6"), side1)
        .when(rule.isin("R3", "R7"), side2)
        .when(rule == "R4", F.lit("tie"))
        .otherwise(F.col("winner"))
    )
    margin = (
        F.when(rule == "R1", nr)
        .when(rule.isin("R2", "R6"), by_runs)
        .when(rule.isin("R3", "R7"), by_wickets)
        .when(rule == "R4", F.lit("super over"))
        .otherwise(recorded_margin("win_by_runs", "win_by_wickets"))
    )
    is_r1 = rule == "R1"
    return with_rule.select(
        "*",
        F.col("match_id").cast("string").alias("report_match_id"),
        F.when(is_r1, F.col("team1")).otherwise(side1).alias("team_1"),
        F.when(is_r1, nr).otherwise(score1).alias("score_team_1"),
        F.when(is_r1, F.col("team2")).otherwise(side2).alias("team_2"),
        F.when(is_r1, nr).otherwise(score2).alias("score_team_2"),
        winner.alias("Winning_Team"),
        margin.alias("Win_by"),
    )


def to_report(decided: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The seven report columns as strings, plus any ``keep`` columns."""
    keep = list(keep or [])
    return decided.select(
        F.col("report_match_id").alias("match_id"),
        *[F.col(c).cast("string") for c in REPORT_COLUMNS[1:]],
        *keep,
    )


def match_outcomes(deliveries: DataFrame, matches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Report rows with the deciding ``rule`` and any ``keep`` match columns."""
    return to_report(decide_outcomes(attach_matches(deliveries, matches, keep)), ["rule", *(keep or [])])


def match_results(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """The match report: each side's score, the winner and the margin.

    ``deliveries`` needs match_id, inning, batting_team, total_runs and
    dismissal_kind; ``matches`` needs match_id and the columns in MATCH_COLUMNS.
    """
    return to_report(decide_outcomes(attach_matches(deliveries, matches)))


def report_from_totals(totals: DataFrame, matches: DataFrame, strict: bool = True) -> DataFrame:
    """The match report from innings totals (match_id, inning, batting_team, runs, wickets).

    With ``strict=False`` matches that cannot be decided yet (a missing
    innings that may still arrive) are left out instead of failing the job.
    """
    pairs = pairs_from_arrays(side_arrays_from_totals(totals))
    return to_report(decide_outcomes(attach_matches(None, matches, pairs=pairs), strict=strict))


__all__ = [
    "MATCH_COLUMNS",
    "PAIR_COLUMNS",
    "REPORT_COLUMNS",
    "attach_matches",
    "decide_outcomes",
    "match_outcomes",
    "match_results",
    "outcome_rule",
    "report_from_totals",
    "to_report",
]
