"""Ball-level statistics: per innings, per over, per phase and per season.

Every statistic here aggregates balls before anything else touches them, so
Spark combines rows map-side and only one row per group crosses the network.
Where a statistic needs the season or venue of a match, the balls are first
reduced to one row per (match_id, key) and only then joined with the match
records, which keeps the join input small and removes the skew of a hot
match_id (such as the id of unassigned balls) before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import (
    MIDDLE_LAST_OVER,
    bowler_wicket,
    is_wicket_ball,
    legal_ball,
    phase_of_over,
    recorded_margin,
)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, True))


def match_seasons(matches: DataFrame) -> DataFrame:
    """Distinct (match_id, season) of the match records."""
    return matches.select("match_id", "season").distinct()


def extras_by_bowling_team(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Extras conceded per (season, bowling_team)."""
    per_match = deliveries.groupBy("match_id", "bowling_team").agg(
        F.sum("wide_runs").cast("bigint").alias("wides"),
        F.sum("noball_runs").cast("bigint").alias("noballs"),
        F.sum("bye_runs").cast("bigint").alias("byes"),
        F.sum("legbye_runs").cast("bigint").alias("legbyes"),
        F.sum("penalty_runs").cast("bigint").alias("penalties"),
    )
    seasons = per_match.join(match_seasons(matches), "match_id")
    return seasons.groupBy("season", "bowling_team").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("wides", "noballs", "byes", "legbyes", "penalties")]
    )


def dismissal_kind_counts(deliveries: DataFrame) -> DataFrame:
    """Dismissals per kind, with case and surrounding white space ignored."""
    kind = F.lower(F.regexp_replace("dismissal_kind", r"^\s+|\s+\z", ""))
    return (
        deliveries.select(kind.alias("kind"))
        .where(F.col("kind").isNotNull() & (F.col("kind") != ""))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("dismissals"))
    )


def boundary_counts(deliveries: DataFrame) -> DataFrame:
    """Fours and sixes per (match_id, inning, batting_team)."""
    return (
        deliveries.groupBy("match_id", "inning", "batting_team")
        .agg(
            _count_if(F.col("batsman_runs") == 4).alias("fours"),
            _count_if(F.col("batsman_runs") == 6).alias("sixes"),
        )
        .withColumn("boundary_runs", (F.col("fours") * 4 + F.col("sixes") * 6).cast("bigint"))
    )


def dot_ball_share(deliveries: DataFrame) -> DataFrame:
    """Share of legal balls without a run, per bowler."""
    legal = legal_ball()
    out = deliveries.groupBy("bowler").agg(
        _count_if(legal).alias("legal_balls"),
        _count_if(legal & (F.col("total_runs") == 0)).alias("dot_balls"),
    )
    return out.withColumn(
        "dot_share",
        F.when(F.col("legal_balls") > 0, F.col("dot_balls") / F.col("legal_balls")).cast("double"),
    )


def over_totals(deliveries: DataFrame) -> DataFrame:
    """Runs and wickets per (match_id, inning, over), all team spellings together."""
    return deliveries.groupBy("match_id", "inning", "over").agg(
        F.sum("total_runs").cast("bigint").alias("runs"),
        _count_if(is_wicket_ball()).alias("wickets"),
    )


def over_by_over_progression(deliveries: DataFrame) -> DataFrame:
    """Runs and wickets of every over with running totals within the innings.

    The running window works on one row per over (an innings has a bounded
    number of overs), never on the balls themselves.
    """
    w = (
        Window.partitionBy("match_id", "inning")
        .orderBy("over")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return over_totals(deliveries).select(
        "match_id",
        "inning",
        "over",
        "runs",
        "wickets",
        F.sum("runs").over(w).cast("bigint").alias("cum_runs"),
        F.sum("wickets").over(w).cast("bigint").alias("cum_wickets"),
    )


def phase_totals(deliveries: DataFrame) -> DataFrame:
    """Runs, wickets and balls per (match_id, inning, phase)."""
    return deliveries.groupBy("match_id", "inning", phase_of_over("over").alias("phase")).agg(
        F.sum("total_runs").cast("bigint").alias("runs"),
        _count_if(is_wicket_ball()).alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
    )


def _dismissed(deliveries: DataFrame) -> DataFrame:
    """Distinct (match_id, inning, player) out in that innings (non-blank dismissal)."""
    blank = F.coalesce(F.col("dismissal_kind").rlike(r"^\s*$"), F.lit(True))
    return (
        deliveries.where(F.col("player_dismissed").isNotNull() & ~blank)
        .select("match_id", "inning", F.col("player_dismissed").alias("batsman"))
        .distinct()
    )


def batting_scorecard(deliveries: DataFrame) -> DataFrame:
    """Batting card per (match_id, inning, batsman)."""
    card = deliveries.groupBy("match_id", "inning", "batsman").agg(
        F.sum("batsman_runs").cast("bigint").alias("runs"),
        _count_if(F.col("wide_runs") == 0).alias("balls"),
        _count_if(F.col("batsman_runs") == 4).alias("fours"),
        _count_if(F.col("batsman_runs") == 6).alias("sixes"),
    )
    out = _dismissed(deliveries).withColumn("out", F.lit(True))
    return card.join(out, ["match_id", "inning", "batsman"], "left").select(
        "match_id", "inning", "batsman", "runs", "balls", "fours", "sixes",
        F.coalesce(F.col("out"), F.lit(False)).alias("out"),
    )


def _bowling_aggs() -> list:
    conceded = F.col("total_runs") - F.col("bye_runs") - F.col("legbye_runs") - F.col("penalty_runs")
    return [
        _count_if(legal_ball()).alias("legal_balls"),
        F.sum(conceded).cast("bigint").alias("runs_conceded"),
        _count_if(bowler_wicket()).alias("wickets"),
    ]


def _ratio(num: str, den: str, scale: float = 1.0) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) * F.lit(scale) / F.col(den)).cast("double")


def bowling_figures(deliveries: DataFrame) -> DataFrame:
    """Bowling figures per (match_id, inning, bowler)."""
    return (
        deliveries.groupBy("match_id", "inning", "bowler")
        .agg(*_bowling_aggs())
        .withColumn("economy", _ratio("runs_conceded", "legal_balls", 6.0))
    )


def career_bowling(deliveries: DataFrame) -> DataFrame:
    """Career bowling per bowler: balls, runs conceded, wickets, economy, average."""
    return (
        deliveries.groupBy("bowler")
        .agg(*_bowling_aggs())
        .withColumn("economy", _ratio("runs_conceded", "legal_balls", 6.0))
        .withColumn("average", _ratio("runs_conceded", "wickets"))
    )


def career_batting(deliveries: DataFrame) -> DataFrame:
    """Career batting per batsman: innings, runs, balls, dismissals, average, strike rate.

    Balls are first reduced to one row per (match_id, inning, batsman), so the
    per-player step only sees innings, not balls.
    """
    per_innings = deliveries.groupBy("match_id", "inning", "batsman").agg(
        F.sum("batsman_runs").cast("bigint").alias("runs"),
        _count_if(F.col("wide_runs") == 0).alias("balls"),
    )
    outs = _dismissed(deliveries).groupBy("batsman").agg(F.count(F.lit(1)).alias("dismissals"))
    career = per_innings.groupBy("batsman").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("balls").cast("bigint").alias("balls"),
    )
    return (
        career.join(outs, "batsman", "left")
        .select(
            "batsman", "innings", "runs", "balls",
            F.coalesce(F.col("dismissals"), F.lit(0)).cast("bigint").alias("dismissals"),
        )
        .withColumn("average", _ratio("runs", "dismissals"))
        .withColumn("strike_rate", _ratio("runs", "balls", 100.0))
    )


def batting_milestones(deliveries: DataFrame) -> DataFrame:
    """Fifties, hundreds and highest innings score per batsman."""
    scores = deliveries.groupBy("match_id", "inning", "batsman").agg(
        F.sum("batsman_runs").cast("bigint").alias("score")
    )
    s = F.col("score")
    return scores.groupBy("batsman").agg(
        _count_if((s >= 50) & (s < 100)).alias("fifties"),
        _count_if(s >= 100).alias("hundreds"),
        F.max("score").cast("bigint").alias("highest"),
    )


def _top_by_season(per_match: DataFrame, matches: DataFrame, who: str, value: str, limit: int) -> DataFrame:
    per_season = (
        per_match.join(match_seasons(matches), "match_id")
        .groupBy("season", who)
        .agg(F.sum(value).cast("bigint").alias(value))
    )
    w = Window.partitionBy("season").orderBy(F.col(value).desc())
    ranked = per_season.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= limit).select("season", "rank", who, value)


def top_run_scorers_by_season(deliveries: DataFrame, matches: DataFrame, limit: int = 10) -> DataFrame:
    """The leading run scorers of each season (ties at the cut kept)."""
    per_match = deliveries.groupBy("match_id", "batsman").agg(
        F.sum("batsman_runs").cast("bigint").alias("runs")
    )
    return _top_by_season(per_match, matches, "batsman", "runs", limit)


def top_wicket_takers_by_season(deliveries: DataFrame, matches: DataFrame, limit: int = 10) -> DataFrame:
    """The leading wicket takers of each season (ties at the cut kept, zero wickets left out)."""
    per_match = (
        deliveries.where(bowler_wicket())
        .groupBy("match_id", "bowler")
        .agg(F.count(F.lit(1)).alias("wickets"))
    )
    return _top_by_season(per_match, matches, "bowler", "wickets", limit).where(F.col("wickets") > 0)


def season_summary(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches, balls, runs, wickets, fours and sixes per season."""
    per_match = deliveries.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("total_runs").cast("bigint").alias("runs"),
        _count_if(is_wicket_ball()).alias("wickets"),
        _count_if(F.col("batsman_runs") == 4).alias("fours"),
        _count_if(F.col("batsman_runs") == 6).alias("sixes"),
    )
    seasons = match_seasons(matches)
    counts = seasons.groupBy("season").agg(F.count(F.lit(1)).alias("matches"))
    balls = (
        per_match.join(seasons, "match_id")
        .groupBy("season")
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("balls", "runs", "wickets", "fours", "sixes")])
    )
    zero = F.lit(0).cast("bigint")
    return counts.join(balls, "season", "left").select(
        "season",
        F.col("matches").cast("bigint").alias("matches"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("balls", "runs", "wickets", "fours", "sixes")],
    )


def highest_innings_totals(deliveries: DataFrame, matches: DataFrame, limit: int = 10) -> DataFrame:
    """The highest regulation innings totals among recorded matches (ties at the cut kept)."""
    totals = (
        deliveries.where(F.col("inning").isin(1, 2))
        .groupBy("match_id", "inning", "batting_team")
        .agg(
            F.sum("total_runs").cast("bigint").alias("runs"),
            _count_if(is_wicket_ball()).cast("int").alias("wickets"),
        )
        .join(matches.select("match_id").distinct(), "match_id", "left_semi")
    )
    return top_with_ties(totals, "runs", limit).select(
        "rank", "match_id", "inning", "batting_team", "runs", "wickets"
    )


def top_with_ties(df: DataFrame, value: str, limit: int) -> DataFrame:
    """Rows whose rank by ``value`` (descending, ties sharing a rank) is at most ``limit``.

    Spark plans this rank filter as a window group limit: every partition
    first keeps only its own leading rows (ties included), and only those
    survivors move to the single task that ranks them overall, so the data
    is read once and never gathered whole.
    """
    overall = Window.orderBy(F.col(value).desc())
    ranked = df.withColumn("rank", F.rank().over(overall).cast("int"))
    return ranked.where(F.col("rank") <= int(limit))


def venue_first_innings_scores(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Mean and highest first-innings total per venue."""
    firsts = (
        deliveries.where(F.col("inning") == 1)
        .groupBy("match_id")
        .agg(F.sum("total_runs").cast("bigint").alias("total"))
    )
    venues = matches.select("match_id", "venue").distinct()
    return (
        firsts.join(venues, "match_id")
        .groupBy("venue")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.avg("total").cast("double").alias("avg_first_innings"),
            F.max("total").cast("bigint").alias("max_first_innings"),
        )
    )


def rain_rule_matches(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Rain-affected match records with the first and second innings as played."""
    legal = legal_ball()
    per_match = (
        deliveries.where(F.col("inning").isin(1, 2))
        .groupBy("match_id")
        .agg(
            F.sum(F.when(F.col("inning") == 1, F.col("total_runs"))).cast("bigint").alias("first_innings_runs"),
            F.sum(F.when(F.col("inning") == 2, F.col("total_runs"))).cast("bigint").alias("second_innings_runs"),
            _count_if(legal & (F.col("inning") == 2)).alias("second_innings_legal_balls"),
        )
    )
    rain = matches.where(F.col("dl_applied") == 1).select(
        "match_id", "winner", recorded_margin().alias("recorded_margin")
    )
    joined = rain.join(per_match, "match_id", "left")
    return joined.select(
        "match_id",
        "winner",
        "recorded_margin",
        "first_innings_runs",
        "second_innings_runs",
        F.coalesce(F.col("second_innings_legal_balls"), F.lit(0)).cast("bigint").alias("second_innings_legal_balls"),
    )


def tied_match_super_overs(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Both super-over totals of every match with super-over balls, with the recorded winner."""
    inn = F.col("inning")
    wk = is_wicket_ball()
    supers = (
        deliveries.where(inn.isin(3, 4))
        .groupBy("match_id")
        .agg(
            F.coalesce(F.sum(F.when(inn == 3, F.col("total_runs"))), F.lit(0)).cast("bigint").alias("inning3_runs"),
            _count_if((inn == 3) & wk).alias("inning3_wickets"),
            F.coalesce(F.sum(F.when(inn == 4, F.col("total_runs"))), F.lit(0)).cast("bigint").alias("inning4_runs"),
            _count_if((inn == 4) & wk).alias("inning4_wickets"),
        )
    )
    # one winner only when every distinct record of the match agrees
    records = matches.select("match_id", "winner").distinct()
    agreed = records.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.first("winner", ignorenulls=False).alias("_winner")
    )
    return supers.join(agreed, "match_id", "left").select(
        "match_id", "inning3_runs", "inning3_wickets", "inning4_runs", "inning4_wickets",
        F.when(F.col("_versions") == 1, F.col("_winner")).alias("recorded_winner"),
    )


def late_balls(deliveries: DataFrame, matches: DataFrame, hours: int = 48) -> DataFrame:
    """Balls logged ``hours`` or more after the start of the match day, per match.

    The day starts at 00:00 UTC, so the cut-off falls on a whole hour: balls
    are first counted per (match_id, hour of logging), which collapses even a
    match id holding very many balls before the join with the match dates.
    """
    hour_micros = 3_600_000_000
    per_hour = deliveries.groupBy(
        "match_id", F.floor(F.unix_micros("logged_at") / F.lit(hour_micros)).alias("_hour")
    ).agg(F.count(F.lit(1)).alias("_balls"), F.max("logged_at").alias("_last"))
    # midnight UTC of the earliest recorded date, in whole hours since the epoch
    starts = matches.groupBy("match_id").agg((F.unix_date(F.min("date")).cast("bigint") * 24).alias("_start_hour"))
    late = per_hour.join(starts, "match_id").where(F.col("_hour") >= F.col("_start_hour") + F.lit(int(hours)))
    delay = (F.unix_micros(F.max("_last")) - F.first("_start_hour") * F.lit(hour_micros)) / F.lit(float(hour_micros))
    return late.groupBy("match_id").agg(
        F.sum("_balls").cast("bigint").alias("late_balls"),
        delay.cast("double").alias("max_delay_hours"),
    )


def batsman_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """Every batsman against every bowler who bowled to him: balls, runs, dots, boundaries, dismissals.

    balls counts balls faced (wides left out); runs are the batsman's runs;
    dismissals count balls where this batsman was out to a bowler's wicket.
    One row per (batsman, bowler) pair that met, names exact.
    """
    faced = F.col("wide_runs") == 0
    out = bowler_wicket() & (F.col("player_dismissed") == F.col("batsman"))
    return deliveries.groupBy("batsman", "bowler").agg(
        _count_if(faced).alias("balls"),
        F.sum("batsman_runs").cast("bigint").alias("runs"),
        _count_if(faced & (F.col("total_runs") == 0)).alias("dot_balls"),
        _count_if(F.col("batsman_runs").isin(4, 6)).alias("boundaries"),
        _count_if(F.coalesce(out, F.lit(False))).alias("dismissals"),
    )


def fielding_dismissals(deliveries: DataFrame) -> DataFrame:
    """Dismissals each fielder took part in: catches, run-outs and stumpings.

    A fielder is the non-blank ``fielder`` text of a wicket ball, exact (a
    substitute stays ``sub (Name)``); kinds compare lower-cased and trimmed.
    Repeated rows count each time.
    """
    kind = F.lower(F.trim(F.col("dismissal_kind")))
    named = deliveries.where(
        F.col("fielder").isNotNull() & ~F.col("fielder").rlike(r"^\s*$") & is_wicket_ball()
    )
    return named.groupBy("fielder").agg(
        _count_if(kind == "caught").alias("catches"),
        _count_if(kind == "run out").alias("run_outs"),
        _count_if(kind == "stumped").alias("stumpings"),
        F.count(F.lit(1)).alias("dismissals"),
    )


def death_over_bowling(deliveries: DataFrame, first_over: int = MIDDLE_LAST_OVER + 1) -> DataFrame:
    """Bowling in the closing overs per bowler: legal balls, runs conceded, wickets, economy."""
    return (
        deliveries.where(F.col("over") >= int(first_over))
        .groupBy("bowler")
        .agg(*_bowling_aggs())
        .withColumn("economy", _ratio("runs_conceded", "legal_balls", 6.0))
    )
