"""Data quality: validation, de-duplication, orphans, team-name curation, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.cricket import legal_ball, name_key, recorded_margin
from crease.operators.outcomes import attach_matches, decide_outcomes
from crease.tables import BROADCAST_ROW_LIMIT, broadcast_if_small

BALL_KEY = ("match_id", "inning", "over", "ball", "batsman", "non_striker", "bowler")

RUN_COLUMNS = (
    "wide_runs",
    "bye_runs",
    "legbye_runs",
    "noball_runs",
    "penalty_runs",
    "batsman_runs",
    "extra_runs",
    "total_runs",
)

# Legal balls of a complete over.
LEGAL_BALLS = 6


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> F.Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _marked_unknown(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """``deliveries`` with ``_unknown``: whether no record has the ball's match; the balls are never shuffled for it."""
    recorded = matches.select("match_id").distinct()
    if recorded.count() <= BROADCAST_ROW_LIMIT:
        marks = F.broadcast(recorded.withColumn("_mark", F.lit(True)))
        return deliveries.join(marks, "match_id", "left").withColumn("_unknown", F.col("_mark").isNull())
    # the ids without a record are few, however many have one
    unknown = deliveries.select("match_id").distinct().join(recorded, "match_id", "left_anti")
    marked = deliveries.join(broadcast_if_small(unknown.withColumn("_mark", F.lit(True))), "match_id", "left")
    return marked.withColumn("_unknown", F.col("_mark").isNotNull() | F.col("match_id").isNull())


def delivery_rule_checks(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every ball with ``broken``, the array of consistency rules it breaks.

    inning_range: inning not 1 to 4; extras_sum: extras are not the sum of the
    five kinds; total_sum: total is not batsman plus extras; negative_runs:
    any run column below 0; super_over_flag: is_super_over is not 1 exactly
    for innings 3 and 4; unknown_match: no match record has the id.
    """
    balls = _marked_unknown(deliveries, matches)
    extras = sum(F.col(c) for c in ("wide_runs", "bye_runs", "legbye_runs", "noball_runs", "penalty_runs"))
    negative = None
    for c in RUN_COLUMNS:
        term = F.col(c) < 0
        negative = term if negative is None else negative | term
    super_inning = F.col("inning").isin(3, 4)
    checks = [
        ("inning_range", ~F.col("inning").isin(1, 2, 3, 4)),
        ("extras_sum", F.col("extra_runs") != extras),
        ("total_sum", F.col("total_runs") != F.col("batsman_runs") + F.col("extra_runs")),
        ("negative_runs", negative),
        ("super_over_flag", (F.col("is_super_over") == 1) != super_inning),
        ("unknown_match", F.col("_unknown")),
    ]
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    return balls.select(*deliveries.columns, broken.alias("broken"))


def split_deliveries(deliveries: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean balls, quarantined (ball, rule) rows)."""
    checked = delivery_rule_checks(deliveries, matches)
    clean = checked.where(F.size("broken") == 0).drop("broken")
    quarantine = checked.where(F.size("broken") > 0).select(
        *deliveries.columns, F.explode("broken").alias("rule")
    )
    return clean, quarantine


def validate_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per (ball, broken rule), identified by match, inning, over, ball and log time."""
    _, quarantine = split_deliveries(deliveries, matches)
    return quarantine.select("match_id", "inning", "over", "ball", "logged_at", "rule")


def write_validated_deliveries(deliveries: DataFrame, matches: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean balls and quarantined (ball, rule) rows as two Parquet tables."""
    checked = delivery_rule_checks(deliveries, matches)
    checked.where(F.size("broken") == 0).drop("broken").write.mode("errorifexists").parquet(clean_path)
    checked.where(F.size("broken") > 0).select(
        *deliveries.columns, F.explode("broken").alias("rule")
    ).write.mode("errorifexists").parquet(quarantine_path)


def dedupe_deliveries(deliveries: DataFrame, version=F.max, also: tuple[str, ...] = ()) -> DataFrame:
    """One current row per ball: the latest logged version(s), exact repeats once.

    With ``version=F.min`` the first logged version stays instead. ``also``
    names further columns that are the same in all rows of a ball, such as its
    season; balls already arranged by them and the ball key stay where they are.

    Rows are ranked by log time within each ball, where missing players count
    as equal. Older versions are dropped before the one shuffle as far as a
    task sees them, so a ball with very many versions does not pile up.
    """
    logged = F.col("logged_at")
    order = Window.partitionBy(*also, *BALL_KEY).orderBy(logged.asc() if version is F.min else logged.desc())
    ranked = deliveries.where(logged.isNotNull()).withColumn("_rank", F.rank().over(order))
    return ranked.where("_rank = 1").drop("_rank").distinct()


def feed_gaps(deliveries: DataFrame) -> DataFrame:
    """Overs that the feed delivered only in part: missing ball numbers, too few legal balls, or no ball at all.

    Overs should run from 1 to the last one present, balls from 1 to the last
    of the over, and every over but the last has six legal balls. Repeated
    balls change nothing; balls without an over or a number are left out.
    """
    balls = deliveries.where("over IS NOT NULL AND ball IS NOT NULL").groupBy("match_id", "inning", "over", "ball").agg(
        F.max(legal_ball()).alias("legal")
    )
    overs = balls.groupBy("match_id", "inning", "over").agg(
        F.max("ball").alias("last_ball"),
        F.collect_set("ball").alias("present"),
        F.count(F.when(F.col("legal"), 1)).cast("int").alias("legal"),
    )
    order = Window.partitionBy("match_id", "inning").orderBy("over")
    before = F.greatest(F.coalesce(F.lag("over").over(order), F.lit(0)), F.lit(0))
    placed = overs.select("*", before.alias("before"), F.lead("over").over(order).isNull().alias("final"))
    none = F.expr("cast(array() AS array<int>)")
    numbers = F.when(F.col("last_ball") >= 1, F.array_except(F.sequence(F.lit(1), "last_ball"), "present")).otherwise(none)
    short = F.when(F.col("final"), F.lit(0)).otherwise(F.greatest(F.lit(LEGAL_BALLS) - F.col("legal"), F.lit(0)))

    def row(over, last_ball, missing, legal_short):
        return F.struct(
            over.alias("over"), last_ball.alias("last_ball"), missing.alias("missing_balls"), legal_short.alias("legal_balls_short")
        )

    absent = F.when(F.col("over") > F.col("before") + 1, F.sequence(F.col("before") + 1, F.col("over") - 1)).otherwise(none)
    lost = F.transform(absent, lambda over: row(over, F.lit(0), none, F.lit(LEGAL_BALLS)))
    own = F.array(row(F.col("over"), F.col("last_ball"), numbers, short))
    found = placed.select("match_id", "inning", F.inline(F.concat(own, lost)))
    return found.where((F.size("missing_balls") > 0) | (F.col("legal_balls_short") > 0))


def orphan_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Balls, runs and log-time span per match_id that has no match record."""
    per_id = deliveries.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("total_runs").cast("bigint").alias("runs"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return per_id.join(matches.select("match_id").distinct(), "match_id", "left_anti")


def matches_without_innings(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Match records lacking inning 1 or inning 2, and whether the report would fail on them."""
    present = (
        deliveries.where(F.col("inning").isin(1, 2))
        .groupBy("match_id")
        .agg(
            F.max(F.col("inning") == 1).alias("has_inning_1"),
            F.max(F.col("inning") == 2).alias("has_inning_2"),
        )
    )
    recs = matches.select("match_id", "result").distinct()
    joined = recs.join(present, "match_id", "left").select(
        "match_id",
        "result",
        F.coalesce(F.col("has_inning_1"), F.lit(False)).alias("has_inning_1"),
        F.coalesce(F.col("has_inning_2"), F.lit(False)).alias("has_inning_2"),
    )
    return joined.where(~(F.col("has_inning_1") & F.col("has_inning_2"))).withColumn(
        "would_fail", F.coalesce(F.col("result") != F.lit("no result"), F.lit(True))
    )


def _raw_team_cells(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """(raw_name, occurrences) per team spelling across the team columns of both tables.

    Each table is scanned once: its team columns are unpivoted into one
    column and counted with a map-side-combined aggregate.
    """

    def cells(df: DataFrame, columns: list[str]) -> DataFrame:
        names = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("raw_name"))
        return names.where(F.col("raw_name").isNotNull()).groupBy("raw_name").agg(F.count(F.lit(1)).alias("cells"))

    both = cells(deliveries, ["batting_team", "bowling_team"]).unionByName(
        cells(matches, ["team1", "team2", "toss_winner", "winner"])
    )
    return both.groupBy("raw_name").agg(F.sum("cells").cast("bigint").alias("occurrences"))


def alias_keys(team_names: DataFrame) -> DataFrame:
    """(key, team_name) of the alias list; one canonical name per comparison key."""
    return (
        team_names.select(name_key("alias").alias("key"), "team_name")
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("team_name").alias("team_name"))
    )


def resolve_names(names: DataFrame, team_names: DataFrame, column: str = "raw_name") -> DataFrame:
    """Add ``team_name``: the canonical name of each spelling in ``column``, or null."""
    keys = broadcast_if_small(alias_keys(team_names))
    keyed = names.withColumn("_key", name_key(column))
    return keyed.join(keys, keyed["_key"] == keys["key"], "left").drop("_key", "key")


def normalize_team_names(deliveries: DataFrame, matches: DataFrame, team_names: DataFrame) -> DataFrame:
    """Canonical team name (or null) for every team spelling found in the data."""
    names = _raw_team_cells(deliveries, matches).select("raw_name")
    return resolve_names(names, team_names).select("raw_name", "team_name")


def unknown_team_names(deliveries: DataFrame, matches: DataFrame, team_names: DataFrame) -> DataFrame:
    """Team spellings the alias list cannot resolve, with how many cells hold each."""
    cells = _raw_team_cells(deliveries, matches).where(F.col("raw_name") != "")
    return resolve_names(cells, team_names).where(F.col("team_name").isNull()).select("raw_name", "occurrences")


def write_canonical_names(
    deliveries: DataFrame, matches: DataFrame, names: DataFrame, deliveries_path: str, matches_path: str
) -> None:
    """Write both tables with canonical team names; spellings that have none stay as they are.

    ``names`` is the result of ``normalize_team_names``.
    """
    known = broadcast_if_small(names.select("raw_name", F.coalesce("team_name", "raw_name").alias("clean_name")))
    apply_team_names(deliveries, ["batting_team", "bowling_team"], known).write.parquet(deliveries_path)
    apply_team_names(matches, ["team1", "team2", "toss_winner", "winner"], known).write.parquet(matches_path)


def team_name_map(deliveries: DataFrame, matches: DataFrame, team_names: DataFrame) -> DataFrame:
    """(raw_name, clean_name): canonical name when known, else the spelling trimmed."""
    resolved = normalize_team_names(deliveries, matches, team_names)
    return resolved.select(
        "raw_name", F.coalesce(F.col("team_name"), F.trim(F.col("raw_name"))).alias("clean_name")
    )


def spelling_map(df: DataFrame, columns: list[str], team_names: DataFrame) -> DataFrame:
    """(raw_name, clean_name) as in ``team_name_map``, for the spellings in ``columns`` of one table."""
    spellings = df.select(F.explode(F.array(*columns)).alias("raw_name")).dropna().distinct()
    clean = F.coalesce(F.col("team_name"), F.trim(F.col("raw_name"))).alias("clean_name")
    return resolve_names(spellings, team_names).select("raw_name", clean)


def apply_team_names(df: DataFrame, columns: list[str], names: DataFrame) -> DataFrame:
    """Replace the team spellings in ``columns`` using a (raw_name, clean_name) map.

    Spellings absent from the map are trimmed. Pass the map through
    ``broadcast_if_small`` first (once, when it serves several tables) so it
    is computed once and broadcast only when its size allows.
    """
    mapping = names
    out = df
    for c in columns:
        m = mapping.select(F.col("raw_name").alias(f"_raw_{c}"), F.col("clean_name").alias(f"_clean_{c}"))
        out = out.join(m, out[c] == m[f"_raw_{c}"], "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_clean_{c}"), F.trim(F.col(c)))).drop(f"_raw_{c}", f"_clean_{c}")
    return out


def result_audit(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches decided on totals whose computed winner or margin differs from the record."""
    decided = decide_outcomes(attach_matches(deliveries, matches))
    on_totals = decided.where(F.col("rule").isin("R6", "R7")).select(
        "match_id",
        F.col("Winning_Team").alias("computed_winner"),
        F.col("winner").alias("recorded_winner"),
        F.col("Win_by").alias("computed_margin"),
        recorded_margin().alias("recorded_margin"),
    )
    differs = ~F.col("recorded_winner").eqNullSafe(F.col("computed_winner")) | ~F.col(
        "recorded_margin"
    ).eqNullSafe(F.col("computed_margin"))
    return on_totals.where(differs)


__all__ = [
    "BALL_KEY",
    "alias_keys",
    "apply_team_names",
    "broadcast_if_small",
    "dedupe_deliveries",
    "delivery_rule_checks",
    "feed_gaps",
    "matches_without_innings",
    "normalize_team_names",
    "orphan_deliveries",
    "resolve_names",
    "result_audit",
    "spelling_map",
    "split_deliveries",
    "team_name_map",
    "unknown_team_names",
    "validate_deliveries",
    "write_validated_deliveries",
]
