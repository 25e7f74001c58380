"""Innings totals and the pairing of innings into (side 1, side 2) rows.

A match is played as inning 1 against inning 2; a tied match may add a
super over, stored as inning 3 against inning 4. Side 1 is the odd inning.

Totals group balls by ``(match_id, inning, batting_team)`` with the team text
compared exactly, so two spellings of one side in one inning form two groups,
and pairing puts every side-1 group of a match next to every side-2 group.

Plan notes. ``innings_totals`` is a plain hash aggregate, so Spark combines
map-side before the shuffle and the shuffled data is one row per group.
``pairs_by_match`` scans the balls once for all four innings (a join of two
filtered aggregates would scan them once per inning), and leaves the result
hash-partitioned by ``match_id`` so the join with the match records only
needs to move the match records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.cricket import dismissal_flag, is_wicket_ball

INNINGS = (1, 2, 3, 4)

PAIR_COLUMNS = (
    "match_id",
    "batting_team_1",
    "total_runs_team_1",
    "wickets_team_1",
    "batting_team_2",
    "total_runs_team_2",
    "wickets_team_2",
)


def side_of(inning: Column | str = "inning") -> Column:
    """Side of an inning within its pair: 1 for innings 1 and 3, 2 for 2 and 4."""
    i = F.col(inning) if isinstance(inning, str) else inning
    return F.when(i % 2 == 1, F.lit(1)).otherwise(F.lit(2))


def innings_deliveries(deliveries: DataFrame) -> DataFrame:
    """Balls of innings 1 to 4 projected to the report fields.

    Output: match_id, inning, side, batting_team, total_runs, dismissal (0/1).
    """
    return deliveries.where(F.col("inning").isin(*INNINGS)).select(
        "match_id",
        "inning",
        side_of("inning").alias("side"),
        "batting_team",
        "total_runs",
        dismissal_flag("dismissal_kind").alias("dismissal"),
    )


def _totals(balls: DataFrame, keys: list[str]) -> DataFrame:
    return balls.groupBy(*keys).agg(
        F.sum("total_runs").cast("bigint").alias("runs"),
        F.count(F.when(is_wicket_ball("dismissal_kind"), True)).cast("int").alias("wickets"),
    )


def innings_totals(deliveries: DataFrame, inning: int | None = None) -> DataFrame:
    """Runs and wickets per (match_id, inning, batting_team).

    With ``inning`` given, only that inning is read (the filter reaches the
    Parquet scan); otherwise innings 1 to 4. Output columns: match_id, inning,
    batting_team, runs (bigint), wickets (int).
    """
    wanted = [inning] if inning is not None else list(INNINGS)
    balls = deliveries.where(F.col("inning").isin(*wanted))
    return _totals(balls, ["match_id", "inning", "batting_team"])


def side_totals(deliveries: DataFrame, inning: int) -> DataFrame:
    """Totals of one inning named as side 1 or side 2 of its pair.

    Output: match_id, inning, batting_team_N, total_runs_team_N, wickets_team_N,
    where N is 1 for innings 1 and 3 and 2 for innings 2 and 4.
    """
    if inning not in INNINGS:
        raise ValueError(f"inning must be one of {INNINGS}, got {inning}")
    n = 1 if inning % 2 == 1 else 2
    return innings_totals(deliveries, inning).select(
        "match_id",
        F.lit(inning).cast("int").alias("inning"),
        F.col("batting_team").alias(f"batting_team_{n}"),
        F.col("runs").alias(f"total_runs_team_{n}"),
        F.col("wickets").alias(f"wickets_team_{n}"),
    )


def pair_innings(side1: DataFrame, side2: DataFrame) -> DataFrame:
    """Join side-1 and side-2 totals of the same match into pair rows.

    Every combination of groups with equal match_id gives a row; a match
    lacking either side gives none.
    """
    return side1.join(side2, "match_id", "inner").select(*PAIR_COLUMNS)


def regulation_pairs(deliveries: DataFrame) -> DataFrame:
    """Inning 1 and inning 2 totals of each match on one row."""
    return _pairs_of(deliveries, (1, 2))


def super_over_pairs(deliveries: DataFrame) -> DataFrame:
    """Inning 3 and inning 4 totals (the super over) of each match on one row."""
    return _pairs_of(deliveries, (3, 4))


def _pairs_of(deliveries: DataFrame, innings: tuple[int, int]) -> DataFrame:
    arrays = _side_arrays(deliveries, innings)
    return _explode_pairs(arrays, [_pair_product(f"s{innings[0]}", f"s{innings[1]}")])


def _side_arrays(deliveries: DataFrame, innings: tuple[int, ...]) -> DataFrame:
    """One row per match with an array of (team, runs, wickets) per inning.

    The arrays hold one element per batting-team spelling of that inning, so
    their size is bounded by the number of spellings, not by the balls.
    """
    totals = _totals(
        deliveries.where(F.col("inning").isin(*innings)),
        ["match_id", "inning", "batting_team"],
    )
    return side_arrays_from_totals(totals, innings)


def side_arrays_from_totals(totals: DataFrame, innings: tuple[int, ...] = INNINGS) -> DataFrame:
    """Per-match arrays of team totals from (match_id, inning, batting_team, runs, wickets)."""
    team = F.struct(
        F.col("batting_team").alias("team"),
        F.col("runs").cast("bigint").alias("runs"),
        F.col("wickets").cast("int").alias("wickets"),
    )
    return totals.groupBy("match_id").agg(
        *[F.collect_list(F.when(F.col("inning") == i, team)).alias(f"s{i}") for i in innings]
    )


def _pair_product(a: str, b: str) -> Column:
    """Every (side-1, side-2) combination of two arrays of team totals."""
    return F.flatten(
        F.transform(
            F.col(a),
            lambda x: F.transform(F.col(b), lambda y: F.struct(x.alias("one"), y.alias("two"))),
        )
    )


def _explode_pairs(arrays: DataFrame, products: list[Column]) -> DataFrame:
    pairs = arrays.select("match_id", F.explode(F.concat(*products)).alias("p"))
    return _flatten_pair(pairs)


def _flatten_pair(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return df.select(
        "match_id",
        F.col("p.one.team").alias("batting_team_1"),
        F.col("p.one.runs").alias("total_runs_team_1"),
        F.col("p.one.wickets").alias("wickets_team_1"),
        F.col("p.two.team").alias("batting_team_2"),
        F.col("p.two.runs").alias("total_runs_team_2"),
        F.col("p.two.wickets").alias("wickets_team_2"),
        *keep,
    )


def pairs_by_match(deliveries: DataFrame) -> DataFrame:
    """One row per match with all its innings pairs in one array column ``pairs``.

    Super-over pairs (3 with 4) come first, then regulation pairs (1 with 2).
    Every element is a struct ``one``/``two`` of (team, runs, wickets). A
    match with balls but no complete pair has an empty array.
    """
    return pairs_from_arrays(_side_arrays(deliveries, INNINGS))


def pairs_from_arrays(arrays: DataFrame) -> DataFrame:
    """(match_id, pairs) from per-match arrays s1 to s4 of team totals."""
    return arrays.select(
        "match_id",
        F.concat(_pair_product("s3", "s4"), _pair_product("s1", "s2")).alias("pairs"),
    )


def all_pairs(deliveries: DataFrame) -> DataFrame:
    """Super-over pairs and regulation pairs stacked as one bag of pair rows.

    Reads the balls once for all four innings.
    """
    pairs = pairs_by_match(deliveries).select("match_id", F.explode("pairs").alias("p"))
    return _flatten_pair(pairs)


INNINGS_VIEWS = {1: "inning_1", 2: "inning_2", 3: "inning_3", 4: "inning_4"}

# Totals per inning view; ``{view}`` is replaced by the view name.
INNINGS_TOTALS_SQL = """
SELECT match_id, inning, batting_team,
       CAST(SUM(total_runs) AS BIGINT) AS runs,
       CAST(SUM(dismissal) AS INT) AS wickets
FROM {view}
GROUP BY match_id, inning, batting_team
"""


def register_innings_views(deliveries: DataFrame, prefix: str = "") -> dict[int, str]:
    """Expose the balls of each inning 1 to 4 to SQL as one temporary view each.

    Each view has match_id, inning, side, batting_team, total_runs and the
    0/1 dismissal flag. Returns the view name per inning.
    """
    projected = innings_deliveries(deliveries)
    names = {}
    for inning, view in INNINGS_VIEWS.items():
        name = f"{prefix}{view}"
        projected.where(F.col("inning") == inning).createOrReplaceTempView(name)
        names[inning] = name
    return names


def innings_totals_sql(spark: SparkSession, deliveries: DataFrame, prefix: str = "") -> DataFrame:
    """Runs and wickets per (match_id, inning, batting_team) through SQL over the inning views."""
    names = register_innings_views(deliveries, prefix)
    parts = [spark.sql(INNINGS_TOTALS_SQL.format(view=names[i])) for i in INNINGS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
