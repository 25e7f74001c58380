"""Statistics over match records: tables, head-to-head, toss, form, awards.

Match records hold one row per match (plus the odd repeat), so these jobs
are small next to the ball statistics; they still avoid gathering a team's
whole history into one task where a team can play very many matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.cricket import is_no_result
from crease.operators.running import MAX_GROUP_ROWS, running_sums

FORM_WINDOW = 5


def distinct_records(matches: DataFrame) -> DataFrame:
    """Match records with exact repeats removed (all columns compared, nulls equal)."""
    return matches.distinct()


def one_record_per_match(matches: DataFrame) -> DataFrame:
    """One record per match_id: among distinct records, the one with the smallest venue.

    Further ties are broken on the remaining columns so the choice is stable.
    """
    cols = [c for c in matches.columns if c != "match_id"]
    ordered = ["venue", *[c for c in cols if c != "venue"]]
    best = matches.groupBy("match_id").agg(F.min(F.struct(*ordered)).alias("_r"))
    return best.select("match_id", *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*matches.columns)


def _team_rows(records: DataFrame) -> DataFrame:
    """One row per (record, listed team)."""
    return records.select(
        "*", F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team")
    ).where(F.col("team").isNotNull())


def team_season_record(matches: DataFrame) -> DataFrame:
    """Played, won, lost and no-result records per (season, team)."""
    rows = _team_rows(distinct_records(matches).select("season", "team1", "team2", "result", "winner"))
    nr = is_no_result("result")
    won = ~nr & F.coalesce(F.col("winner") == F.col("team"), F.lit(False))
    out = rows.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(won, True)).alias("won"),
        F.count(F.when(nr, True)).alias("no_result"),
    )
    return out.select(
        "season", "team", "played", "won",
        (F.col("played") - F.col("won") - F.col("no_result")).alias("lost"),
        "no_result",
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Record between every two teams that met: matches, wins of each, no-results."""
    recs = distinct_records(matches).select("team1", "team2", "result", "winner")
    a = F.least("team1", "team2")
    b = F.greatest("team1", "team2")
    nr = is_no_result("result")
    rows = recs.select(a.alias("team_a"), b.alias("team_b"), nr.alias("_nr"), "winner")
    return rows.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(~F.col("_nr") & (F.col("winner") == F.col("team_a")), True)).alias("wins_a"),
        F.count(F.when(~F.col("_nr") & (F.col("winner") == F.col("team_b")), True)).alias("wins_b"),
        F.count(F.when(F.col("_nr"), True)).alias("no_result"),
    )


def toss_decision_outcomes(matches: DataFrame) -> DataFrame:
    """How often the toss winner won the match, per toss decision."""
    recs = distinct_records(matches).where(~is_no_result("result"))
    out = recs.groupBy("toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("winner") == F.col("toss_winner"), True)).alias("toss_winner_won"),
    )
    return out.withColumn("share", (F.col("toss_winner_won") / F.col("matches")).cast("double"))


def player_of_match_counts(matches: DataFrame) -> DataFrame:
    """Number of distinct matches naming each player as player of the match."""
    named = matches.where(F.col("player_of_match").isNotNull()).select("player_of_match", "match_id").distinct()
    return named.groupBy("player_of_match").agg(F.count(F.lit(1)).alias("awards"))


def duplicate_match_ids(matches: DataFrame) -> DataFrame:
    """Match ids on more than one record, with record and distinct-version counts."""
    versions = matches.groupBy(*matches.columns).agg(F.count(F.lit(1)).alias("_n"))
    out = versions.groupBy("match_id").agg(
        F.sum("_n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("versions")
    )
    return out.where(F.col("records") > 1)


def team_form(
    matches: DataFrame, window: int = FORM_WINDOW, blocks: int | None = None, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Wins in each team's previous ``window`` decided matches, before every match.

    Each team's matches are numbered in (date, match_id) order with a
    parallel running count, then every match is copied to the ``window``
    positions that follow it and joined on (team, position): an equi-join,
    so a team with a long history is spread over many tasks.
    """
    recs = one_record_per_match(distinct_records(matches)).where(~is_no_result("result"))
    rows = _team_rows(recs.select("match_id", "date", "team1", "team2", "winner")).select(
        "team", "match_id", "date",
        F.coalesce(F.col("winner") == F.col("team"), F.lit(False)).cast("int").alias("_won"),
        F.lit(1).alias("_one"),
    )
    numbered = running_sums(
        rows, ["team"], ["date", "match_id"], {"_seq": "_one"}, blocks=blocks, max_group_rows=max_group_rows
    )
    following = numbered.select(
        "team", "_seq", "_won", F.explode(F.sequence(F.lit(1), F.lit(window))).alias("_step")
    ).select("team", (F.col("_seq") + F.col("_step")).alias("_seq"), "_won")
    prior = following.groupBy("team", "_seq").agg(
        F.count(F.lit(1)).cast("int").alias("prior_matches"),
        F.sum("_won").cast("int").alias("prior_wins"),
    )
    joined = numbered.join(prior, ["team", "_seq"], "left")
    return joined.select(
        "team", "match_id", "date",
        F.coalesce(F.col("prior_matches"), F.lit(0)).cast("int").alias("prior_matches"),
        F.coalesce(F.col("prior_wins"), F.lit(0)).cast("int").alias("prior_wins"),
    )


# Elo rule: every team starts at this rating; a win moves at most this many points.
ELO_START = 1500.0
ELO_K = 20.0
# Largest number of matches one task replays in order.
ELO_BLOCK_ROWS = 2_000_000


def elo_matches(matches: DataFrame) -> DataFrame:
    """Matches that move ratings: one record per match, a result, and a winner who played."""
    recs = one_record_per_match(distinct_records(matches))
    won = (F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2"))
    return recs.where(~is_no_result("result") & F.coalesce(won, F.lit(False))).select(
        "match_id",
        "season",
        "date",
        "winner",
        F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1")).alias("loser"),
    )


def _points_won(winner: float, loser: float, k: float) -> float:
    """Points that pass from the loser to the winner, given their ratings before the match."""
    return k * (1.0 - 1.0 / (1.0 + 10.0 ** ((loser - winner) / 400.0)))


def _replay_block(start: dict, k: float, base: float):
    """A mapInPandas function replaying one block of matches in (date, match_id) order."""
    import pandas as pd

    def run(frames):
        parts = list(frames)
        batch = pd.concat(parts, ignore_index=True) if parts else None
        ratings = {t: r for t, (r, _) in start.items()}
        played = {t: n for t, (_, n) in start.items()}
        if batch is not None and len(batch):
            batch = batch.sort_values(["date", "match_id"], kind="mergesort")
            for w, l in zip(batch["winner"], batch["loser"]):
                rw, rl = ratings.get(w, base), ratings.get(l, base)
                gain = _points_won(rw, rl, k)
                ratings[w], ratings[l] = rw + gain, rl - gain
                played[w] = played.get(w, 0) + 1
                played[l] = played.get(l, 0) + 1
        yield pd.DataFrame(
            {"team": list(ratings), "rating": [ratings[t] for t in ratings], "matches": [played[t] for t in ratings]}
        )

    return run


def team_elo_ratings(
    matches: DataFrame, k: float = ELO_K, start: float = ELO_START, block_rows: int = ELO_BLOCK_ROWS
) -> DataFrame:
    """Final Elo rating and number of rated matches per team.

    Each match's update depends on the ratings every earlier match left, so
    the matches form one ordered sequence. They are range-partitioned by
    (date, match_id) into blocks of at most ``block_rows`` matches, saved
    once, and replayed block after block: one task per block, carrying only
    the rating of each team (one row per team) from block to block. No task
    holds more than one block and the driver never sees the matches.
    """
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from crease.tables import scratch_path

    spark = matches.sparkSession
    used = elo_matches(matches)
    total = used.count()
    blocks = max(1, -(-total // int(block_rows)))
    path = scratch_path(spark, "elo-blocks")
    (
        used.repartitionByRange(blocks, "date", "match_id")
        .withColumn("_block", F.spark_partition_id())
        .write.partitionBy("_block")
        .parquet(path)
    )
    schema = StructType(
        [StructField("team", StringType()), StructField("rating", DoubleType()), StructField("matches", LongType())]
    )
    state: dict = {}
    if total:
        stored = spark.read.parquet(path)
        present = sorted(r[0] for r in stored.select("_block").distinct().collect())
        for b in present:
            block = stored.where(F.col("_block") == b).drop("_block").coalesce(1)
            rows = block.mapInPandas(_replay_block(state, k, start), schema).collect()
            state = {r.team: (r.rating, r.matches) for r in rows}
    return spark.createDataFrame([(t, float(r), int(n)) for t, (r, n) in state.items()], schema)


def team_elo_ratings_by_season(matches: DataFrame, k: float = ELO_K, start: float = ELO_START) -> DataFrame:
    """Elo rating and number of rated matches per team and season, every season starting afresh.

    Seasons are replayed in parallel. Spark sorts the matches of a task by
    season and date, spilling where needed; the replay reads them as a stream
    and holds one rating per team of the season at hand.
    """
    import pyarrow as pa

    def replay(batches):
        season, ratings, played = None, {}, {}

        def finished():
            columns = [[season] * len(ratings), list(ratings), list(ratings.values()), [played[team] for team in ratings]]
            types = [pa.int32(), pa.string(), pa.float64(), pa.int64()]
            arrays = [pa.array(values, type=kind) for values, kind in zip(columns, types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=["season", "team", "rating", "matches"])

        for batch in batches:
            for now, winner, loser in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now != season:
                    yield finished()
                    season, ratings, played = now, {}, {}
                before = ratings.get(winner, start), ratings.get(loser, start)
                gain = _points_won(*before, k)
                ratings[winner], ratings[loser] = before[0] + gain, before[1] - gain
                for team in (winner, loser):
                    played[team] = played.get(team, 0) + 1
        yield finished()

    ordered = elo_matches(matches).repartition("season").sortWithinPartitions("season", "date", "match_id")
    return ordered.select("season", "winner", "loser").mapInArrow(
        replay, "season int, team string, rating double, matches bigint"
    )
