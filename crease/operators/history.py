"""One clean table of all balls, from the live feed and the text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.quality import BALL_KEY, apply_team_names, dedupe_deliveries, team_name_map
from crease.sources.lines import load_full_delivery_lines, match_line_seasons
from crease.tables import broadcast_if_small


def _with_season(balls: DataFrame, records: DataFrame) -> DataFrame:
    """``balls`` with the smallest season that ``records`` give their match, or null."""
    seasons = records.groupBy(F.col("match_id").alias("season_id")).agg(F.min("season").alias("season"))
    seasons = broadcast_if_small(seasons)
    return balls.join(seasons, balls["match_id"] == seasons["season_id"], "left").drop("season_id")


def ball_history(
    deliveries: DataFrame, delivery_lines: DataFrame, matches: DataFrame, match_lines: DataFrame, team_names: DataFrame
) -> DataFrame:
    """The current version of every ball of both sources, with canonical team names and its season.

    ``source`` is 'feed' or 'export'. Of a ball that the feed sent again, the
    latest version stays; of one that an export file repeats, the last line.
    Empty texts become null. Balls of unknown matches have no season.

    Each source is shuffled once, into ranges of season and ball that are
    about equal in size, so the balls can be written by season as they lie.
    """
    exported = load_full_delivery_lines(delivery_lines)
    teams = ["batting_team", "bowling_team"]
    spellings = deliveries.select(teams).unionByName(exported.select(teams))
    names = broadcast_if_small(team_name_map(spellings, matches, team_names))

    def clean(balls: DataFrame) -> DataFrame:
        texts = {c: F.when(F.col(c) != "", F.col(c)) for c, kind in balls.dtypes if kind == "string"}
        return apply_team_names(balls.withColumns(texts), teams, names)

    def placed(balls: DataFrame, records: DataFrame) -> DataFrame:
        return _with_season(clean(balls), records).repartitionByRange("season", "match_id", "inning", "over", "ball")

    feed = dedupe_deliveries(placed(deliveries, matches), also=("season",)).withColumn("source", F.lit("feed"))
    others = [c for c in exported.columns if c not in ("file_name", "line_no", *BALL_KEY)]
    last = placed(exported, match_line_seasons(match_lines)).groupBy("file_name", "season", *BALL_KEY).agg(
        F.max_by(F.struct(*others), "line_no").alias("ball_row")
    )
    export = last.select("season", *BALL_KEY, "ball_row.*", F.lit(None).cast("timestamp").alias("logged_at"), F.lit("export").alias("source"))
    return feed.unionByName(export).select("source", "season", *deliveries.columns)


def write_by_season(balls: DataFrame, path: str) -> None:
    """Write ``balls`` partitioned by season; those of ``ball_history`` lie in ranges that give files of even size."""
    balls.write.partitionBy("season").parquet(path)
