"""What later corrections changed: earlier versions of match records and of results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.innings import innings_totals
from crease.operators.outcomes import REPORT_COLUMNS, match_results, report_from_totals
from crease.operators.quality import BALL_KEY, apply_team_names, dedupe_deliveries, team_name_map
from crease.tables import broadcast_if_small


def match_record_history(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each match record, valid from ``valid_from`` up to, not including, ``valid_to``.

    The records of ``matches`` come first, without a start; every change ends
    what was valid before it, and every change but a deletion starts a version.
    The arrival order of the changes and repeated rows do not matter.
    """
    start = F.lit(None).cast("timestamp")
    upserts = updates.where("op = 'U'").select(*matches.columns, F.col("updated_at").alias("valid_from"))
    versions = matches.withColumn("valid_from", start).unionByName(upserts).distinct()
    times = updates.select("match_id", F.col("updated_at").alias("at")).unionByName(
        matches.select("match_id", start.alias("at"))
    )
    next_time = F.lead("at").over(Window.partitionBy("match_id").orderBy(F.asc_nulls_first("at")))
    ends = times.distinct().select(F.col("match_id").alias("id"), "at", next_time.alias("valid_to"))
    same = versions["match_id"].eqNullSafe(ends["id"]) & versions["valid_from"].eqNullSafe(ends["at"])
    return versions.join(ends, same).drop("id", "at")


def _named_balls(deliveries: DataFrame, names: DataFrame) -> DataFrame:
    """The feed with empty texts as null and canonical team names."""
    texts = {c: F.when(F.col(c) != "", F.col(c)) for c, kind in deliveries.dtypes if kind == "string"}
    return apply_team_names(deliveries.withColumns(texts), ["batting_team", "bowling_team"], names)


def feed_balls(deliveries: DataFrame, names: DataFrame, version=F.max) -> DataFrame:
    """The feed with empty texts as null, canonical team names and one version of each ball.

    ``names`` is a checked (raw_name, clean_name) map; ``version`` picks the log
    time that counts: ``F.max`` for the corrected ball, ``F.min`` for the first report of it.
    """
    return dedupe_deliveries(_named_balls(deliveries, names), version)


def results_changed_by_corrections(deliveries: DataFrame, matches: DataFrame, team_names: DataFrame) -> DataFrame:
    """Report rows that differ between the first and the corrected version of the balls.

    ``version`` is 'before' or 'after', the report that has the row; a row that
    one report has more often than the other appears as often as they differ.
    Both reports come from one shuffle of the balls.
    """
    names = broadcast_if_small(team_name_map(deliveries, matches, team_names))
    records = apply_team_names(matches, ["team1", "team2", "winner"], names).distinct()
    assigned = deliveries.where("match_id != 0")
    ball = Window.partitionBy(*BALL_KEY)
    versions = _named_balls(assigned, names).withColumns({"_first": F.min("logged_at").over(ball), "_last": F.max("logged_at").over(ball)})
    before = match_results(versions.where("logged_at = _first").distinct(), records).withColumn("n", F.lit(-1))
    after = match_results(versions.where("logged_at = _last").distinct(), records).withColumn("n", F.lit(1))
    counts = after.unionByName(before).groupBy(*REPORT_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
    version = F.when(F.col("n") > 0, "after").otherwise("before").alias("version")
    return counts.select(version, *REPORT_COLUMNS, F.explode(F.sequence(F.lit(1), F.abs("n").cast("int")))).drop("col")


def season_results_as_published(deliveries: DataFrame, matches: DataFrame, updates: DataFrame) -> DataFrame:
    """The match report of each season as it stood when the season ended.

    A season ends at midnight (UTC) after its last recorded match day. Only the
    versions of its records that were valid then count, and only balls logged
    before; nothing that came later changes the rows. A record that lacks
    balls at that time has no row.
    """
    ends = matches.groupBy(F.col("season").alias("ended")).agg(
        F.to_timestamp(F.date_add(F.max("date"), 1)).alias("cutoff")
    )
    history = match_record_history(matches, updates).join(broadcast_if_small(ends), F.col("season") == F.col("ended"))
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("cutoff"))
    valid = history.where(started & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("cutoff"))))
    # a match may have records in several seasons, each with the balls known at its own end
    key = F.concat_ws(":", "season", "match_id")
    records = valid.withColumn("match_id", key).select(*matches.columns)
    wanted = broadcast_if_small(valid.select("match_id", "cutoff", key.alias("report_id")).distinct())
    known = deliveries.join(wanted, "match_id").where(F.col("logged_at") < F.col("cutoff"))
    report = report_from_totals(innings_totals(known.drop("match_id").withColumnRenamed("report_id", "match_id")), records, strict=False)
    return report.select(
        F.substring_index("match_id", ":", 1).cast("int").alias("season"),
        F.substring_index("match_id", ":", -1).alias("match_id"),
        *REPORT_COLUMNS[1:],
    )
