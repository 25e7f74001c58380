"""Report jobs that read, write and maintain stored tables.

- ``report_from_exports``: the text exports in, one headed CSV report out.
- ``merge_match_updates``: apply the match change feed (upserts and deletes).
- ``refresh_report``: recompute only the report rows of changed matches.
- ``write_report_by_season``: the report as a table partitioned by season.
- ``clean_inputs``: the report inputs after de-duplication and name cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.innings import innings_totals
from crease.operators.outcomes import REPORT_COLUMNS, match_outcomes, match_results
from crease.operators.quality import apply_team_names, dedupe_deliveries, team_name_map
from crease.sources.csv_report import read_report_csv, write_report_csv
from crease.sources.lines import as_report_deliveries, load_delivery_lines, load_match_lines
from crease.sources.versions import write_version
from crease.tables import broadcast_if_small

MATCH_TABLE_COLUMNS = (
    "match_id",
    "season",
    "city",
    "date",
    "team1",
    "team2",
    "toss_winner",
    "toss_decision",
    "result",
    "dl_applied",
    "winner",
    "win_by_runs",
    "win_by_wickets",
    "player_of_match",
    "venue",
    "umpire1",
    "umpire2",
    "umpire3",
)


def report_from_exports(delivery_lines: DataFrame, match_lines: DataFrame) -> DataFrame:
    """The match report computed from raw text exports (header lines dropped, fields by position)."""
    balls = as_report_deliveries(load_delivery_lines(delivery_lines))
    records = load_match_lines(match_lines).drop("file_name", "line_no")
    return match_results(balls, records)


def report_from_text_files(spark: SparkSession, deliveries_path: str, matches_path: str) -> DataFrame:
    """The match report from folders (or files) of text exports, each file with its header."""
    from crease.sources.lines import flag_text_header_lines, parse_delivery_lines, parse_match_lines

    # header lines stay flagged, not filtered, so the field checks never see them
    balls = as_report_deliveries(parse_delivery_lines(flag_text_header_lines(spark, deliveries_path)))
    records = parse_match_lines(flag_text_header_lines(spark, matches_path)).drop("file_name", "line_no")
    return match_results(balls, records)


def export_report_csv(
    spark: SparkSession, delivery_lines: DataFrame, match_lines: DataFrame, path: str
) -> DataFrame:
    """Write the report of the exports as one headed CSV file and return it read back."""
    write_report_csv(report_from_exports(delivery_lines, match_lines), path)
    return read_report_csv(spark, path, list(REPORT_COLUMNS))


def latest_changes(updates: DataFrame) -> DataFrame:
    """The deciding change per match_id: the one with the greatest updated_at.

    Rows equal in (match_id, updated_at) are copies, so the maximum of the
    struct (updated_at first) picks one change without ambiguity. This is a
    plain aggregate: combined map-side, arrival order irrelevant.
    """
    image = [c for c in MATCH_TABLE_COLUMNS if c != "match_id"]
    best = updates.groupBy("match_id").agg(F.max(F.struct("updated_at", "op", *image)).alias("_c"))
    return best.select("match_id", *[F.col(f"_c.{c}").alias(c) for c in ["updated_at", "op", *image]])


def apply_changes(matches: DataFrame, changes: DataFrame) -> DataFrame:
    """Current match records from records and one deciding change per match_id.

    'D' removes every record of the id; 'U' makes its image the only record.
    Ids without a change keep their records unchanged, repeats included.
    """
    untouched = matches.join(changes.select("match_id"), "match_id", "left_anti")
    upserts = changes.where(F.col("op") == "U").select(*MATCH_TABLE_COLUMNS)
    return untouched.select(*MATCH_TABLE_COLUMNS).unionByName(upserts)


def merge_match_updates(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the change feed to the match records (latest change per id wins)."""
    return apply_changes(matches, latest_changes(updates))


def write_current_matches(matches: DataFrame, updates: DataFrame, path: str) -> None:
    """Write the current match table; rerunning on the same input writes the same table."""
    merge_match_updates(matches, updates).write.mode("overwrite").parquet(path)


def refresh_report(
    path: str, version: int, deliveries: DataFrame, current_matches: DataFrame, changed_ids: DataFrame
) -> None:
    """Bring the stored report at ``path`` up to date for changed matches only.

    The report of those ids, computed from their balls and current records,
    becomes ``version`` of the table (see ``crease.sources.versions``); rows of
    other matches are neither read nor written. A deleted match has no current
    record and so no rows. Applying the same changes again gives the same report.
    """
    ids = broadcast_if_small(changed_ids.select("match_id").distinct())
    balls = deliveries.join(ids, "match_id", "left_semi")
    records = current_matches.join(ids, "match_id", "left_semi")
    changed = ids.select(F.col("match_id").cast("string").alias("match_id"))
    write_version(match_results(balls, records), path, version, removed=changed)


def write_report_by_season(
    deliveries: DataFrame, matches: DataFrame, path: str, mode: str = "overwrite"
) -> None:
    """Write the report partitioned by season; an overwrite replaces only the seasons written.

    Rows are rebalanced by season before the write: each season's rows go to
    few tasks (few files per season folder), while adaptive execution splits
    a season too large for one task.
    """
    rows = match_outcomes(deliveries, matches, keep=["season"]).drop("rule").hint("rebalance", "season")
    (
        rows.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("season")
        .parquet(path)
    )


def clean_inputs(
    deliveries: DataFrame, matches: DataFrame, team_names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Report inputs after cleaning.

    Balls: latest version of each ball, unassigned balls (match_id 0) removed.
    Team spellings in batting_team, team1, team2 and winner: canonical name
    when the alias list knows it, else trimmed. Match records: distinct.
    """
    names = broadcast_if_small(team_name_map(deliveries, matches, team_names))
    balls = dedupe_deliveries(deliveries.where(F.col("match_id") != 0))
    balls = apply_team_names(balls, ["batting_team"], names)
    records = apply_team_names(matches, ["team1", "team2", "winner"], names).distinct()
    return balls, records


def clean_match_results(deliveries: DataFrame, matches: DataFrame, team_names: DataFrame) -> DataFrame:
    """The match report over cleaned inputs."""
    balls, records = clean_inputs(deliveries, matches, team_names)
    return match_results(balls, records)


def write_bucketed_inputs(
    deliveries: DataFrame, matches: DataFrame, prefix: str, buckets: int, location: str | None = None
) -> tuple[str, str]:
    """Save innings totals and match records as tables bucketed and sorted by match_id.

    Both tables get the same number of buckets, so ``report_from_totals`` over
    them needs no shuffle at all: the per-match pair arrays and the join with
    the records find their rows already co-located. Worth it when the report
    runs repeatedly over the same balls, for example while match records are
    being corrected. The totals hold one row per team and innings, so an id
    with a large share of the balls (such as that of unassigned balls) takes
    a few rows. Returns the two table names; ``location`` keeps the files in a
    chosen folder (one sub-folder per table).
    """
    names = (f"{prefix}innings_totals", f"{prefix}matches")
    for df, name in zip((innings_totals(deliveries), matches), names):
        # one shuffle into the bucket layout, so each task writes one file of one bucket
        laid_out = df.repartition(int(buckets), "match_id")
        writer = laid_out.write.bucketBy(int(buckets), "match_id").sortBy("match_id").mode("errorifexists")
        if location:
            writer = writer.option("path", f"{location.rstrip('/')}/{name}")
        writer.saveAsTable(name)
    return names
