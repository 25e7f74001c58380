"""Structured Streaming jobs over the ball feed, the export files and the match change feed.

Every job keeps its progress and state in a checkpoint folder, so a stopped
job restarted on the same folder resumes without losing or double counting
rows. No job sets a watermark: the feed logs some balls hours or days late and
none may be dropped, so aggregates keep their groups in the state store.

Sources are folders of Parquet files (new files are picked up as they arrive);
``source_glob`` selects which file names of the folder belong to the stream.

Sinks:

- aggregates run in update mode: each micro-batch adds a version with the
  keys it changed (``crease.sources.versions``), so a small batch writes
  little, readers always find a complete table and a replayed batch replaces
  its own version; ``current_rows`` reads such a table;
- row streams append, either through the exactly-once file sink or, when a
  batch needs batch-only operations, by writing each micro-batch to its own
  ``batch=<id>`` folder with an overwrite, so a replay rewrites rather than
  duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crease.functions.cricket import is_wicket_ball
from crease.operators.innings import innings_totals
from crease.operators.outcomes import report_from_totals
from crease.sources.lines import parse_delivery_lines, flag_header_lines
from crease.operators.silences import SILENT_MINUTES, feed_silences, watched_balls
from crease.sources.versions import newest_rows, split_versions, version_path, write_version
from crease.tables import broadcast_if_small, reliable_checkpoint

WINDOW = "10 minutes"


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    source_glob: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files in ``folder`` (optionally only names matching ``source_glob``)."""
    reader = spark.readStream.schema(schema)
    if source_glob:
        reader = reader.option("pathGlobFilter", source_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)


def _start(
    writer, checkpoint: str, available_now: bool, name: str | None, interval: str | None = None
) -> StreamingQuery:
    """Start with progress in ``checkpoint``: process what is there and stop
    (``available_now``), run a micro-batch every ``interval`` (such as
    "1 minute"), or by default start each batch as soon as the last ends."""
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def _add_version(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, path, batch_id)

    return write


# What identifies a row of each table that a stream keeps.
SCORE_KEYS = ["match_id", "inning", "batting_team"]
WINDOW_KEYS = ["match_id", "window_start"]
MATCH_KEYS = ["match_id"]

# The innings totals that the live report keeps.
TOTALS = (
    StructType()
    .add("match_id", "long")
    .add("inning", "integer")
    .add("batting_team", "string")
    .add("runs", "long")
    .add("wickets", "integer")
)


def _written_matches(spark: SparkSession, path: str, version: int, schema: StructType) -> DataFrame:
    """The matches that one version of a table has rows of."""
    written = spark.read.schema(schema).parquet(version_path(path, version))
    return broadcast_if_small(written.select("match_id").distinct(), save=False)


# --- live innings scores ---------------------------------------------------------------------


def innings_scores(balls: DataFrame) -> DataFrame:
    """Running score per (match_id, inning, batting_team) of a ball stream."""
    return balls.groupBy("match_id", "inning", "batting_team").agg(
        F.sum("total_runs").cast("bigint").alias("runs"),
        F.count(F.when(is_wicket_ball(), True)).alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
        F.max("logged_at").alias("last_logged_at"),
    )


def start_live_innings_scores(
    balls: DataFrame, output: str, checkpoint: str, available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the table at ``output`` equal to the running innings scores."""
    writer = innings_scores(balls).writeStream.outputMode("update").foreachBatch(_add_version(output))
    return _start(writer, checkpoint, available_now, None, interval)


# --- live match report -----------------------------------------------------------------------


def start_live_match_results(
    balls: DataFrame,
    matches: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    totals_output: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the report at ``output`` current as balls arrive.

    The stream keeps innings totals in its state. Each micro-batch stores the
    totals that changed (at ``totals_output``, by default beside the report),
    reads those of the same matches from a few folders there and decides only
    these matches; the first one also reports
    the records without balls. While balls are arriving a match may lack an
    innings; its rows wait until the innings comes
    (``finish_live_match_results`` applies the strict rule to the final totals).
    """
    spark = matches.sparkSession
    totals_path = totals_output or output.rstrip("/") + "_totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, totals_path, batch_id, split_by="match_id")
        only, records = None, matches
        if batch_id > 0:
            changed = _written_matches(spark, totals_path, batch_id, TOTALS)
            only, records = ("match_id", changed), matches.join(changed, "match_id", "left_semi")
        totals = newest_rows(split_versions(spark, totals_path, TOTALS, only), SCORE_KEYS)
        write_version(report_from_totals(totals, records, strict=False), output, batch_id)

    writer = innings_totals(balls).writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now, None, interval)


def finish_live_match_results(spark: SparkSession, totals_output: str, matches: DataFrame) -> DataFrame:
    """The report from the stored final totals, failing on a match that cannot be decided."""
    totals = newest_rows(split_versions(spark, totals_output, TOTALS), SCORE_KEYS)
    return report_from_totals(totals, matches, strict=True)


# --- silent feeds ------------------------------------------------------------------------------


def start_silent_feed_alerts(
    balls: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = False,
    balls_output: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the table at ``output`` equal to the silences of the feed (``feed_silences``).

    Each micro-batch stores its balls (at ``balls_output``, by default beside
    the alerts) and finds the silences of their matches anew from all balls
    stored of these, so late balls also take back alerts. A replayed batch
    replaces its own balls and alerts. The newest ball of an innings opens a
    silence at once; ``due_alerts`` tells which ones have lasted long enough.
    """
    spark = balls.sparkSession
    balls_path = balls_output or output.rstrip("/") + "_balls"
    schema = balls.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(watched_balls(batch), balls_path, batch_id, split_by="match_id")
        changed = _written_matches(spark, balls_path, batch_id, schema)
        known = split_versions(spark, balls_path, schema, ("match_id", changed)).select(schema.names)
        write_version(feed_silences(known), output, batch_id, removed=changed)

    return _start(balls.writeStream.foreachBatch(write), checkpoint, available_now, None, interval)


def due_alerts(silences: DataFrame, now: F.Column | None = None, minutes: int = SILENT_MINUTES) -> DataFrame:
    """The silences that have lasted more than ``minutes`` at the time ``now`` (by default, the present)."""
    now = F.current_timestamp() if now is None else now
    return silences.where(F.coalesce("resumed_at", now) > F.col("silent_since") + F.make_dt_interval(mins=F.lit(minutes)))


# --- runs per feed-time window ---------------------------------------------------------------


def runs_per_window(balls: DataFrame, width: str = WINDOW) -> DataFrame:
    """Runs and balls per match in tumbling windows of ``logged_at`` (aligned to 00:00 UTC)."""
    return (
        balls.groupBy("match_id", F.window("logged_at", width).alias("w"))
        .agg(F.sum("total_runs").cast("bigint").alias("runs"), F.count(F.lit(1)).alias("balls"))
        .select(
            "match_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "runs",
            "balls",
        )
    )


def start_runs_per_window(
    balls: DataFrame, output: str, checkpoint: str, available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the table at ``output`` equal to the runs per ten-minute window."""
    writer = runs_per_window(balls).writeStream.outputMode("update").foreachBatch(_add_version(output))
    return _start(writer, checkpoint, available_now, None, interval)


# --- de-duplicated ball stream ---------------------------------------------------------------


def row_fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of a canonical JSON encoding of every column of the row.

    Timestamps enter as whole microseconds so no precision is lost; null
    fields are written explicitly. Equal rows share a fingerprint, and two
    different rows share one only with the chance of a SHA-256 collision.
    """
    parts = []
    for name, kind in df.dtypes:
        value = F.unix_micros(F.col(name)) if kind.startswith("timestamp") else F.col(name)
        parts.append(value.alias(name))
    return F.unhex(F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), 256))


def start_dedupe_deliveries(
    balls: DataFrame, output: str, checkpoint: str, available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct ball row once to the Parquet table at ``output``.

    Rows equal in every column to one already passed on are dropped. The
    state store keeps one 32-byte fingerprint per distinct row seen (no
    watermark, so none expire) instead of the whole row.
    """
    fingerprinted = balls.withColumn("_row", row_fingerprint(balls))
    distinct = fingerprinted.dropDuplicates(["_row"]).drop("_row")
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, available_now, None, interval)


# --- match change feed ---------------------------------------------------------------------


def start_match_updates_upsert(
    updates: DataFrame, matches: DataFrame, output: str, checkpoint: str, available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the current match table at ``output`` as changes stream in.

    The state holds the deciding change per match_id (greatest updated_at);
    a change older than the stored one never wins, and repeats are harmless.
    The first micro-batch stores the starting records with its changes, every
    later one only the records of the matches it changed.
    """
    from crease.plans.report_jobs import MATCH_TABLE_COLUMNS, apply_changes

    image = [c for c in MATCH_TABLE_COLUMNS if c != "match_id"]
    latest = updates.groupBy("match_id").agg(F.max(F.struct("updated_at", "op", *image)).alias("_c"))

    def write(batch: DataFrame, batch_id: int) -> None:
        saved = reliable_checkpoint(batch)
        changes = saved.select("match_id", *[F.col(f"_c.{c}").alias(c) for c in ["updated_at", "op", *image]])
        start = matches if batch_id == 0 else matches.where(F.lit(False))
        gone = changes.where("op = 'D'").select("match_id")
        write_version(apply_changes(start, changes), output, batch_id, removed=gone)

    writer = latest.writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, available_now, None, interval)


# --- export files as they arrive -------------------------------------------------------------


def start_ingest_delivery_lines(
    lines: DataFrame, output: str, checkpoint: str, available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Type ball export lines as their files arrive and append them below ``output``.

    Each file arrives whole, so its header (line 1) is in the same micro-batch
    as the rest of it. Every batch is written to ``output/batch=<id>`` with an
    overwrite: a batch replayed after a failure replaces its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        typed = parse_delivery_lines(flag_header_lines(batch))
        typed.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    writer = lines.writeStream.outputMode("append").foreachBatch(write)
    return _start(writer, checkpoint, available_now, None, interval)
