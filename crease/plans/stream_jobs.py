"""Streaming jobs run over a data folder until every file present has been processed.

Each job streams one table of the folder (``<table>.parquet`` files), runs
with an ``availableNow`` trigger, and returns the table it maintains, read
back. Checkpoints and outputs go to fresh folders below the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.sources.versions import current_rows
from crease.streaming import live
from crease.tables import is_folder, load, scratch_path, table_path


def _stream_of(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = load(spark, folder, table).schema
    path = table_path(folder, table)
    if is_folder(spark, path):
        return live.read_stream(spark, path, schema)
    return live.read_stream(spark, folder, schema, source_glob=f"{table}.parquet")


def _run(spark: SparkSession, start, name: str, keys: list[str] | None = None) -> DataFrame:
    output = scratch_path(spark, f"{name}-out")
    checkpoint = scratch_path(spark, f"{name}-checkpoint")
    query = start(output, checkpoint)
    query.awaitTermination()
    return current_rows(spark, output, keys) if keys else spark.read.parquet(output)


def live_innings_scores_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running innings scores from the ball stream."""
    balls = _stream_of(spark, folder, "deliveries")
    return _run(spark, lambda o, c: live.start_live_innings_scores(balls, o, c, available_now=True), "innings_scores", live.SCORE_KEYS)


def live_match_results_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The match report kept current from the ball stream, checked strictly once all balls are in."""
    balls = _stream_of(spark, folder, "deliveries")
    matches = load(spark, folder, "matches")
    totals = scratch_path(spark, "live_report-totals")
    _run(
        spark,
        lambda o, c: live.start_live_match_results(balls, matches, o, c, available_now=True, totals_output=totals),
        "live_report",
        live.MATCH_KEYS,
    )
    return live.finish_live_match_results(spark, totals, matches)


def silent_feed_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for unfinished innings whose feed fell silent for more than ten minutes, from the ball stream."""
    balls = _stream_of(spark, folder, "deliveries")
    alerts = _run(spark, lambda o, c: live.start_silent_feed_alerts(balls, o, c, available_now=True), "silent_feed", live.MATCH_KEYS)
    return live.due_alerts(alerts)


def runs_per_window_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Runs and balls per match and ten-minute window of feed time."""
    balls = _stream_of(spark, folder, "deliveries")
    return _run(spark, lambda o, c: live.start_runs_per_window(balls, o, c, available_now=True), "runs_per_window", live.WINDOW_KEYS)


def dedupe_deliveries_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct ball row once, from the ball stream."""
    balls = _stream_of(spark, folder, "deliveries")
    return _run(spark, lambda o, c: live.start_dedupe_deliveries(balls, o, c, available_now=True), "dedupe")


def match_updates_upsert_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current match table maintained from the change-feed stream."""
    updates = _stream_of(spark, folder, "match_updates")
    matches = load(spark, folder, "matches")
    return _run(
        spark,
        lambda o, c: live.start_match_updates_upsert(updates, matches, o, c, available_now=True),
        "match_upserts",
        live.MATCH_KEYS,
    )


def ingest_delivery_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ball rows ingested from the export lines as they arrive."""
    lines = _stream_of(spark, folder, "delivery_lines")
    out = _run(spark, lambda o, c: live.start_ingest_delivery_lines(lines, o, c, available_now=True), "ingest")
    return out.drop("batch")
