"""Streaming jobs end equal to their batch versions, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from crease.operators import silences
from crease.operators.outcomes import match_results
from crease.operators.quality import dedupe_deliveries
from crease.operators.silences import feed_silences, watched_balls
from crease.plans.report_jobs import merge_match_updates
from crease.sources.lines import load_delivery_lines
from crease.sources.versions import current_rows
from crease.streaming import live
from crease.tables import load
from tests.fixtures import T0, ball, deliveries_df, matches_df


def _split_into_files(df, folder, parts, key):
    """Write ``df`` as ``parts`` Parquet files so a stream sees several arrivals."""
    df.withColumn("_part", F.abs(F.hash(key)) % parts).repartition(parts, "_part").drop("_part").write.parquet(folder)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _run_in_two_halves(start, source_folder, schema, spark, checkpoint, output):
    first = live.read_stream(spark, source_folder, schema, files_per_trigger=1)
    q = start(first, output, checkpoint)
    q.processAllAvailable()
    q.stop()
    again = live.read_stream(spark, source_folder, schema, files_per_trigger=2)
    q = start(again, output, checkpoint)
    q.processAllAvailable()
    q.stop()


def test_live_report_survives_restart_and_equals_batch(spark, sf001, scratch_dir):
    balls = load(spark, sf001, "deliveries")
    matches = load(spark, sf001, "matches")
    src = os.path.join(scratch_dir, "balls")
    _split_into_files(balls, src, 4, "logged_at")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    totals = os.path.join(scratch_dir, "totals")

    def start(stream, o, c):
        return live.start_live_match_results(stream, matches, o, c, totals_output=totals)

    _run_in_two_halves(start, src, balls.schema, spark, ckpt, out)
    want = _bag(match_results(balls, matches))
    assert _bag(current_rows(spark, out, live.MATCH_KEYS)) == want
    assert _bag(live.finish_live_match_results(spark, totals, matches)) == want


def test_dedupe_stream_restart(spark, sf001, scratch_dir):
    balls = load(spark, sf001, "deliveries")
    src = os.path.join(scratch_dir, "balls")
    _split_into_files(balls, src, 3, "match_id")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_halves(live.start_dedupe_deliveries, src, balls.schema, spark, ckpt, out)
    got = _bag(spark.read.parquet(out).select(*balls.columns))
    assert got == _bag(balls.distinct())
    assert sum(got.values()) == balls.distinct().count()
    # the current-version table is a subset of the distinct rows
    assert dedupe_deliveries(balls).exceptAll(balls.distinct()).count() == 0


def test_upsert_stream_equals_merge(spark, sf001, scratch_dir):
    updates = load(spark, sf001, "match_updates")
    matches = load(spark, sf001, "matches")
    src = os.path.join(scratch_dir, "updates")
    _split_into_files(updates, src, 3, "updated_at")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")

    def start(stream, o, c):
        return live.start_match_updates_upsert(stream, matches, o, c)

    _run_in_two_halves(start, src, updates.schema, spark, ckpt, out)
    assert _bag(current_rows(spark, out, live.MATCH_KEYS)) == _bag(merge_match_updates(matches, updates))
    # later batches hold the matches they changed and no others
    later = spark.read.parquet(out).where("version > 0").select("match_id")
    assert later.count() > 0
    assert later.join(updates, "match_id", "left_anti").count() == 0


def test_ingest_lines_once_across_restart(spark, sf001, scratch_dir):
    lines = load(spark, sf001, "delivery_lines")
    src = os.path.join(scratch_dir, "lines")
    lines.repartition("file_name").write.partitionBy("file_name").parquet(src + "_by_file")
    # one Parquet file per export file, so each file arrives whole
    for i, name in enumerate(sorted(r.file_name for r in lines.select("file_name").distinct().collect())):
        lines.where(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(src)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_halves(live.start_ingest_delivery_lines, src, lines.schema, spark, ckpt, out)
    got = _bag(spark.read.parquet(out).drop("batch"))
    assert got == _bag(load_delivery_lines(lines))


def test_runs_per_window_and_scores_equal_batch(spark, sf001, scratch_dir):
    balls = load(spark, sf001, "deliveries")
    src = os.path.join(scratch_dir, "balls")
    _split_into_files(balls, src, 2, "match_id")
    for start, keys, batch in (
        (live.start_runs_per_window, live.WINDOW_KEYS, live.runs_per_window(balls)),
        (live.start_live_innings_scores, live.SCORE_KEYS, live.innings_scores(balls)),
    ):
        out = os.path.join(scratch_dir, f"out-{start.__name__}")
        ckpt = os.path.join(scratch_dir, f"ckpt-{start.__name__}")
        _run_in_two_halves(start, src, balls.schema, spark, ckpt, out)
        assert _bag(current_rows(spark, out, keys)) == _bag(batch)


def test_silent_feed_alerts_survive_restart_and_late_balls(spark, sf0001, scratch_dir):
    balls = load(spark, sf0001, "deliveries")
    src = os.path.join(scratch_dir, "balls")
    # every file has balls of all matches, so later ones take back silences found before
    _split_into_files(balls, src, 3, "logged_at")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    _run_in_two_halves(live.start_silent_feed_alerts, src, balls.schema, spark, ckpt, out)
    want = _bag(feed_silences(balls))
    assert want and _bag(current_rows(spark, out, live.MATCH_KEYS)) == want


def test_silences_of_a_small_innings(spark):
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    rows = [
        ball(1, 1, "A", 4, number=1, logged_at=at(0)),
        ball(1, 1, "A", 1, number=2, logged_at=at(10)),  # exactly ten minutes later
        ball(1, 1, "A", 1, " ", number=3, logged_at=at(21)),
        ball(1, 2, "B", 5, number=1, logged_at=at(30)),
        ball(1, 2, "B", 4, number=2, logged_at=at(45)),  # passes the six runs
        ball(1, 2, "B", 0, number=2, logged_at=at(60)),  # sent again: it was no run
        ball(0, 1, "A", 4, logged_at=at(0)),
    ]
    found = feed_silences(deliveries_df(spark, rows + rows[:2]))
    want = {(1, 1, at(10), at(21), 2, 0), (1, 1, at(21), None, 3, 1), (1, 2, at(30), at(45), 1, 0), (1, 2, at(60), None, 2, 0)}
    assert _bag(found) == Counter(want)
    due = live.due_alerts(found, F.lit(at(65)))
    assert _bag(due) == Counter(row for row in want if row[2] != at(60))
    assert feed_silences(deliveries_df(spark, [])).count() == 0


def test_silences_of_many_balls_are_found_in_many_tasks(spark, sf0001, monkeypatch):
    balls = load(spark, sf0001, "deliveries")
    want, few = _bag(feed_silences(balls)), feed_silences(balls).rdd.getNumPartitions()
    monkeypatch.setattr(silences, "BALLS_PER_TASK", watched_balls(balls).count() // 20)
    found = feed_silences(balls)
    assert few == 1 and found.rdd.getNumPartitions() >= 20
    assert _bag(found) == want


def test_streams_of_empty_tables(spark, scratch_dir):
    src = os.path.join(scratch_dir, "balls")
    deliveries_df(spark, []).write.parquet(src)
    stream = live.read_stream(spark, src, deliveries_df(spark, []).schema)
    out = os.path.join(scratch_dir, "alerts")
    live.start_silent_feed_alerts(stream, out, os.path.join(scratch_dir, "c1"), available_now=True).awaitTermination()
    assert current_rows(spark, out, live.MATCH_KEYS).count() == 0
    totals = os.path.join(scratch_dir, "totals")
    matches = matches_df(spark, [])
    live.start_live_match_results(
        stream, matches, os.path.join(scratch_dir, "report"), os.path.join(scratch_dir, "c2"), available_now=True, totals_output=totals
    ).awaitTermination()
    assert live.finish_live_match_results(spark, totals, matches).count() == 0


def test_row_fingerprint_separates_near_rows(spark):
    rows = [
        (1, "a", None, dt.datetime(2020, 1, 1, 0, 0, 0, 1)),
        (1, "a", None, dt.datetime(2020, 1, 1, 0, 0, 0, 1)),
        (1, "a", "", dt.datetime(2020, 1, 1, 0, 0, 0, 1)),
        (1, "a", None, dt.datetime(2020, 1, 1, 0, 0, 0, 2)),  # one microsecond later
        (1, None, "a", dt.datetime(2020, 1, 1, 0, 0, 0, 1)),
    ]
    df = spark.createDataFrame(rows, "k int, a string, b string, t timestamp")
    prints = [r[0] for r in df.select(live.row_fingerprint(df)).collect()]
    assert prints[0] == prints[1]
    assert len(set(prints)) == 4


def test_interval_trigger_keeps_running_until_stopped(spark, sf001, scratch_dir):
    balls = load(spark, sf001, "deliveries")
    src = os.path.join(scratch_dir, "balls")
    _split_into_files(balls, src, 2, "match_id")
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    stream = live.read_stream(spark, src, balls.schema)
    q = live.start_live_innings_scores(stream, out, ckpt, interval="1 second")
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    assert _bag(current_rows(spark, out, live.SCORE_KEYS)) == _bag(live.innings_scores(balls))
