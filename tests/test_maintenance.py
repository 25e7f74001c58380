"""Change feed, incremental report refresh and season-partitioned writes."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from crease.operators.corrections import match_record_history
from crease.operators.outcomes import match_results
from crease.plans.jobs import match_results_incremental
from crease.plans.report_jobs import (
    MATCH_TABLE_COLUMNS,
    merge_match_updates,
    refresh_report,
    write_report_by_season,
)
from crease.sources.versions import current_rows, write_version
from tests.fixtures import MATCH_SCHEMA, ball, deliveries_df, match, matches_df

UPDATE_SCHEMA = "match_id bigint, op string, updated_at timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in MATCH_SCHEMA.fields if f.name != "match_id"
)


def _update(match_id, op, minute, record=None):
    at = dt.datetime(2020, 5, 1, 12, minute)
    image = list(record[1:]) if record else [None] * (len(MATCH_TABLE_COLUMNS) - 1)
    return (match_id, op, at, *image)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_latest_change_wins_whatever_the_arrival_order(spark):
    base = [match(1, "A", "B", "normal", 0, "A", 5, 0), match(1, "A", "B", "normal", 0, "A", 5, 0),
            match(2, "A", "B", "normal", 0, "B", 0, 3), match(3, "A", "B", "normal", 0, "A", 1, 0)]
    fixed = match(1, "A", "B", "normal", 0, "B", 0, 2)
    new = match(9, "A", "B", "no result", 0, None, 0, 0)
    updates = [
        _update(1, "U", 30, fixed),
        _update(1, "D", 10),  # older than the replacement: no effect
        _update(2, "D", 20),
        _update(2, "D", 20),  # repeated change row
        _update(9, "U", 5, new),
    ]
    m = matches_df(spark, base)
    u = spark.createDataFrame(updates, UPDATE_SCHEMA)
    got = _bag(merge_match_updates(m, u))
    assert got == Counter({fixed: 1, match(3, "A", "B", "normal", 0, "A", 1, 0): 1, new: 1})
    shuffled = spark.createDataFrame(list(reversed(updates)), UPDATE_SCHEMA)
    assert _bag(merge_match_updates(m, shuffled)) == got


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/version=*/*")}


def test_refresh_touches_only_changed_matches_and_is_repeatable(spark, scratch_dir):
    balls = [ball(m, i, t, r) for m in (1, 2, 3) for i, t, r in ((1, "A", 10), (2, "B", 8))]
    d = deliveries_df(spark, balls)
    base = matches_df(spark, [match(m, "A", "B", "normal", 0, "A", 2, 0) for m in (1, 2, 3)])
    current = matches_df(spark, [match(1, "A", "B", "normal", 0, "A", 2, 0),
                                 match(2, "A", "B", "tie", 0, None, 0, 0)])  # 2 changed, 3 deleted
    changed = spark.createDataFrame([(2,), (3,)], "match_id bigint")
    path = scratch_dir + "/report"
    write_version(match_results(d, base), path, 0)
    stored = _files(path)
    for version in (1, 1, 2):
        refresh_report(path, version, d, current, changed)
        assert _bag(current_rows(spark, path, ["match_id"])) == _bag(match_results(d, current))
        assert stored.items() <= _files(path).items()
    written = spark.read.parquet(path).where("version > 0")
    assert {r.match_id for r in written.collect()} == {"2", "3"}


def test_deleted_match_without_innings_does_not_stop_the_incremental_report(spark, scratch_dir):
    balls = [ball(1, 1, "A", 10), ball(1, 2, "B", 8), ball(2, 1, "A", 5)]
    records = [match(m, "A", "B", "normal", 0, "A", 2, 0) for m in (1, 2)]  # 2 cannot be decided
    updates = spark.createDataFrame([_update(2, "D", 1)], UPDATE_SCHEMA)
    tables = {"deliveries": deliveries_df(spark, balls), "matches": matches_df(spark, records), "match_updates": updates}
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    report = match_results_incremental(spark, scratch_dir).collect()
    assert [(r.match_id, r.Winning_Team, r.Win_by) for r in report] == [("1", "A", "2 runs")]


def test_season_overwrite_replaces_only_written_seasons(spark, scratch_dir):
    d = deliveries_df(spark, [ball(m, i, t, r) for m in (1, 2) for i, t, r in ((1, "A", 10), (2, "B", 8))])
    m = matches_df(spark, [match(1, "A", "B", "normal", 0, "A", 2, 0, season=2019),
                           match(2, "A", "B", "normal", 0, "A", 2, 0, season=2020)])
    path = scratch_dir + "/by_season"
    write_report_by_season(d, m, path)
    assert sorted(r.season for r in spark.read.parquet(path).collect()) == [2019, 2020]
    m2020 = matches_df(spark, [match(2, "A", "B", "normal", 1, "B", 0, 4, season=2020)])
    write_report_by_season(d, m2020, path)
    back = {r.season: r.Win_by for r in spark.read.parquet(path).collect()}
    assert back == {2019: "2 runs", 2020: "4 wickets"}
    assert spark.read.parquet(path).where(F.col("season") == 2019).count() == 1


def test_current_match_table_rerun_writes_the_same_rows(spark, sf001, scratch_dir):
    from crease.plans.report_jobs import write_current_matches
    from crease.tables import load

    m, u = load(spark, sf001, "matches"), load(spark, sf001, "match_updates")
    path = scratch_dir + "/current"
    write_current_matches(m, u, path)
    first = _bag(spark.read.parquet(path))
    write_current_matches(m, u, path + "_again")
    assert _bag(spark.read.parquet(path + "_again")) == first
    assert first == _bag(merge_match_updates(m, u))


def test_history_of_match_records(spark):
    at = lambda minute: dt.datetime(2020, 5, 1, 12, minute)
    first, second = match(1, "A", "B", "normal", 0, "A", 5, 0), match(1, "A", "B", "normal", 0, "B", 0, 2)
    new = match(9, "A", "B", "no result", 0, None, 0, 0)
    updates = [_update(1, "U", 30, first), _update(1, "D", 20), _update(1, "U", 10, second), _update(1, "U", 10, second), _update(9, "U", 5, new)]
    m, u = matches_df(spark, [first, first]), spark.createDataFrame(updates, UPDATE_SCHEMA)
    history = match_record_history(m, u)
    assert _bag(history) == Counter(
        [(*first, None, at(10)), (*second, at(10), at(20)), (*first, at(30), None), (*new, at(5), None)]
    )
    current = history.where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert _bag(current) == _bag(merge_match_updates(m, u).distinct())
