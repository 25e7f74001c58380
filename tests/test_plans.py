"""Physical plans: the report reads the balls once, stays in the JVM and pushes its filter down."""

from __future__ import annotations

import re

from crease.operators import scorecards
from crease.operators.contests import bowling_partnership_pressure
from crease.operators.corrections import results_changed_by_corrections
from crease.operators.history import ball_history
from crease.operators.outcomes import match_results, report_from_totals
from crease.operators.progress import chase_tracker
from crease.operators.quality import dedupe_deliveries
from crease.operators.scorecards import match_scorecards
from crease.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_balls_once_without_python(spark, sf001):
    d, m = load(spark, sf001, "deliveries"), load(spark, sf001, "matches")
    plan = _plan(match_results(d, m))
    assert plan.count("deliveries.parquet") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "PushedFilters: [In(inning, [1,2,3,4])" in plan or "In(inning" in plan


def test_report_reads_only_the_columns_it_needs(spark, sf001):
    d, m = load(spark, sf001, "deliveries"), load(spark, sf001, "matches")
    plan = _plan(match_results(d, m))
    scan = next(line for line in plan.splitlines() if "deliveries.parquet" in line)
    for unused in ("bowler", "batsman_runs", "logged_at", "fielder"):
        assert unused not in scan


def test_report_over_bucketed_inputs_needs_no_shuffle(spark, sf001, scratch_dir):
    from collections import Counter

    from crease.plans.report_jobs import write_bucketed_inputs

    d, m = load(spark, sf001, "deliveries"), load(spark, sf001, "matches")
    totals, records = write_bucketed_inputs(d, m, "bucket_test_", 8, scratch_dir)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = report_from_totals(spark.table(totals), spark.table(records))
        assert "Exchange" not in _plan(report)
        assert Counter(map(tuple, report.collect())) == Counter(map(tuple, match_results(d, m).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_chases_read_and_shuffle_the_balls_once(spark, sf001):
    plan = _plan(chase_tracker(load(spark, sf001, "deliveries")))
    assert plan.count("deliveries.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_current_balls_are_found_in_one_shuffle(spark, sf0001):
    plan = _plan(dedupe_deliveries(load(spark, sf0001, "deliveries")))
    assert plan.count("deliveries.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_history_shuffles_each_source_once(spark, sf0001):
    names = ("deliveries", "delivery_lines", "matches", "match_lines", "team_names")
    plan = _plan(ball_history(*[load(spark, sf0001, name) for name in names]))
    assert plan.count("Exchange rangepartitioning") == 2
    assert "Exchange hashpartitioning" not in plan


def test_both_reports_of_corrections_share_one_shuffle_of_the_balls(spark, sf0001):
    changed = results_changed_by_corrections(*[load(spark, sf0001, name) for name in ("deliveries", "matches", "team_names")])
    changed.collect()
    assert _plan(changed).split("Initial Plan")[0].count("deliveries.parquet") == 1


def test_scorecards_are_made_from_saved_balls(spark, sf0001):
    cards = match_scorecards(load(spark, sf0001, "deliveries"), load(spark, sf0001, "team_names"))
    assert {"scorecard_balls" in file for file in cards.inputFiles()} == {True}


def test_balls_of_scorecards_are_dealt_by_their_number(spark, sf0001, monkeypatch):
    balls = load(spark, sf0001, "deliveries")
    monkeypatch.setattr(scorecards, "BALLS_PER_TASK", balls.where("match_id != 0").count() // 20)
    cards = match_scorecards(balls, load(spark, sf0001, "team_names"))
    # more than the session's 8 shuffle partitions; a part without an innings leaves no file
    assert len(set(cards.inputFiles())) > 8


def test_bowling_pairs_are_made_of_overs_not_balls(spark, sf0001):
    plan = _plan(bowling_partnership_pressure(load(spark, sf0001, "deliveries")))
    grouped = re.findall(r"Aggregate\(keys=\[([^\]]*bowler_2[^\]]*)\]", plan)
    assert grouped and not [keys for keys in grouped if "ball#" in keys]
