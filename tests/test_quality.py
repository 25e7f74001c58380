"""Quality jobs on small hand-made rows, odd cases included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from crease.operators.match_records import team_form
from crease.operators.progress import chase_tracker, partnerships
from crease.operators.quality import (
    dedupe_deliveries,
    normalize_team_names,
    unknown_team_names,
    validate_deliveries,
)
from tests.fixtures import T0, ball, deliveries_df, match, matches_df


def test_dedupe_keeps_latest_version_and_treats_null_players_as_equal(spark):
    later = T0 + dt.timedelta(hours=2)
    rows = [
        ball(1, 1, "A", 1, number=1),
        ball(1, 1, "A", 1, number=1),  # exact repeat
        ball(1, 1, "A", 4, number=1, logged_at=later),  # correction of the same ball
        ball(1, 1, "A", 2, number=2, non_striker=None),
        ball(1, 1, "A", 3, number=2, non_striker=None, logged_at=later),
        ball(1, 1, "A", 6, number=3, logged_at=later),
        ball(1, 1, "A", 0, number=3, logged_at=later),  # two versions at the same latest time
    ]
    got = sorted((r.ball, r.total_runs) for r in dedupe_deliveries(deliveries_df(spark, rows)).collect())
    assert got == [(1, 4), (2, 3), (3, 0), (3, 6)]


def test_team_names_compare_trimmed_collapsed_and_case_folded(spark):
    # team names and aliases are invented for the test
    aliases = spark.createDataFrame(
        [("Harbor Hawks", "Harbor Hawks", "HH"), ("Port Hawks", "Harbor Hawks", "HH"), ("HH", "Harbor Hawks", "HH")],
        "alias string, team_name string, short_code string",
    )
    d = deliveries_df(spark, [ball(1, 1, " harbor  HAWKS ", 1, bowling_team="Port Hawks"),
                              ball(1, 1, "Harbour Hawks", 1, bowling_team="")])
    m = matches_df(spark, [match(1, "hh", "Unknown XI", "normal", 0, None, 1, 0)])
    got = {r.raw_name: r.team_name for r in normalize_team_names(d, m, aliases).collect()}
    assert got == {
        " harbor  HAWKS ": "Harbor Hawks",
        "Port Hawks": "Harbor Hawks",
        "hh": "Harbor Hawks",
        "Harbour Hawks": None,
        "Unknown XI": None,
        "": None,
    }
    unknown = {r.raw_name: r.occurrences for r in unknown_team_names(d, m, aliases).collect()}
    assert unknown == {"Harbour Hawks": 1, "Unknown XI": 1}


def test_validation_rules_one_row_per_broken_rule(spark):
    rows = [
        ball(1, 1, "A", 4),
        ball(1, 5, "A", 1),  # inning outside 1 to 4
        ball(2, 1, "A", 1),  # no match record
        ball(1, 3, "A", 1)[:9] + (0,) + ball(1, 3, "A", 1)[10:],  # super-over inning without the flag
        ball(1, 1, "A", 2)[:16] + (5,) + ball(1, 1, "A", 2)[17:],  # extras do not add up, nor does the total
    ]
    m = matches_df(spark, [match(1, "A", "B", "normal", 0, "A", 1, 0)])
    got = Counter((r.match_id, r.inning, r.rule) for r in validate_deliveries(deliveries_df(spark, rows), m).collect())
    assert got == Counter({
        (1, 5, "inning_range"): 1,
        (2, 1, "unknown_match"): 1,
        (1, 3, "super_over_flag"): 1,
        (1, 1, "extras_sum"): 1,
        (1, 1, "total_sum"): 1,
    })


def test_partnerships_and_chase_with_simultaneous_balls(spark):
    rows = [
        ball(1, 1, "A", 100, number=1),
        ball(1, 2, "B", 1, number=1, over=1),
        ball(1, 2, "B", 2, "caught", number=2, over=1),
        ball(1, 2, "B", 3, number=2, over=1),  # same instant as the wicket ball
        ball(1, 2, "B", 4, number=3, over=1, wide=1),
        ball(1, 2, "B", 6, "bowled", number=1, over=2),
        ball(1, 2, "B", 1, number=2, over=2),
    ]
    d = deliveries_df(spark, rows)
    for limit in (1, 1000):  # 1 forces every innings through the blocked path
        parts = sorted((r.inning, r.partnership, r.runs, r.balls, r.ended_by_wicket)
                       for r in partnerships(d, blocks=3, max_group_rows=limit).collect())
        assert parts == [(1, 1, 100, 1, False), (2, 1, 6, 3, True), (2, 2, 10, 2, True), (2, 3, 1, 1, False)]
        chase = sorted((r.over, r.ball, r.runs_so_far, r.runs_needed, r.legal_balls_left)
                       for r in chase_tracker(d, blocks=3, max_group_rows=limit).collect())
        assert chase == [(1, 1, 1, 100, 119), (1, 2, 6, 95, 117), (1, 2, 6, 95, 117), (1, 3, 10, 91, 117),
                         (2, 1, 16, 85, 116), (2, 2, 17, 84, 115)]


def test_team_form_counts_previous_five_decided_matches(spark):
    rows = []
    for i in range(1, 9):
        winner = "A" if i % 2 else "B"
        rows.append(match(i, "A", "B", "normal", 0, winner, 1, 0, date=dt.date(2020, 4, i)))
    rows.append(match(20, "A", "B", "No Result ", 0, None, 0, 0, date=dt.date(2020, 4, 3)))
    rows.append(match(5, "A", "B", "normal", 0, "A", 1, 0, venue="Ground ", date=dt.date(2020, 4, 5)))
    for limit in (2, 1000):  # 2 sends both teams through the blocked path
        form = {(r.team, r.match_id): (r.prior_matches, r.prior_wins)
                for r in team_form(matches_df(spark, rows), blocks=3, max_group_rows=limit).collect()}
        assert 20 not in {m for _, m in form}
        assert form[("A", 1)] == (0, 0)
        assert form[("A", 6)] == (5, 3)
        assert form[("B", 8)] == (5, 2)
        assert len(form) == 16


def test_validated_balls_split_into_clean_and_quarantine_tables(spark, sf001, scratch_dir):
    from crease.operators.quality import write_validated_deliveries
    from crease.tables import load

    d, m = load(spark, sf001, "deliveries"), load(spark, sf001, "matches")
    write_validated_deliveries(d, m, scratch_dir + "/clean", scratch_dir + "/quarantine")
    clean = spark.read.parquet(scratch_dir + "/clean")
    quarantine = spark.read.parquet(scratch_dir + "/quarantine")
    assert clean.columns == d.columns
    assert quarantine.columns == [*d.columns, "rule"]
    from pyspark.sql import functions as F

    from crease.operators.quality import delivery_rule_checks

    checked = delivery_rule_checks(d, m)
    breaking = checked.where(F.size("broken") > 0).count()
    assert breaking > 0
    assert clean.count() == d.count() - breaking
    assert quarantine.count() == checked.agg(F.sum(F.size("broken"))).first()[0]
    assert quarantine.count() == validate_deliveries(d, m).count()


def test_innings_totals_sql_registers_one_view_per_inning(spark, sf001):
    from crease.operators.innings import innings_totals, innings_totals_sql
    from crease.tables import load

    d = load(spark, sf001, "deliveries")
    got = innings_totals_sql(spark, d, prefix="check_")
    views = {t.name for t in spark.catalog.listTables() if t.isTemporary}
    assert {"check_inning_1", "check_inning_2", "check_inning_3", "check_inning_4"} <= views
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, innings_totals(d).collect()))
