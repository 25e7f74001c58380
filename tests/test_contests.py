"""Season ratings, adjusted ratings, bowling pairs and the ball history against plain versions of their rules."""

from __future__ import annotations

import csv
import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from crease.operators.contests import bowling_partnership_pressure, opponent_adjusted_ratings
from crease.operators.history import ball_history
from crease.operators.match_records import team_elo_ratings, team_elo_ratings_by_season
from crease.operators.quality import dedupe_deliveries
from crease.plans import jobs
from crease.tables import load
from tests.compare import rows_of_spark
from tests.fixtures import T0, ball, deliveries_df, match, matches_df


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_season_ratings_equal_a_replay_of_each_season_alone(spark, folder):
    matches = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "matches")
    found = {(r.season, r.team): (round(r.rating, 6), r.matches) for r in team_elo_ratings_by_season(matches).collect()}
    seasons = {season for season, _ in found}
    assert len(seasons) > 1
    for season in sorted(seasons)[:3]:
        alone = team_elo_ratings(matches.where(f"season = {season}")).collect()
        assert {(season, r.team): (round(r.rating, 6), r.matches) for r in alone} == {k: v for k, v in found.items() if k[0] == season}


def test_season_ratings_of_no_matches(spark):
    assert team_elo_ratings_by_season(matches_df(spark, [])).count() == 0


def test_adjusted_ratings_solve_the_ridge_regression(spark, sf0001):
    deliveries = load(spark, sf0001, "deliveries")
    rows = deliveries.where("wide_runs = 0").select("batsman", "bowler", "batsman_runs").toPandas()
    bat, batters = rows["batsman"].factorize()
    bowl, bowlers = rows["bowler"].factorize()
    design = np.zeros((len(rows), 1 + len(batters) + len(bowlers)))
    design[:, 0] = 1
    design[np.arange(len(rows)), 1 + bat] = 1
    design[np.arange(len(rows)), 1 + len(batters) + bowl] = 1
    penalty = np.diag([0.0] + [100.0] * (design.shape[1] - 1))
    solution = np.linalg.solve(design.T @ design + penalty, design.T @ rows["batsman_runs"].to_numpy())
    players = [("bat", p) for p in batters] + [("bowl", p) for p in bowlers]
    expected = dict(zip(players, solution[0] + solution[1:], strict=True))
    found = {(r.role, r.player): r.adjusted_runs for r in opponent_adjusted_ratings(deliveries).collect()}
    assert found == pytest.approx(expected, abs=1e-8)


def test_adjusted_ratings_of_no_balls(spark):
    assert opponent_adjusted_ratings(deliveries_df(spark, [])).count() == 0


def plain_pairs(rows):
    """The pairs of bowlers, one innings and one pair after another."""
    innings = defaultdict(lambda: defaultdict(list))
    for r in rows:
        innings[r.match_id, r.inning][r.over].append(r)
    out = {}
    for key, overs in innings.items():
        names = {o: {r.bowler for r in rows} for o, rows in overs.items()}
        pairs = {tuple(sorted((a, b))) for o in names for a in names[o] for b in names.get(o + 1, ()) if a != b}
        for x, y in pairs:
            linked = [o for o in sorted(names) if o + 1 in names and ((x in names[o] and y in names[o + 1]) or (y in names[o] and x in names[o + 1]))]
            spells = []
            for o in linked:
                if spells and spells[-1][-1] == o:
                    spells[-1].append(o + 1)
                else:
                    spells.append([o, o + 1])
            total, streaks, wickets = [sum(map(len, spells)), 0, 0], [], defaultdict(int)
            for spell in spells:
                run = 0
                for o in spell:
                    balls = defaultdict(list)
                    for r in overs[o]:
                        if r.bowler in (x, y):
                            balls[r.ball].append(r)
                    for _, same in sorted(balls.items()):
                        dot = all(r.wide_runs == r.noball_runs == r.total_runs == 0 for r in same)
                        total[1] += 1
                        total[2] += dot
                        wickets[o] += any(r.dismissal_kind for r in same)
                        if not dot:
                            streaks.append(run)
                        run = run + 1 if dot else 0
                streaks.append(run)
            clusters = sum(wickets[o] + wickets[o + 1] >= 2 for o in linked)
            out[(*key, x, y)] = (*total, sum(s >= 2 for s in streaks), max(streaks), sum(wickets.values()), clusters)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bowling_pairs_equal_a_plain_version(spark, folder):
    deliveries = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "deliveries").where("match_id % 3 = 0")
    found = {tuple(r[:4]): tuple(r[4:]) for r in bowling_partnership_pressure(deliveries).collect()}
    assert found == plain_pairs(dedupe_deliveries(deliveries).collect())


def test_spells_of_a_pair_are_counted_apart(spark):
    # Ann and Bea bowl overs 1 and 2, then 3 and 4, but the same one bowls overs 2 and 3
    rows = [ball(1, 1, "Reds", 0, "bowled", over=over, bowler=name) for over, name in ((1, "Ann"), (2, "Bea"), (3, "Bea"), (4, "Ann"))]
    found = bowling_partnership_pressure(deliveries_df(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(1, 1, "Ann", "Bea", 4, 4, 4, 2, 2, 4, 2)]


def test_balls_with_unknown_runs_neither_make_nor_end_a_streak(spark):
    # over 1 is Ann's, over 2 is shared: both report its ball 1, one of them with a run
    places = [(1, 1, "Ann", 0), (1, 2, "Ann", None), (1, 3, "Ann", 0), (2, 1, "Ann", 1), (2, 1, "Bea", 0), (2, 2, "Bea", 0), (2, None, "Bea", 0)]
    rows = [ball(1, 1, "Reds", runs, over=over, number=number, bowler=name, batsman_runs=0) for over, number, name, runs in places]
    found = bowling_partnership_pressure(deliveries_df(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(1, 1, "Ann", "Bea", 2, 6, 4, 1, 3, 0, 0)]


HEADER = "id,inning,batting,bowling,over,ball,batsman,non_striker,bowler,so,w,b,lb,nb,p,runs,extra,total,out,kind,fielder"


def export_line(runs="4", fielder="", match_id="9"):
    return f"{match_id},1,reds ,Blues,1,1,Ann,,Bob,0,0,0,0,0,0,{runs},0,{runs},,,{fielder}"


def history_of(spark, lines, balls=()):
    names = spark.createDataFrame([("Reds", "Red Club", "RC")], "alias string, team_name string, short_code string")
    exported = [("a.csv", at, line) for at, line in enumerate([HEADER, *lines], 1)]
    records = [("m.csv", 1, "id,season"), ("m.csv", 2, "9,2019"), ("m.csv", 3, "9,2018")]
    schema = "file_name string, line_no bigint, line string"
    matches = matches_df(spark, [match(1, "Reds", "Blues", "normal", 0, "Reds", 1, 0)])
    return ball_history(
        deliveries_df(spark, balls), spark.createDataFrame(exported, schema), matches, spark.createDataFrame(records, schema), names
    )


def test_history_keeps_the_current_version_of_each_ball(spark):
    # made-up balls: one sent again with other runs, one repeated in the export with a quoted comma
    late = T0 + dt.timedelta(hours=1)
    balls = [ball(1, 1, "REDS", 1), ball(1, 1, "REDS", 2, logged_at=late), ball(0, 1, "Greens ", 3)]
    found = history_of(spark, [export_line("4"), export_line("6", '"sub (Lee, Kim)"') + ",v2\r", HEADER], balls).collect()
    short = {(r.source, r.season, r.match_id, r.batting_team, r.total_runs, r.fielder, r.non_striker) for r in found}
    assert short == {
        ("feed", 2020, 1, "Red Club", 2, None, "C. Other"), ("feed", None, 0, "Greens", 3, None, "C. Other"),
        ("export", 2018, 9, "Red Club", 6, "sub (Lee, Kim)", None),
    }
    assert len(found) == 3


@pytest.mark.parametrize("line", [export_line("4x"), export_line(match_id=""), "9,1,Reds"])
def test_history_fails_on_a_malformed_integer(spark, line):
    with pytest.raises(Exception, match="bad integer"):
        history_of(spark, [line]).collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_written_history_holds_every_exported_ball(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = jobs.ball_history(spark, path)
    lines = {(r.file_name, r.line_no): r.line for r in load(spark, path, "delivery_lines").collect()}
    last = {}
    for (file, number), line in sorted(lines.items()):
        if line != lines[file, 1]:
            f = [value or None for value in next(csv.reader([line.removesuffix("\r")]))]
            last[file, f[0], f[1], *f[4:9]] = (int(f[0]), int(f[17]), *f[18:21])
    columns = ["match_id", "total_runs", "player_dismissed", "dismissal_kind", "fielder"]
    assert sorted(map(repr, last.values())) == sorted(repr(tuple(r)) for r in found.where("source = 'export'").select(columns).collect())
    feed = found.where("source = 'feed'")
    assert sum(rows_of_spark(feed.select("match_id")).values()) <= dedupe_deliveries(load(spark, path, "deliveries")).count()
    assert feed.where("season IS NULL AND match_id != 0").join(load(spark, path, "matches"), "match_id").count() == 0
