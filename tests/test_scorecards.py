"""Scorecards and pre-match features against plain versions of their rules and small matches worked by hand."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from crease.operators.corrections import feed_balls
from crease.operators.features import pre_match_features
from crease.operators.quality import spelling_map
from crease.operators.scorecards import match_scorecards
from crease.plans import jobs
from crease.tables import load
from tests.fixtures import T0, ball, deliveries_df, match, matches_df

BOWLERS_OWN = {"caught", "bowled", "lbw", "stumped", "caught and bowled", "hit wicket"}


def nulls_first(*values):
    return tuple((v is not None, v) for v in values)


def plain_scorecards(balls):
    """One innings after another, straight from the rules."""
    innings = defaultdict(list)
    for b in balls:
        innings[b.match_id, b.inning].append(b)
    for key, rows in innings.items():
        teams = Counter(b.batting_team for b in rows)
        team = min(teams, key=lambda t: (-teams[t], nulls_first(t)))
        outs = sorted((b for b in rows if b.dismissal_kind is not None), key=lambda b: nulls_first(b.over, b.ball, b.dismissal_kind, b.fielder, b.bowler))
        batting, bowling = [], []
        for name in {b.batsman for b in rows}:
            own = [b for b in rows if b.batsman == name]
            out = next(((b.dismissal_kind, b.fielder, b.bowler) for b in outs if name is not None and b.player_dismissed == name), (None, None, None))
            runs = [b.batsman_runs for b in own]
            card = (name, sum(runs), sum(b.wide_runs == 0 for b in own), runs.count(4), runs.count(6), *out)
            batting.append((min((b.over, b.ball) for b in own), nulls_first(name), card))
        for name in {b.bowler for b in rows}:
            own = [b for b in rows if b.bowler == name]
            legal = sum(b.wide_runs == 0 and b.noball_runs == 0 for b in own)
            conceded = sum(b.total_runs - b.bye_runs - b.legbye_runs - b.penalty_runs for b in own)
            wickets = sum((b.dismissal_kind or "").strip(" ").lower() in BOWLERS_OWN for b in own)
            bowling.append((min((b.over, b.ball) for b in own), nulls_first(name), (name, legal, conceded, wickets)))
        fallen = sorted(outs, key=lambda b: (b.over, b.ball, nulls_first(b.player_dismissed)))
        total = lambda w: sum(b.total_runs for b in rows if (b.over, b.ball) <= (w.over, w.ball))
        yield (
            *key, team, sum(b.total_runs for b in rows), len(outs), sum(b.extra_runs for b in rows),
            [card for *_, card in sorted(batting, key=lambda e: e[:2])],
            [card for *_, card in sorted(bowling, key=lambda e: e[:2])],
            [(i, total(w), w.over, w.ball, w.player_dismissed) for i, w in enumerate(fallen, 1)],
        )


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_scorecards_equal_a_plain_version(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    deliveries, names = load(spark, folder, "deliveries"), load(spark, folder, "team_names")
    balls = feed_balls(deliveries.where("match_id != 0"), spelling_map(deliveries, ["batting_team", "bowling_team"], names)).collect()
    plain = lambda row: tuple([tuple(e) for e in v] if isinstance(v, list) else v for v in row)
    key = lambda row: row[:2]
    assert sorted(map(plain, jobs.match_scorecards(spark, folder).collect()), key=key) == sorted(plain_scorecards(balls), key=key)


def test_scorecard_of_a_small_innings(spark):
    rows = [
        ball(1, 1, "lions ", 4, number=1, batsman="Ann"),
        ball(1, 1, "Lions", 1, number=2, batsman="Ann", wide=1, batsman_runs=0),
        ball(1, 1, "Lions", 0, "caught", number=3, batsman="Ann", dismissed="Ann"),
        ball(1, 1, "Lions", 6, number=4, batsman="Bea"),
        # sent again with other runs, which replace the six
        ball(1, 1, "Lions", 2, number=4, batsman="Bea", logged_at=T0 + dt.timedelta(minutes=1)),
        ball(0, 1, "Lions", 6),
    ]
    names = spark.createDataFrame([("Lions", "Lions", "LIO")], "alias string, team_name string, short_code string")
    (card,) = match_scorecards(deliveries_df(spark, rows + rows[:1]), names).collect()
    assert (card.batting_team, card.runs, card.wickets, card.extras) == ("Lions", 7, 1, 1)
    assert [tuple(b) for b in card.batting] == [("Ann", 4, 2, 1, 0, "caught", None, "B. Bowl"), ("Bea", 2, 1, 0, 0, None, None, None)]
    assert [tuple(b) for b in card.bowling] == [("B. Bowl", 3, 7, 1)]
    assert [tuple(w) for w in card.fall_of_wickets] == [(1, 5, 1, 3, "Ann")]
    assert match_scorecards(deliveries_df(spark, []), names).count() == 0


@pytest.mark.parametrize("max_group_rows", [2_000_000, 1])
def test_features_know_earlier_days_only(spark, max_group_rows):
    day = lambda n: dt.date(2020, 4, n)
    records = [
        match(1, "A", "B", "normal", 0, "A", 10, 0, date=day(1)),
        match(2, "A", "C", "normal", 0, "C", 5, 0, date=day(2), venue="GROUND"),
        match(3, "B", "A", "normal", 0, "B", 5, 0, date=day(2)),
        match(4, "A", "B", "No Result ", 0, None, 0, 0, date=day(3)),
        match(5, "A", "B", "normal", 0, "A", 5, 0, date=day(4), toss_winner="B"),
    ]
    balls = [ball(1, 1, "A", 6), ball(1, 2, "B", 2), ball(2, 1, "C", 4), ball(3, 2, "A", 1), ball(5, 1, "A", 5)]
    names = spark.createDataFrame([], "alias string, team_name string, short_code string")
    found = pre_match_features(deliveries_df(spark, balls), matches_df(spark, records), names, max_group_rows).collect()
    rows = {(r.match_id, r.team): tuple(r)[4:] for r in found}
    assert len(found) == len(rows) == 8
    assert rows[1, "A"] == (0, None, None, None, None, True, True)
    # the other match of that day does not count
    assert rows[2, "A"] == (1, 1.0, None, 6.0, 6.0, True, False)
    assert rows[3, "A"] == (1, 1.0, 1.0, 6.0, 6.0, False, False)
    assert rows[5, "A"] == (3, pytest.approx(1 / 3), 0.5, 3.5, 5.0, False, True)
    assert rows[5, "B"] == (2, 0.5, 0.5, 2.0, 5.0, True, False)
