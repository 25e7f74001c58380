"""Jobs over a few invented matches, with results worked out by hand.

Match 1: Reds 11/1, Blues 6/1, recorded by mistake as a win of Blues. Match 2:
level, won by Reds in a super over. Match 3: abandoned, recorded twice. Match
4: shortened by rain. One ball belongs to no match.
"""

from __future__ import annotations

import datetime as dt
import functools
import math
from collections import Counter

import pytest

from crease.operators.corrections import match_record_history
from crease.operators.innings import all_pairs
from crease.operators.outcomes import match_results
from crease.plans import jobs
from tests.fixtures import T0, ball, deliveries_df, match, matches_df

BALLS = [
    ball(1, 1, "Reds", 4, batsman="Ann", bowler="Bob"),
    ball(1, 1, "Reds", 6, batsman="Ann", bowler="Bob", number=2),
    ball(1, 1, "Reds", 1, batsman="Ann", bowler="Bob", over=7, wide=1),
    ball(1, 1, "Reds", 0, "Caught ", batsman="Ann", bowler="Bob", over=16, dismissed="Ann"),
    ball(1, 2, "Blues", 4, batsman="Cat", bowler="Dan"),
    ball(1, 2, "Blues", 2, batsman="Cat", bowler="Dan", number=2, noball=1),
    ball(1, 2, "Blues", 0, "run out\t", batsman="Cat", bowler="Dan", over=2, dismissed="Cat", logged_at=T0 + dt.timedelta(days=3)),
    ball(2, 1, "Blues", 2, batsman="Cat", bowler="Eve"),
    ball(2, 2, "Reds", 2, batsman="Ann", bowler="Dan"),
    ball(2, 3, "Blues", 1, batsman="Cat", bowler="Eve"),
    ball(2, 4, "Reds", 6, batsman="Ann", bowler="Dan"),
    ball(4, 1, "Reds", 3, batsman="Ann", bowler="Dan"),
    ball(4, 2, "Blues", 1, batsman="Cat", bowler="Bob"),
    ball(0, 1, "Reds", 3, batsman="Ann", bowler="Bob"),
]
ABANDONED = match(3, "Reds", "Blues", "no result", 0, None, 0, 0, season=2021, venue="Park")
MATCHES = [
    match(1, "Reds", "Blues", "normal", 0, "Blues", 0, 3, venue="Oval", player="Ann"),
    match(2, "Blues", "Reds", "tie", 0, "Reds", 0, 0, season=2021, venue="Park", toss_winner="Reds", player="Ann"),
    ABANDONED,
    ABANDONED,
    match(4, "Reds", "Blues", "normal", 1, "Blues", 0, 7, season=2021, venue="Park"),
]

EXPECTED = {
    # innings 1 and 3 bat first in their pair; a ball outside the four innings is left out
    jobs.innings_deliveries: [
        (1, 1, 1, "Reds", 4, 0), (1, 1, 1, "Reds", 6, 0), (1, 1, 1, "Reds", 1, 0), (1, 1, 1, "Reds", 0, 1),
        (1, 2, 2, "Blues", 4, 0), (1, 2, 2, "Blues", 2, 0), (1, 2, 2, "Blues", 0, 1), (2, 1, 1, "Blues", 2, 0),
        (2, 2, 2, "Reds", 2, 0), (2, 3, 1, "Blues", 1, 0), (2, 4, 2, "Reds", 6, 0), (4, 1, 1, "Reds", 3, 0),
        (4, 2, 2, "Blues", 1, 0), (0, 1, 1, "Reds", 3, 0),
    ],
    jobs.batsman_bowler_matchups: [
        ("Ann", "Bob", 4, 13, 1, 2, 1), ("Ann", "Dan", 3, 11, 0, 1, 0), ("Cat", "Dan", 3, 5, 1, 1, 0),
        ("Cat", "Eve", 2, 3, 0, 0, 0), ("Cat", "Bob", 1, 1, 0, 0, 0),
    ],
    jobs.death_over_bowling: [("Bob", 1, 0, 1, 0.0)],
    jobs.highest_partnerships: [
        (1, 1, 1, 1, 11, 4, True), (2, 1, 2, 1, 6, 3, True), (2, 2, 4, 1, 6, 1, False), (4, 4, 1, 1, 3, 1, False),
        (4, 0, 1, 1, 3, 1, False), (6, 2, 1, 1, 2, 1, False), (6, 2, 2, 1, 2, 1, False), (8, 2, 3, 1, 1, 1, False),
        (8, 4, 2, 1, 1, 1, False),
    ],
    jobs.result_audit: [(1, "Reds", "Blues", "5 runs", "3 wickets")],
    jobs.late_balls: [(1, 1, 86.0)],
    jobs.batting_scorecard: [
        (1, 1, "Ann", 10, 3, 1, 1, True), (1, 2, "Cat", 5, 3, 1, 0, True), (2, 1, "Cat", 2, 1, 0, 0, False),
        (2, 2, "Ann", 2, 1, 0, 0, False), (2, 3, "Cat", 1, 1, 0, 0, False), (2, 4, "Ann", 6, 1, 0, 1, False),
        (4, 1, "Ann", 3, 1, 0, 0, False), (4, 2, "Cat", 1, 1, 0, 0, False), (0, 1, "Ann", 3, 1, 0, 0, False),
    ],
    jobs.bowling_figures: [
        (1, 1, "Bob", 3, 11, 1, 22.0), (1, 2, "Dan", 2, 6, 0, 18.0), (2, 1, "Eve", 1, 2, 0, 12.0),
        (2, 2, "Dan", 1, 2, 0, 12.0), (2, 3, "Eve", 1, 1, 0, 6.0), (2, 4, "Dan", 1, 6, 0, 36.0),
        (4, 1, "Dan", 1, 3, 0, 18.0), (4, 2, "Bob", 1, 1, 0, 6.0), (0, 1, "Bob", 1, 3, 0, 18.0),
    ],
    jobs.career_batting: [("Ann", 5, 24, 7, 1, 24.0, 342.857), ("Cat", 4, 9, 6, 1, 9.0, 150.0)],
    jobs.career_bowling: [("Bob", 5, 15, 1, 18.0, 15.0), ("Dan", 5, 17, 0, 20.4, None), ("Eve", 2, 3, 0, 9.0, None)],
    jobs.extras_by_bowling_team: [(2020, "Other", 1, 1, 0, 0, 0), (2021, "Other", 0, 0, 0, 0, 0)],
    jobs.boundary_counts: [
        (1, 1, "Reds", 1, 1, 10), (1, 2, "Blues", 1, 0, 4), (2, 1, "Blues", 0, 0, 0), (2, 2, "Reds", 0, 0, 0),
        (2, 3, "Blues", 0, 0, 0), (2, 4, "Reds", 0, 1, 6), (4, 1, "Reds", 0, 0, 0), (4, 2, "Blues", 0, 0, 0),
        (0, 1, "Reds", 0, 0, 0),
    ],
    jobs.dot_ball_share: [("Bob", 5, 1, 0.2), ("Dan", 5, 1, 0.2), ("Eve", 2, 0, 0.0)],
    jobs.phase_totals: [
        (1, 1, "powerplay", 10, 0, 2), (1, 1, "middle", 1, 0, 1), (1, 1, "death", 0, 1, 1), (1, 2, "powerplay", 6, 1, 3),
        (2, 1, "powerplay", 2, 0, 1), (2, 2, "powerplay", 2, 0, 1), (2, 3, "powerplay", 1, 0, 1),
        (2, 4, "powerplay", 6, 0, 1), (4, 1, "powerplay", 3, 0, 1), (4, 2, "powerplay", 1, 0, 1), (0, 1, "powerplay", 3, 0, 1),
    ],
    jobs.over_by_over_progression: [
        (1, 1, 1, 10, 0, 10, 0), (1, 1, 7, 1, 0, 11, 0), (1, 1, 16, 0, 1, 11, 1), (1, 2, 1, 6, 0, 6, 0), (1, 2, 2, 0, 1, 6, 1),
        (2, 1, 1, 2, 0, 2, 0), (2, 2, 1, 2, 0, 2, 0), (2, 3, 1, 1, 0, 1, 0), (2, 4, 1, 6, 0, 6, 0),
        (4, 1, 1, 3, 0, 3, 0), (4, 2, 1, 1, 0, 1, 0), (0, 1, 1, 3, 0, 3, 0),
    ],
    jobs.dismissal_kind_counts: [("caught", 1), ("run out", 1)],
    jobs.head_to_head: [("Blues", "Reds", 4, 2, 1, 1)],
    jobs.team_season_record: [
        (2020, "Reds", 1, 0, 1, 0), (2020, "Blues", 1, 1, 0, 0), (2021, "Reds", 3, 1, 1, 1), (2021, "Blues", 3, 1, 1, 1),
    ],
    jobs.toss_decision_outcomes: [("bat", 3, 1, 0.333)],
    jobs.duplicate_match_ids: [(3, 2, 1)],
    jobs.orphan_deliveries: [(0, 1, 3, T0, T0)],
    jobs.matches_without_innings: [(3, "no result", False, False, False)],
    jobs.player_of_match_counts: [("Ann", 2)],
    jobs.rain_rule_matches: [(4, "Blues", "7 wickets", 3, 1, 1)],
    jobs.season_summary: [(2020, 1, 7, 17, 2, 2, 1), (2021, 3, 6, 15, 0, 0, 1)],
    jobs.highest_innings_totals: [
        (1, 1, 1, "Reds", 11, 1), (2, 1, 2, "Blues", 6, 1), (3, 4, 1, "Reds", 3, 0),
        (4, 2, 1, "Blues", 2, 0), (4, 2, 2, "Reds", 2, 0), (6, 4, 2, "Blues", 1, 0),
    ],
    jobs.batting_milestones: [("Ann", 0, 0, 10), ("Cat", 0, 0, 5)],
    jobs.top_run_scorers_by_season: [(2020, 1, "Ann", 10), (2020, 2, "Cat", 5), (2021, 1, "Ann", 11), (2021, 2, "Cat", 4)],
    jobs.top_wicket_takers_by_season: [(2020, 1, "Bob", 1)],
    jobs.venue_first_innings_scores: [("Oval", 1, 11.0, 11), ("Park", 2, 2.5, 3)],
    jobs.tied_match_super_overs: [(2, 1, 0, 6, 0, "Reds")],
    # net run rates: match 1 is Reds 11 off 3 balls against 6 off 2, match 2 is level; rain and no result do not count
    jobs.season_points_table: [
        (2020, 1, "Blues", 1, 1, 0, 0, 2, -4.0), (2020, 2, "Reds", 1, 0, 1, 0, 0, 4.0),
        (2021, 1, "Blues", 3, 1, 1, 1, 3, 0.0), (2021, 1, "Reds", 3, 1, 1, 1, 3, 0.0),
    ],
}


def _rows(df):
    return Counter(tuple(round(v, 3) if isinstance(v, float) else v for v in row) for row in df.collect())


def _save(spark, folder, balls, records):
    deliveries_df(spark, balls).write.parquet(f"{folder}/deliveries.parquet")
    matches_df(spark, records).write.parquet(f"{folder}/matches.parquet")
    names = spark.createDataFrame([("Reds", "Reds", "RED"), ("The Reds", "Reds", "RED"), ("Blues", "Blues", "BLU")], "alias string, team_name string, short_code string")
    names.write.parquet(f"{folder}/team_names.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _save(spark, tmp_path_factory.mktemp("matches"), BALLS, MATCHES)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job(spark, folder, job):
    assert _rows(job(spark, folder)) == Counter(EXPECTED[job])


def test_corrected_balls_and_names(spark, tmp_path):
    later = T0 + dt.timedelta(minutes=5)
    balls = [
        ball(1, 1, "Reds", 4),
        ball(1, 1, "the reds ", 1, logged_at=later),  # the same ball, corrected
        ball(1, 1, "the reds ", 1, logged_at=later),
        ball(1, 2, "Blues", 2),
        ball(0, 1, "Reds", 6),
        ball(2, 1, "Reds", 4),
        ball(2, 2, " Greens", 2),  # not in the list of names: only trimmed
    ]
    records = [match(1, "Reds", "Blues", "normal", 0, "Reds", 2, 0), match(1, "THE REDS", "Blues", "normal", 0, "Reds", 2, 0, toss_winner="Reds")]
    path = _save(spark, tmp_path, balls, [*records, match(2, "Reds", "Greens", "normal", 0, "Reds", 2, 0)])
    after = ("1", "Reds", "1/0", "Blues", "2/0", "Blues", "10 wickets")
    unchanged = ("2", "Reds", "4/0", "Greens", "2/0", "Reds", "2 runs")
    assert _rows(jobs.match_results_clean(spark, path)) == Counter([after, unchanged])
    before = ("1", "Reds", "4/0", "Blues", "2/0", "Reds", "2 runs")
    assert _rows(jobs.results_changed_by_corrections(spark, path)) == Counter([("before", *before), ("after", *after)])


def test_gaps_in_the_feed(spark, tmp_path):
    full = [ball(1, 1, "Reds", 1, over=1, number=n) for n in range(1, 7)]
    part = [ball(1, 1, "Reds", 1, over=2, number=n, wide=int(n == 4)) for n in (1, 4, 5)]
    path = _save(spark, tmp_path, [*full, *full, *part, ball(1, 1, "Reds", 1, over=5, number=2)], MATCHES)
    found = {(r.over, r.last_ball, tuple(r.missing_balls), r.legal_balls_short) for r in jobs.feed_gaps(spark, path).collect()}
    assert found == {(2, 5, (2, 3), 4), (3, 0, (), 6), (4, 0, (), 6), (5, 2, (1,), 0)}


def test_innings_and_fielders(spark, tmp_path):
    fielded = lambda kind, who: (*ball(1, 1, "Reds", 0, kind, dismissed="Ann")[:20], who, T0)
    rows = [fielded("caught", "Kim"), fielded(" Caught", "Kim"), fielded("run out", "Kim"), fielded("stumped", "sub (Lee)")]
    rows += [fielded("caught", " "), fielded("", "Kim"), fielded("caught", None), fielded("lbw", "Kim"), ball(1, 5, "Reds", 1)]
    path = _save(spark, tmp_path, rows, MATCHES)
    assert _rows(jobs.fielding_dismissals(spark, path)) == Counter([("Kim", 2, 1, 0, 4), ("sub (Lee)", 0, 0, 1, 1)])
    found = _rows(jobs.innings_deliveries(spark, path))
    assert found == Counter({(1, 1, 1, "Reds", 0, 1): 7, (1, 1, 1, "Reds", 0, 0): 1})


def test_revised_targets_equal_a_plain_recursion(spark, tmp_path):
    legal = {1: (24, 2, 6), 19: (40, 3, 12), 20: (9, 9, 6)}  # over: runs, wickets, legal balls
    balls = []
    for over, (runs, wickets, count) in legal.items():
        for i in range(count):
            kind, scored = " " if i < wickets else "", runs - 1 if i == 0 else i == 1
            balls.append(ball(1 + i // 6, 1, "Reds", int(scored), kind, over=over, number=1 + i % 6))
    balls += [ball(1, 1, "Reds", 2, over=1, number=7, wide=2), ball(0, 1, "Reds", 99), ball(1, 2, "Blues", 99), ball(1, 1, "Reds", 99, over=21)]
    records = [match(i, "Reds", "Blues", "normal", i % 2, "Reds", 1, 0) for i in (1, 2, 3)]

    @functools.cache
    def expected(balls_left, wickets_left):
        if not balls_left or not wickets_left:
            return 0.0
        runs, wickets, count = legal.get(20 - (balls_left - 1) // 6, (0, 0, 1))
        runs += 2 * (balls_left > 114)
        out = min(1, wickets / count)
        return runs / count + out * expected(balls_left - 1, wickets_left - 1) + (1 - out) * expected(balls_left - 1, wickets_left)

    found = jobs.rain_revised_targets(spark, _save(spark, tmp_path, balls, records)).collect()
    scored = sum(b[17] for b in balls if b[0] == 1 and b[1] == 1 and b[4] < 21)
    assert len(found) == 190 and {r.match_id for r in found} == {1} and {r.first_innings_runs for r in found} == {scored}
    for r in found:
        par = scored * (1 - expected(6 * r.overs_left, r.wickets_left) / expected(120, 10))
        assert r.par_runs == pytest.approx(par) and r.target == math.floor(r.par_runs) + 1


def test_balls_find_their_match_by_players_and_time(spark, tmp_path):
    hours = lambda h: T0 + dt.timedelta(hours=h)
    known = [ball(m, 1, "Reds", 1, batsman="Ann", bowler="Bob", number=m, logged_at=hours(h)) for m, h in ((1, 0), (2, 80), (3, 100))]
    cases = {-0.1: (0, None, None), 0: (1, 1, True), 72: (1, 1, True), 72.1: (0, None, None), 90: (1, 2, False), 120: (2, None, None), 160: (1, 3, False)}
    lost = [ball(0, 1, "Reds", 4, batsman="Ann", bowler="Bob", logged_at=hours(h)) for h in cases]
    others = [ball(0, 1, "Reds", 4, batsman="Bob", bowler="Ann"), ball(0, 2, "Reds", 4, batsman="Ann", bowler="Bob")]
    found = jobs.unassigned_ball_matches(spark, _save(spark, tmp_path, [*known, *lost, *lost, *others], MATCHES)).collect()
    assert len(found) == len(cases) + 2
    ours = {r.logged_at: (r.fitting_matches, r.found_match_id, r.place_taken) for r in found if r.batsman == "Ann" and r.inning == 1}
    assert ours == {hours(h): expected for h, expected in cases.items()}


def test_reports_as_published_are_reports_of_what_was_known_then(spark, sf001):
    deliveries, matches, updates = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("deliveries", "matches", "match_updates"))
    expected = Counter()
    for season, last in matches.groupBy("season").agg({"date": "max"}).collect():
        end = dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1)
        balls = deliveries.where(deliveries.logged_at < end)
        history = match_record_history(matches, updates).where(f"season = {season}")
        valid = history.where((history.valid_from.isNull() | (history.valid_from <= end)) & (history.valid_to.isNull() | (history.valid_to > end)))
        paired = all_pairs(balls).select("match_id").distinct()
        decided = valid.join(paired, "match_id", "left_semi").unionByName(valid.where("result = 'no result'").join(paired, "match_id", "left_anti"))
        expected += Counter((season, *row) for row in match_results(balls, decided.select(matches.columns)).collect())
    assert expected and _rows(jobs.season_results_as_published(spark, sf001)) == expected
