"""The match report on hand-worked matches covering every outcome rule and quirk."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from crease.operators.innings import all_pairs, innings_totals, regulation_pairs, side_totals
from crease.operators.outcomes import match_outcomes, match_results
from tests.fixtures import ball, deliveries_df, match, matches_df

# (match_id, inning, batting_team, total_runs, dismissal text)
BALLS = [
    (1, 1, "Ash", 4, ""), (1, 1, "Ash", 6, ""), (1, 1, "Ash", 0, "caught"),
    (1, 2, "Birch", 6, ""), (1, 2, "Birch", 3, "run out"),
    (2, 1, "Ash", 1, ""), (2, 1, "Ash", 1, ""), (2, 2, "Birch", 0, "bowled"), (2, 2, "Birch", 4, ""),
    (3, 1, "Ash", 4, ""), (3, 2, "Birch", 4, ""),
    (5, 1, "Birch", 1, ""),
    (6, 1, "Ash", 4, ""), (6, 2, "Birch", 4, ""), (6, 3, "Birch", 6, ""), (6, 4, "Ash", 2, "caught"),
    (7, 1, "Ash", 1, ""), (7, 2, "Birch", 1, ""), (7, 3, "Birch", 2, ""), (7, 4, "Ash", 0, "bowled"),
    (7, 4, "Ash", 4, ""),
    (8, 1, "Ash", 2, ""), (8, 2, "Birch", 2, ""), (8, 3, "Birch", 1, ""), (8, 4, "Ash", 1, ""),
    (8, 5, "Ash", 6, ""),
    (9, 1, "Ash", 2, ""), (9, 2, "Birch", 6, ""),
    (10, 1, "Ash", 6, ""), (10, 2, "Birch", 2, "retired hurt"),
    (11, 1, "Ash", 6, ""), (11, 2, "Birch", 4, ""),
    (12, 1, "Ash", 1, ""), (12, 2, "Birch", 2, ""),
    (13, 1, "Ash", 1, ""), (13, 2, "Birch", 2, ""),
    (14, 1, "Ash", 4, ""), (14, 1, "ASH", 1, ""), (14, 2, "Birch", 2, ""),
    (15, 1, "Ash", 1, ""), (15, 2, "Birch", 1, ""), (15, 3, "Birch", 1, ""), (15, 4, "Ash", 0, ""),
    (16, 1, "Ash", 3, ""), (16, 2, "Birch", 3, ""),
]

# (match_id, team1, team2, result, dl_applied, winner, win_by_runs, win_by_wickets)
MATCHES = [
    (1, "Birch", "Ash", "normal", 0, "Birch", 99, 0),
    (2, "Ash", "Birch", "normal", 0, "Birch", 0, 9),
    (3, "Ash", "Birch", "normal", 0, "", 0, 0),
    (4, "Ash", "Birch", "no result", 0, "", 0, 0),
    (5, "Ash", "Birch", "no result", 1, "", 0, 0),
    (6, "Ash", "Birch", "tie", 0, "Birch", 0, 0),
    (7, "Ash", "Birch", "tie", 0, "Ash", 0, 0),
    (8, "Ash", "Birch", "tie", 0, "Ash", 0, 0),
    (9, "Ash", "Birch", "normal", 1, "Ash", 7, 3),
    (10, "Ash", "Birch", "normal", 1, "Birch", 0, 8),
    (11, "Ash", "Birch", "tie", 1, "Birch", 0, 5),
    (13, "Ash", "Birch", "normal", 1, "Birch", 0, 0),
    (14, "Ash", "Birch", "normal", 0, "Ash", 3, 0),
    (15, "Ash", "Birch", "no result", 0, "", 0, 0),
    (15, "Ash", "Birch", "no result", 0, "", 0, 0),
    (16, "Ash", "Birch", "Tie", 2, "Ash", 5, 0),
]

# Match 15 has two records and two innings pairs, so it gives 2 x 2 identical rows.
EXPECTED = """
1,Ash,10/1,Birch,9/1,Ash,1 runs,R6
2,Ash,2/0,Birch,4/1,Birch,9 wickets,R7
3,Ash,4/0,Birch,4/0,Birch,10 wickets,R7
4,Ash,no result,Birch,no result,no result,no result,R1
5,Ash,no result,Birch,no result,no result,no result,R1
6,Ash,4/0,Birch,4/0,tie,super over,R4
6,Birch,6/0,Ash,2/1,Birch,4 runs,R2
7,Ash,1/0,Birch,1/0,tie,super over,R4
7,Birch,2/0,Ash,4/1,Ash,9 wickets,R3
8,Ash,2/0,Birch,2/0,tie,super over,R4
8,Birch,1/0,Ash,1/0,tie,super over,R4
9,Ash,2/0,Birch,6/0,Ash,7 runs,R5
10,Ash,6/0,Birch,2/1,Birch,8 wickets,R5
11,Ash,6/0,Birch,4/0,Ash,2 runs,R2
13,Ash,1/0,Birch,2/0,Birch,0 wickets,R5
14,Ash,4/0,Birch,2/0,Ash,2 runs,R6
14,ASH,1/0,Birch,2/0,Birch,10 wickets,R7
15,Ash,no result,Birch,no result,no result,no result,R1
15,Ash,no result,Birch,no result,no result,no result,R1
15,Ash,no result,Birch,no result,no result,no result,R1
15,Ash,no result,Birch,no result,no result,no result,R1
16,Ash,3/0,Birch,3/0,Birch,10 wickets,R7
"""


def _inputs(spark):
    d = deliveries_df(spark, [ball(m, i, t, r, k, number=n) for n, (m, i, t, r, k) in enumerate(BALLS)])
    m = matches_df(spark, [match(*row) for row in MATCHES])
    return d, m


def test_report_rows_and_rules(spark):
    d, m = _inputs(spark)
    got = Counter(tuple(r) for r in match_outcomes(d, m).collect())
    want = Counter(tuple(line.split(",")) for line in EXPECTED.strip().splitlines())
    assert got == want


def test_report_columns_are_seven_strings(spark):
    d, m = _inputs(spark)
    df = match_results(d, m)
    assert df.columns == ["match_id", "team_1", "score_team_1", "team_2", "score_team_2", "Winning_Team", "Win_by"]
    assert {t for _, t in df.dtypes} == {"string"}


def test_first_innings_sample(spark):
    runs = [0, 0, 4, 0, 2, 0, 1, 1, 4, 1]
    d = deliveries_df(spark, [ball(1, 1, "Sunrise", r, "", number=i) for i, r in enumerate(runs)])
    row = side_totals(d, 1).collect()[0]
    assert (row.match_id, row.inning, row.batting_team_1, row.total_runs_team_1, row.wickets_team_1) == (
        1, 1, "Sunrise", 13, 0,
    )


def test_only_matches_with_both_innings_pair(spark):
    first = [(3, 183, 4), (5, 157, 8), (6, 135, 7), (7, 178, 7), (8, 148, 4)]
    second = [(1, 172, 10), (3, 184, 0), (4, 164, 4), (12, 145, 6), (18, 169, 6)]
    rows = []
    for m, runs, wk in first:
        rows += [ball(m, 1, "First", runs, "")] + [ball(m, 1, "First", 0, "bowled")] * wk
    for m, runs, wk in second:
        rows += [ball(m, 2, "Second", runs, "")] + [ball(m, 2, "Second", 0, "bowled")] * wk
    pairs = regulation_pairs(deliveries_df(spark, rows)).collect()
    assert [(p.match_id, p.total_runs_team_1, p.wickets_team_1, p.total_runs_team_2, p.wickets_team_2) for p in pairs] == [
        (3, 183, 4, 184, 0)
    ]


def test_all_pairs_is_super_over_plus_regulation(spark):
    d, _ = _inputs(spark)
    bag = Counter(tuple(r) for r in all_pairs(d).collect())
    reg = Counter(tuple(r) for r in regulation_pairs(d).collect())
    from crease.operators.innings import super_over_pairs

    sup = Counter(tuple(r) for r in super_over_pairs(d).collect())
    assert bag == reg + sup


def test_single_space_and_any_text_count_as_wickets(spark):
    d = deliveries_df(spark, [ball(1, 1, "A", 0, " "), ball(1, 1, "A", 0, "Caught"), ball(1, 1, "A", 0, None),
                              ball(1, 1, "A", 0, "")])
    assert innings_totals(d).collect()[0].wickets == 2


def test_match_without_pair_fails_naming_it(spark):
    d = deliveries_df(spark, [ball(21, 1, "A", 4, "")])
    m = matches_df(spark, [match(21, "A", "B", "normal", 0, "A", 4, 0)])
    with pytest.raises((Py4JJavaError, PySparkException)) as err:
        match_results(d, m).collect()
    assert "match 21" in str(err.value)


def test_join_form_pairs_equal_single_scan_pairs(spark):
    from crease.operators.innings import pair_innings, super_over_pairs

    d, _ = _inputs(spark)
    joined_reg = pair_innings(side_totals(d, 1), side_totals(d, 2))
    joined_sup = pair_innings(side_totals(d, 3), side_totals(d, 4))
    assert Counter(tuple(r) for r in joined_reg.collect()) == Counter(tuple(r) for r in regulation_pairs(d).collect())
    assert Counter(tuple(r) for r in joined_sup.collect()) == Counter(tuple(r) for r in super_over_pairs(d).collect())
