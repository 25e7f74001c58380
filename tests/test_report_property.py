"""The report on random small inputs against a direct Python reading of the rules."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crease.operators.outcomes import match_results
from tests.fixtures import ball, deliveries_df, match, matches_df

TEAMS = ["Ash", "ASH", "Birch", "Birch "]
KINDS = [None, "", " ", "caught", "Caught"]


def expected_report(balls, records):
    totals = defaultdict(lambda: [0, 0])
    for m, inning, team, runs, kind in balls:
        if inning in (1, 2, 3, 4):
            t = totals[(m, inning, team)]
            t[0] += runs
            t[1] += 1 if kind not in (None, "") else 0
    pairs = defaultdict(list)
    for (m, i, team), (r, w) in totals.items():
        if i in (1, 3):
            for (m2, j, team2), (r2, w2) in totals.items():
                if m2 == m and j == i + 1:
                    pairs[m].append((team, r, w, team2, r2, w2))
    rows = []
    for m, t1, t2, result, dl, winner, by_runs, by_wkts in records:
        if result == "no result":
            # one row per pair of the match (or one row without pairs), all 'no result'
            rows += [(str(m), t1, "no result", t2, "no result", "no result", "no result")] * max(1, len(pairs[m]))
            continue
        assert pairs[m], "generated inputs always pair decided matches"
        for a, r1, w1, b, r2, w2 in pairs[m]:
            s1, s2 = f"{r1}/{w1}", f"{r2}/{w2}"
            if result == "tie" and r1 > r2:
                win, by = a, f"{r1 - r2} runs"
            elif result == "tie" and r1 < r2:
                win, by = b, f"{10 - w2} wickets"
            elif result == "tie":
                win, by = "tie", "super over"
            elif dl == 1:
                win, by = winner, (f"{by_runs} runs" if by_runs != 0 else f"{by_wkts} wickets")
            elif r1 > r2:
                win, by = a, f"{r1 - r2} runs"
            else:
                win, by = b, f"{10 - w2} wickets"
            rows.append((str(m), a, s1, b, s2, win, by))
    return Counter(rows)


ball_st = st.tuples(
    st.integers(1, 4), st.integers(1, 5), st.sampled_from(TEAMS), st.integers(0, 6), st.sampled_from(KINDS)
)
record_st = st.tuples(
    st.integers(1, 5),
    st.sampled_from(["no result", "tie", "Tie", "normal", "No Result"]),
    st.integers(0, 2),
    st.sampled_from(["Ash", "Birch", ""]),
    st.integers(0, 9),
    st.integers(0, 9),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ball_st, min_size=1, max_size=25), st.lists(record_st, min_size=1, max_size=6))
def test_report_matches_python_reading(spark, balls, recs):
    # every match with a record that is not exactly 'no result' gets innings 1 and 2
    balls = list(balls)
    for m, result, *_ in recs:
        if result != "no result":
            balls += [(m, 1, "Ash", 1, None), (m, 2, "Birch", 1, None)]
    records = [(m, "Ash", "Birch", result, dl, winner, br, bw) for m, result, dl, winner, br, bw in recs]
    d = deliveries_df(spark, [ball(m, i, t, r, k) for m, i, t, r, k in balls])
    mm = matches_df(spark, [match(*r) for r in records])
    got = Counter(tuple(r) for r in match_results(d, mm).collect())
    assert got == expected_report(balls, records)
