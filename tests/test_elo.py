"""Elo ratings against a plain replay of the matches in order."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from crease.operators.match_records import team_elo_ratings
from crease.tables import load
from tests.fixtures import match, matches_df


def _replay(rows):
    """Brute force: distinct records, smallest venue per match, then the Elo rule in (date, match_id) order."""
    distinct = sorted(set(rows), key=lambda r: tuple((v is not None, v) for v in r))
    best = {}
    for r in distinct:
        d = r._asdict() if hasattr(r, "_asdict") else r.asDict()
        key = (d["venue"],) + tuple(d[c] for c in d if c not in ("match_id", "venue"))
        key = tuple((v is not None, v) for v in key)
        if d["match_id"] not in best or key < best[d["match_id"]][0]:
            best[d["match_id"]] = (key, d)
    ratings, played = {}, {}
    used = []
    for _, d in best.values():
        res = (d["result"] or "").strip().lower() if d["result"] is not None else None
        if res == "no result" or d["winner"] is None or d["winner"] not in (d["team1"], d["team2"]):
            continue
        used.append(d)
    for d in sorted(used, key=lambda d: (d["date"], d["match_id"])):
        w = d["winner"]
        lo = d["team2"] if w == d["team1"] else d["team1"]
        rw, rl = ratings.get(w, 1500.0), ratings.get(lo, 1500.0)
        gain = 20.0 * (1 - 1 / (1 + 10 ** ((rl - rw) / 400)))
        ratings[w], ratings[lo] = rw + gain, rl - gain
        played[w] = played.get(w, 0) + 1
        played[lo] = played.get(lo, 0) + 1
    return {t: (ratings[t], played[t]) for t in ratings}


def _compare(got_df, want):
    got = {r.team: (r.rating, r.matches) for r in got_df.collect()}
    assert got.keys() == want.keys()
    for t, (r, n) in want.items():
        assert got[t][1] == n
        assert got[t][0] == pytest.approx(r, abs=1e-9)


def test_small_sequence_over_several_blocks(spark):
    rows = [
        match(1, "A", "B", "normal", 0, "A", 5, 0, date=dt.date(2020, 4, 1)),
        match(2, "B", "C", "normal", 0, "C", 0, 3, date=dt.date(2020, 4, 2)),
        match(3, "A", "C", "no result", 0, None, 0, 0, date=dt.date(2020, 4, 3)),
        match(4, "C", "A", "tie", 0, "A", 0, 0, date=dt.date(2020, 4, 3)),
        match(5, "A", "B", "normal", 0, "Z", 1, 0, date=dt.date(2020, 4, 4)),  # winner did not play
        match(6, "B", "A", "normal", 0, "B", 2, 0, date=dt.date(2020, 4, 5)),
        match(6, "B", "A", "normal", 0, "B", 2, 0, date=dt.date(2020, 4, 5)),  # repeated record
    ]
    m = matches_df(spark, rows)
    _compare(team_elo_ratings(m, block_rows=2), _replay([r for r in m.collect()]))


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_sample_tables(spark, folder_name):
    m = load(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder_name), "matches")
    _compare(team_elo_ratings(m, block_rows=50), _replay(m.collect()))
