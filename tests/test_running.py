"""Parallel running totals against a brute-force count, with a group spanning many blocks."""

from __future__ import annotations

import random

from crease.operators.running import running_sums


def _brute(rows, include_ties):
    out = {}
    for i, (g, k1, k2, v) in enumerate(rows):
        total = 0
        for (g2, j1, j2, w) in rows:
            if g2 != g:
                continue
            before = (j1, j2) < (k1, k2)
            tie = (j1, j2) == (k1, k2)
            if before or (include_ties and tie):
                total += w
        out[i] = total
    return out


def test_running_sums_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(600):
        g = 0 if rnd.random() < 0.6 else rnd.randint(1, 5)  # group 0 holds most rows
        rows.append((g, rnd.randint(1, 20), rnd.randint(1, 6), rnd.randint(0, 6)))
    rows += [rows[3], rows[3], rows[10]]  # exact repeats tie with each other
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, g int, k1 int, k2 int, v int")
    for ties in (True, False):
        want = _brute(rows, ties)
        # 50 rows at most per plain window: the big group goes through the blocked path
        for limit in (50, 10_000):
            got = running_sums(df, ["g"], ["k1", "k2"], {"s": "v"}, blocks=7, include_ties=ties, max_group_rows=limit)
            assert set(got.columns) == {"id", "g", "k1", "k2", "v", "s"}
            result = {r.id: r.s for r in got.collect()}
            assert result == want
