"""Approximate answers stay within their promised error of the exact ones."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crease.operators.scoring import match_seasons
from crease.operators.sketches import (
    QUANTILES,
    approx_distinct_batsmen,
    approx_innings_total_quantiles,
    first_innings_totals_recorded,
)
from crease.tables import load


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_distinct_batsmen_within_five_percent(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    d, m = load(spark, folder, "deliveries"), load(spark, folder, "matches")
    exact = {
        r.season: r.n
        for r in d.join(match_seasons(m), "match_id").groupBy("season").agg(F.countDistinct("batsman").alias("n")).collect()
    }
    approx = {r.season: r.batsmen for r in approx_distinct_batsmen(d, m).collect()}
    assert approx.keys() == exact.keys()
    for season, n in exact.items():
        assert abs(approx[season] - n) <= 0.05 * n


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_quantiles_are_totals_with_rank_in_band(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    d, m = load(spark, folder, "deliveries"), load(spark, folder, "matches")
    totals = sorted(r.total for r in first_innings_totals_recorded(d, m).collect())
    n = len(totals)
    got = {r.q: r.value for r in approx_innings_total_quantiles(d, m).collect()}
    assert sorted(got) == sorted(QUANTILES)
    for q, value in got.items():
        ranks = [i + 1 for i, t in enumerate(totals) if t == value]
        assert ranks, f"{value} is not a total"
        lo, hi = (q - 0.01) * n, (q + 0.01) * n
        assert any(lo <= r <= hi for r in ranks)
