"""Column expressions on small rows, odd values included."""

from __future__ import annotations

from crease.functions.cricket import (
    bowler_wicket,
    dismissal_flag,
    is_no_result,
    legal_ball,
    name_key,
    phase_of_over,
    recorded_margin,
    runs_margin,
    score_text,
    wickets_margin,
)


def test_text_expressions(spark):
    df = spark.createDataFrame(
        [(183, 4, 150, 12, 0, 0), (5, 0, 12, None, 7, 3), (None, 1, 3, 0, 0, 9)],
        "r1 bigint, w1 int, r2 bigint, w2 int, by_runs int, by_wkts int",
    )
    got = df.select(
        score_text("r1", "w1"), runs_margin("r1", "r2"), wickets_margin("w2"), recorded_margin("by_runs", "by_wkts")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("183/4", "33 runs", "-2 wickets", "0 wickets"),
        ("5/0", "-7 runs", None, "7 runs"),
        (None, None, "10 wickets", "9 wickets"),
    ]


def test_flags(spark):
    df = spark.createDataFrame(
        [(None, 0, 0, " Caught ", 3), ("", 1, 0, "run out", 7), (" ", 0, 2, None, 16), ("caught", 0, 0, "LBW", 6)],
        "kind string, wide int, noball int, bkind string, over int",
    )
    got = df.select(
        dismissal_flag("kind"), legal_ball("wide", "noball"), bowler_wicket("bkind"), phase_of_over("over")
    ).collect()
    assert [tuple(r) for r in got] == [
        (0, True, True, "powerplay"),
        (0, False, False, "middle"),
        (1, False, False, "death"),
        (1, True, True, "powerplay"),
    ]


def test_result_and_name_keys(spark):
    df = spark.createDataFrame(
        [(" No Result ", "  Harbor  Hawks "), ("no result", ""), ("tie", "\tHARBOR HAWKS"), (None, None)],
        "result string, name string",
    )
    got = df.select(is_no_result("result"), name_key("name")).collect()
    assert [tuple(r) for r in got] == [
        (True, "harbor hawks"),
        (True, None),
        (False, "harbor hawks"),
        (False, None),
    ]


def test_name_keys_fold_case_like_python(spark):
    names = ["Straße", "ΟΔΟΣ", "Oſlo", "µ", "ﬁnal ﬃ", "ŉ", "ᏸ", "ǰ", "Ünited 🎉 Êlite", "plain"]
    found = spark.createDataFrame([(n,) for n in names], "name string").select(name_key("name")).collect()
    assert [r[0] for r in found] == [n.casefold() for n in names]
