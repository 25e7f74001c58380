"""Cricket column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Text is assembled with ``concat`` (null in, null out) rather
than ``concat_ws`` or ``format_string``, which would drop or print nulls.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dismissal kinds credited to the bowler (compared after lower-casing and trimming).
BOWLER_WICKET_KINDS = (
    "caught",
    "bowled",
    "lbw",
    "stumped",
    "caught and bowled",
    "hit wicket",
)

# Over ranges of the three phases of a twenty-over innings.
POWERPLAY_LAST_OVER = 6
MIDDLE_LAST_OVER = 15

# A side has ten wickets; the wicket margin counts down from here.
WICKETS_PER_SIDE = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_wicket_ball(kind: Column | str = "dismissal_kind") -> Column:
    """True when the dismissal text is neither null nor empty.

    Any other text, a single space included, marks a wicket ball.
    """
    k = _col(kind)
    return F.coalesce(k != F.lit(""), F.lit(False))


def dismissal_flag(kind: Column | str = "dismissal_kind") -> Column:
    """1 for a wicket ball, else 0 (as an int)."""
    return is_wicket_ball(kind).cast("int")


def legal_ball(wide: Column | str = "wide_runs", noball: Column | str = "noball_runs") -> Column:
    """A ball that counts towards the over: neither a wide nor a no-ball."""
    return (_col(wide) == 0) & (_col(noball) == 0)


def bowler_wicket(kind: Column | str = "dismissal_kind") -> Column:
    """True when the dismissal is credited to the bowler."""
    k = F.lower(F.trim(_col(kind)))
    return F.coalesce(k.isin(*BOWLER_WICKET_KINDS), F.lit(False))


def is_no_result(result: Column | str = "result") -> Column:
    """Lenient no-result test used by the statistics (case and outer space ignored)."""
    return F.coalesce(F.lower(F.trim(_col(result))) == F.lit("no result"), F.lit(False))


def score_text(runs: Column | str, wickets: Column | str) -> Column:
    """Score as runs, slash, wickets, for example ``183/4``."""
    return F.concat(_col(runs).cast("string"), F.lit("/"), _col(wickets).cast("string"))


def runs_margin(runs1: Column | str, runs2: Column | str) -> Column:
    """Run difference as text, always plural and unclamped: ``35 runs``, ``-7 runs``."""
    return F.concat((_col(runs1) - _col(runs2)).cast("string"), F.lit(" runs"))


def wickets_margin(wickets2: Column | str) -> Column:
    """Wickets the chasing side had left, counted down from ten: ``6 wickets``."""
    return F.concat((F.lit(WICKETS_PER_SIDE) - _col(wickets2)).cast("string"), F.lit(" wickets"))


def recorded_margin(by_runs: Column | str = "win_by_runs", by_wickets: Column | str = "win_by_wickets") -> Column:
    """Margin recorded on a match: runs when non-zero, otherwise wickets."""
    r, w = _col(by_runs), _col(by_wickets)
    return F.when(r != 0, F.concat(r.cast("string"), F.lit(" runs"))).otherwise(
        F.concat(w.cast("string"), F.lit(" wickets"))
    )


@functools.cache
def _further_folds() -> dict[str, str]:
    """Lower-case letters that case-folding still changes, such as ß and ς, and what they become."""
    letters = (chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000)
    return {c: c.casefold() for c in letters if c == c.lower() != c.casefold()}


def _case_folded(text: Column) -> Column:
    folds = _further_folds()
    single = {c: f for c, f in folds.items() if len(f) == 1}
    key = F.translate(F.lower(text), "".join(single), "".join(single.values()))
    return functools.reduce(lambda k, c: F.replace(k, F.lit(c), F.lit(folds[c])), folds.keys() - single.keys(), key)


def name_key(name: Column | str) -> Column:
    """Comparison key for team spellings.

    Trims, collapses inner white space to one space and case-folds; nothing
    else is changed. An empty name has no key.
    """
    collapsed = F.trim(F.regexp_replace(_col(name), r"(?U)\s+", " "))
    key = _case_folded(collapsed)
    return F.when(key == F.lit(""), F.lit(None).cast("string")).otherwise(key)


def phase_of_over(over: Column | str = "over") -> Column:
    """Innings phase of an over: powerplay, middle or death."""
    o = _col(over)
    return (
        F.when(o <= POWERPLAY_LAST_OVER, F.lit("powerplay"))
        .when(o <= MIDDLE_LAST_OVER, F.lit("middle"))
        .otherwise(F.lit("death"))
    )
