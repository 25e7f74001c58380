"""Column expressions shared by the jobs."""

from crease.functions.cricket import (
    BOWLER_WICKET_KINDS,
    bowler_wicket,
    dismissal_flag,
    is_no_result,
    is_wicket_ball,
    legal_ball,
    name_key,
    recorded_margin,
    runs_margin,
    score_text,
    wickets_margin,
)

__all__ = [
    "BOWLER_WICKET_KINDS",
    "bowler_wicket",
    "dismissal_flag",
    "is_no_result",
    "is_wicket_ball",
    "legal_ball",
    "name_key",
    "recorded_margin",
    "runs_margin",
    "score_text",
    "wickets_margin",
]
