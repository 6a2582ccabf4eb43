"""Priority scoring as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import coerce_number, col_

# Weight of each urgency label in the priority score; any other label,
# including case variants and null, weighs the same as 'low'.
URGENCY_WEIGHTS = {"high": 100.0, "medium": 50.0, "low": 10.0}
OTHER_URGENCY_WEIGHT = 10.0
# Neutral defaults for a missing or non-numeric rating and vote count.
DEFAULT_RATING = 3.0
DEFAULT_VOTES = 0.0
# Helpful votes add at most this many points.
VOTE_CAP = 50.0
# Low-rating urgency floors: votes at these levels force 'high' / 'medium'.
FLOOR_RATING = 2.0
FLOOR_HIGH_VOTES = 50.0
FLOOR_MEDIUM_VOTES = 10.0
URGENCY_LEVELS = ["high", "medium", "low"]


def coerce_rating(c: str | Column) -> Column:
    return coerce_number(c, DEFAULT_RATING)


def coerce_votes(c: str | Column) -> Column:
    return coerce_number(c, DEFAULT_VOTES)


def urgency_weight(urgency: str | Column) -> Column:
    """Case-sensitive weight lookup; unknown labels and null weigh 10."""
    u = col_(urgency)
    expr = None
    for label, w in URGENCY_WEIGHTS.items():
        cond = u == F.lit(label)
        expr = F.when(cond, F.lit(w)) if expr is None else expr.when(cond, F.lit(w))
    return expr.otherwise(F.lit(OTHER_URGENCY_WEIGHT))


def priority_score(urgency: str | Column, rating: str | Column, votes: str | Column) -> Column:
    """weight + (5 - rating) * 10 + min(votes, 50) over coerced numbers.

    The defaults are applied before the cap, so missing votes add 0."""
    return (urgency_weight(urgency)
            + (F.lit(5.0) - col_(rating)) * F.lit(10.0)
            + F.least(col_(votes), F.lit(VOTE_CAP)))


def urgency_floor(urgency: str | Column, rating: str | Column, votes: str | Column) -> Column:
    """Raise urgency for poorly rated reviews many users found helpful; never
    lowers it."""
    u, r, v = col_(urgency), col_(rating), col_(votes)
    low_rated = r <= F.lit(FLOOR_RATING)
    return (F.when(low_rated & (v >= F.lit(FLOOR_HIGH_VOTES)), F.lit("high"))
            .when(low_rated & (v >= F.lit(FLOOR_MEDIUM_VOTES)) & (u == F.lit("low")),
                  F.lit("medium"))
            .otherwise(u))
