"""Scalar rules of the scoring and report jobs, as Column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Training advice by support rating, lowest band first: (upper bound, advice).
TRAINING_TIERS: list[tuple[float, str]] = [
    (2.0, "Product Knowledge, Customer Handling, Communication Skills"),
    (2.5, "Customer Handling, Communication Skills"),
    (3.0, "Communication Skills"),
]
NO_TRAINING = "No Training Required"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_category(score: Column | str, threshold: float = 0.1) -> Column:
    """Positive at or above +threshold, Negative at or below -threshold, else Neutral.

    A null score gives a null category.
    """
    s = _col(score)
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(s >= F.lit(threshold), F.lit("Positive"))
        .when(s <= F.lit(-threshold), F.lit("Negative"))
        .otherwise(F.lit("Neutral"))
    )


def satisfaction_index(score: Column | str, support_rating: Column | str) -> Column:
    """((score + 1) / 2) * 50 + (rating / 5) * 50 in doubles, unrounded and unclamped.

    Null when either input is null; a rating of 1..5 with a score in [-1, 1]
    gives 10..100.
    """
    s = _col(score).cast("double")
    r = _col(support_rating).cast("double")
    return ((s + F.lit(1.0)) / F.lit(2.0)) * F.lit(50.0) + (r / F.lit(5.0)) * F.lit(50.0)


def scaled_sentiment(score: Column | str) -> Column:
    """Map a compound score in [-1, 1] onto 0..5: (score + 1) * 2.5."""
    return (_col(score) + F.lit(1.0)) * F.lit(2.5)


def training_recommendation(score: Column | str) -> Column:
    """Training advice for a support rating; null or 3 and above needs none."""
    s = _col(score)
    expr = None
    for bound, advice in TRAINING_TIERS:
        cond = s < F.lit(bound)
        expr = F.when(cond, F.lit(advice)) if expr is None else expr.when(cond, F.lit(advice))
    return expr.otherwise(F.lit(NO_TRAINING))
