"""Builders of small landing rows for tests."""

from __future__ import annotations

import datetime as dt

from voxdesk.schema import LANDING_COLUMNS, LANDING_SCHEMA


def landing_rows(spark, rows: list[dict]):
    """A landing-schema DataFrame from partial dicts; missing columns are null."""
    full = [tuple(r.get(c) for c in LANDING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def report_case(spark):
    """The six-row hand-worked case: products, orders, emails, ratings, labels."""
    keys = ["product_name", "order_id", "customer_email", "product_rating", "sentiment", "customer_sentiment_score",
            "customer_support_rating", "resolution_status", "product_issue_type", "staff_email"]
    values = [
        ("kettle", "o1", "a", 5, "Positive", 0.5, 5, "Resolved", "Defective", "s1"),
        ("kettle", "o1", "a", 3, "Negative", -0.25, 1, "Not Resolved", "Defective", "s1"),
        ("kettle", "o2", None, 4, "Neutral", 0.75, 4, "Resolved", "Other", "s2"),
        ("pen", "o3", None, 2, "positive", 0.5, 2, "Unresolved", None, "s2"),
        (None, "o4", "b", 1, "Negative", -1.0, 5, "Not Resolved", "Missing Parts", "s2"),
        ("soap", "o5", "c", None, None, None, 4, None, "Defective", None),
    ]
    rows = [dict(zip(keys, v), feedback_date=dt.date(2026, 3, 1), product_review_text="good") for v in values]
    return landing_rows(spark, rows)
