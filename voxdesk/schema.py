"""Schemas and fixed value domains of the feedback tables.

The landing table holds one row per feedback record in 32 nullable columns.
The published table adds seven per-product metrics (39 columns) and the
analysis table adds three scores (42 columns).  Column order matters: every
job projects to these lists so that written tables keep the documented order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 32 landing columns, their Spark types and the declared text widths of
# the original table definition (None: unbounded STRING / numeric / date).
LANDING_FIELDS: list[tuple[str, T.DataType, int | None]] = [
    ("customer_name", T.StringType(), 100),
    ("customer_email", T.StringType(), 255),
    ("customer_gender", T.StringType(), 10),
    ("customer_age_group", T.StringType(), 10),
    ("customer_loyalty_program", T.StringType(), 5),
    ("product_category", T.StringType(), 50),
    ("product_sub_category", T.StringType(), 50),
    ("product_name", T.StringType(), 255),
    ("product_rating", T.IntegerType(), None),
    ("product_review_text", T.StringType(), None),
    ("product_return_status", T.StringType(), 5),
    ("product_issue_type", T.StringType(), 50),
    ("order_id", T.StringType(), 36),
    ("order_status", T.StringType(), 20),
    ("purchase_mode", T.StringType(), 20),
    ("payment_mode", T.StringType(), 20),
    ("discount_applied", T.StringType(), 5),
    ("store_location", T.StringType(), 50),
    ("delivery_status", T.StringType(), 20),
    ("order_fulfillment_time", T.IntegerType(), None),
    ("response_time", T.IntegerType(), None),
    ("follow_up_required", T.StringType(), 5),
    ("feedback_date", T.DateType(), None),
    ("feedback_category", T.StringType(), 50),
    ("feedback_sub_category", T.StringType(), 50),
    ("sentiment", T.StringType(), 10),
    ("customer_sentiment_score", T.DoubleType(), None),
    ("feedback_text_length", T.IntegerType(), None),
    ("customer_support_rating", T.IntegerType(), None),
    ("resolution_status", T.StringType(), 20),
    ("staff_name", T.StringType(), 100),
    ("staff_email", T.StringType(), 255),
]

LANDING_COLUMNS: list[str] = [name for name, _, _ in LANDING_FIELDS]
LANDING_TYPES: dict[str, T.DataType] = {name: dtype for name, dtype, _ in LANDING_FIELDS}
LANDING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in LANDING_FIELDS])
# As the landing table is declared, with the lengths of its texts.
DECLARED_LANDING_SCHEMA = T.StructType(
    [T.StructField(n, T.VarcharType(width) if width else t, True) for n, t, width in LANDING_FIELDS])

METRIC_FIELDS: list[tuple[str, T.DataType]] = [
    ("avg_product_rating", T.DoubleType()),
    ("total_orders", T.LongType()),
    ("unique_customers", T.LongType()),
    ("avg_sentiment_score", T.DoubleType()),
    ("positive_feedback_count", T.LongType()),
    ("negative_feedback_count", T.LongType()),
    ("neutral_feedback_count", T.LongType()),
]
METRIC_COLUMNS: list[str] = [n for n, _ in METRIC_FIELDS]

# customer_feedback: the 32 landing columns then the seven product metrics.
PUBLISHED_COLUMNS: list[str] = LANDING_COLUMNS + METRIC_COLUMNS
PUBLISHED_SCHEMA = T.StructType(
    list(LANDING_SCHEMA.fields) + [T.StructField(n, t, True) for n, t in METRIC_FIELDS]
)

SCORE_FIELDS: list[tuple[str, T.DataType]] = [
    ("sentiment_score", T.DoubleType()),
    ("sentiment_category", T.StringType()),
    ("customer_satisfaction_index", T.DoubleType()),
]


def extend_schema(schema: T.StructType, new_fields: list[tuple[str, T.DataType]]) -> T.StructType:
    """Target schema of a derived table: the source columns followed by new ones."""
    existing = {f.name.lower() for f in schema.fields}
    clash = [n for n, _ in new_fields if n.lower() in existing]
    if clash:
        raise ValueError(f"columns already present in source schema: {clash}")
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in new_fields])


ANALYSIS_SCHEMA = extend_schema(PUBLISHED_SCHEMA, SCORE_FIELDS)
ANALYSIS_COLUMNS: list[str] = [f.name for f in ANALYSIS_SCHEMA.fields]

# Value domains of the generated feedback data (what a clean row looks like).
GENDERS = ["Male", "Female", "Other"]
AGE_GROUPS = ["18-24", "25-34", "35-44", "45-54", "55+"]
YES_NO = ["Yes", "No"]
ISSUE_TYPES = ["Defective", "Missing Parts", "Not as Described", "Other"]
ORDER_STATUSES = ["Confirmed", "Not Confirmed"]
PURCHASE_MODES = ["Online", "Offline"]
PAYMENT_MODES = ["Cash", "Card", "UPI"]
STORE_LOCATIONS = ["New York", "Los Angeles", "Chicago", "Mumbai", "London"]
DELIVERY_STATUSES = ["Delivered", "Pending", "Shipped"]
FEEDBACK_CATEGORIES = ["Quality", "Service", "Price", "Delivery", "Customer Support", "Usability"]
FEEDBACK_SUB_CATEGORIES = ["Excellent", "Good", "Average", "Poor"]
SENTIMENT_LABELS = ["Positive", "Negative", "Neutral"]
RESOLUTION_LABELS = ["Resolved", "Not Resolved", "Unresolved"]
GENERATED_RESOLUTIONS = ["Resolved", "Not Resolved"]

# Channels of the report outbox.
MAIN_CHANNEL = "main"
TRAINING_CHANNEL = "training"


def table_columns(schema: T.StructType) -> list[tuple[int, str, str]]:
    """(position, name, type) of each column, in ordinal order (1-based)."""
    return [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]
