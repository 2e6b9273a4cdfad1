"""Reproducible synthetic landing rows for tests and demos.

Every value is drawn from a hash of (seed, row id, column name), never from
`rand()`, so the same n, seed and as_of date give the same rows under any
partitioning.  `spark.range(n)` spreads the rows over the cluster; the
category tree and staff pool are small fixed dimensions, taken as literal
lists after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxdesk.schema import (
    AGE_GROUPS, DELIVERY_STATUSES, FEEDBACK_CATEGORIES, FEEDBACK_SUB_CATEGORIES, GENDERS, GENERATED_RESOLUTIONS,
    ISSUE_TYPES, LANDING_COLUMNS, LANDING_TYPES, ORDER_STATUSES, PAYMENT_MODES, PURCHASE_MODES, SENTIMENT_LABELS,
    STORE_LOCATIONS, YES_NO,
)

MAX_DIMENSION_ROWS = 100_000
MAX_REVIEW_CHARS = 200

# Word stock of the invented names, products and reviews.
FIRST_NAMES = ["Ada", "Bela", "Cyro", "Dana", "Elio", "Fara", "Gino", "Hana", "Ivo", "Juna", "Kemi", "Lior",
               "Mira", "Noor", "Otto", "Pia", "Quin", "Rhea", "Sami", "Tova"]
LAST_NAMES = ["Arden", "Brook", "Calder", "Dunmore", "Ellery", "Fenwick", "Garrow", "Hale", "Ives", "Jarrow",
              "Kestrel", "Lowell", "Marsh", "Norcott", "Orwin", "Pell"]
EMAIL_DOMAINS = ["example.com", "example.org", "example.net"]
PRODUCT_BRANDS = ["Northwind", "Bluefield", "Cobalt", "Dunes", "Evergreen", "Foxglove"]
PRODUCT_NOUNS = ["Kettle", "Blender", "Toaster", "Notebook", "Pen Set", "Shampoo", "Sponge", "Rice Cooker",
                 "Pillow", "Tea", "Crackers", "Juice"]
REVIEW_SUBJECTS = ["The box", "The item", "Delivery", "The colour", "Support", "The size", "The manual"]
REVIEW_OPINIONS = ["was good", "was bad", "was great", "was not good", "was very nice", "was slow",
                   "was broken", "was fine", "arrived late", "was really helpful", "was okay"]


def _h(seed: int, column: str) -> Column:
    """Non-negative 63-bit hash of (seed, row id, column name)."""
    return F.abs(F.xxhash64(F.lit(seed), F.col("id"), F.lit(column))) % F.lit(2**62)


def _pick(values: list[str], seed: int, column: str) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_h(seed, column) % len(values) + 1).cast("int"))


def _int_between(lo: int, hi: int, seed: int, column: str) -> Column:
    return (F.lit(lo) + _h(seed, column) % (hi - lo + 1)).cast("int")


def _small_list(df: DataFrame, column: str) -> list[str]:
    rows = df.select(column).distinct().limit(MAX_DIMENSION_ROWS + 1).collect()
    if len(rows) > MAX_DIMENSION_ROWS:
        raise ValueError(f"{column}: more than {MAX_DIMENSION_ROWS} values")
    return sorted(r[0] for r in rows if r[0] is not None)


def generate_feedback(spark: SparkSession, n: int, tree: DataFrame, staff: DataFrame, *, seed: int = 7,
                      as_of: dt.date | None = None) -> DataFrame:
    """n synthetic landing rows (32 columns, no nulls)."""
    as_of = as_of or dt.date.today()
    start = dt.date(as_of.year, 1, 1)
    span = (as_of - start).days + 1
    categories = _small_list(tree, "product_category")
    sub_categories = _small_list(tree, "product_sub_category")
    staff_names = _small_list(staff, "staff_name")
    staff_emails = _small_list(staff, "staff_email")
    first = _pick(FIRST_NAMES, seed, "first")
    last = _pick(LAST_NAMES, seed, "last")
    digest = F.md5(F.concat_ws("|", F.lit(seed), F.col("id"), F.lit("order")))
    review = F.concat_ws(
        ", ",
        F.concat_ws(" ", _pick(REVIEW_SUBJECTS, seed, "s1"), _pick(REVIEW_OPINIONS, seed, "o1")),
        F.lower(F.concat_ws(" ", _pick(REVIEW_SUBJECTS, seed, "s2"), _pick(REVIEW_OPINIONS, seed, "o2"))),
    )
    cols = {
        "customer_name": F.concat_ws(" ", first, last),
        "customer_email": F.concat(F.lower(first), F.lit("."), F.lower(last), (_h(seed, "num") % 1000).cast("string"),
                                   F.lit("@"), _pick(EMAIL_DOMAINS, seed, "domain")),
        "customer_gender": _pick(GENDERS, seed, "gender"),
        "customer_age_group": _pick(AGE_GROUPS, seed, "age"),
        "customer_loyalty_program": _pick(YES_NO, seed, "loyalty"),
        "product_category": _pick(categories, seed, "category"),
        "product_sub_category": _pick(sub_categories, seed, "sub_category"),
        "product_name": F.concat_ws(" ", _pick(PRODUCT_BRANDS, seed, "brand"), _pick(PRODUCT_NOUNS, seed, "noun")),
        "product_rating": _int_between(1, 5, seed, "rating"),
        "product_review_text": F.substring(review, 1, MAX_REVIEW_CHARS),
        "product_return_status": _pick(YES_NO, seed, "return"),
        "product_issue_type": _pick(ISSUE_TYPES, seed, "issue"),
        "order_id": F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                                F.substring(digest, 17, 4), F.substring(digest, 21, 12)),
        "order_status": _pick(ORDER_STATUSES, seed, "order_status"),
        "purchase_mode": _pick(PURCHASE_MODES, seed, "purchase"),
        "payment_mode": _pick(PAYMENT_MODES, seed, "payment"),
        "discount_applied": _pick(YES_NO, seed, "discount"),
        "store_location": _pick(STORE_LOCATIONS, seed, "store"),
        "delivery_status": _pick(DELIVERY_STATUSES, seed, "delivery"),
        "order_fulfillment_time": _int_between(1, 7, seed, "fulfilment"),
        "response_time": _int_between(1, 24, seed, "response"),
        "follow_up_required": _pick(YES_NO, seed, "follow_up"),
        "feedback_date": F.date_add(F.lit(start), (_h(seed, "date") % span).cast("int")),
        "feedback_category": _pick(FEEDBACK_CATEGORIES, seed, "fb_category"),
        "feedback_sub_category": _pick(FEEDBACK_SUB_CATEGORIES, seed, "fb_sub"),
        "sentiment": _pick(SENTIMENT_LABELS, seed, "sentiment"),
        "customer_sentiment_score": ((_h(seed, "score") % 2049) - 1024).cast("double") / F.lit(1024.0),
        "feedback_text_length": None,
        "customer_support_rating": _int_between(1, 5, seed, "support"),
        "resolution_status": _pick(GENERATED_RESOLUTIONS, seed, "resolution"),
        "staff_name": _pick(staff_names, seed, "staff_name"),
        "staff_email": _pick(staff_emails, seed, "staff_email"),
    }
    rows = spark.range(n).select(*[c.alias(k) for k, c in cols.items() if c is not None])
    rows = rows.withColumn("feedback_text_length", F.length("product_review_text"))
    return rows.select(*[F.col(c).cast(LANDING_TYPES[c]) for c in LANDING_COLUMNS])
