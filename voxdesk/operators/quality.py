"""Data-quality checks of the landing table.

All checks are grouped aggregations or joins against the small fixed
dimension tables (category tree, product catalog).  Dimension tables are
broadcast only after their row count has been checked against a bound;
otherwise the join is left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxdesk.functions.text import canonical_label, code_point_length, normal_key
from voxdesk.schema import LANDING_COLUMNS, RESOLUTION_LABELS, SENTIMENT_LABELS

# Dimension tables up to this many rows are broadcast.
MAX_BROADCAST_ROWS = 1_000_000

VALIDATION_RULES = ["rating_range", "sentiment_label", "resolution_label", "hierarchy", "score_range",
                    "missing_product"]


def small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast when it has at most `max_rows` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def landing_validation(raw: DataFrame, tree: DataFrame) -> DataFrame:
    """Every landing row with is_valid and the rules it breaks, in rule order.

    Nulls break no rule except missing_product."""
    pairs = small(tree.select(F.col("product_category").alias("_tc"), F.col("product_sub_category").alias("_ts"))
                  .distinct().withColumn("_pair_ok", F.lit(True)))
    df = raw.select(*LANDING_COLUMNS).join(
        pairs,
        (F.col("product_category") == F.col("_tc")) & (F.col("product_sub_category") == F.col("_ts")),
        "left",
    )

    def out_of(c: str, lo: float, hi: float):
        return F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))

    checks = [
        out_of("product_rating", 1, 5) | out_of("customer_support_rating", 1, 5),
        F.col("sentiment").isNotNull() & ~F.col("sentiment").isin(*SENTIMENT_LABELS),
        F.col("resolution_status").isNotNull() & ~F.col("resolution_status").isin(*RESOLUTION_LABELS),
        F.col("product_category").isNotNull() & F.col("product_sub_category").isNotNull()
        & F.col("_pair_ok").isNull(),
        out_of("customer_sentiment_score", -1.0, 1.0),
        F.col("product_name").isNull(),
    ]
    reasons = F.filter(
        F.array(*[F.when(c, F.lit(rule)) for c, rule in zip(checks, VALIDATION_RULES)]),
        lambda r: r.isNotNull(),
    )
    return df.select(*LANDING_COLUMNS, reasons.alias("reasons")).select(
        *LANDING_COLUMNS, (F.size("reasons") == 0).alias("is_valid"), "reasons"
    )


def write_checked(checked: DataFrame, path: str) -> DataFrame:
    """Write valid rows to `path`/is_valid=true and the others, the quarantine,
    to `path`/is_valid=false, in one pass; return all read back."""
    checked.write.partitionBy("is_valid").parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path).select(*checked.columns)


LANDING_VALIDATION_SQL = """
WITH t AS (SELECT DISTINCT product_category AS tc, product_sub_category AS ts FROM category_tree),
v AS (
  SELECT f.*, list_filter([
      CASE WHEN product_rating NOT BETWEEN 1 AND 5 OR customer_support_rating NOT BETWEEN 1 AND 5
           THEN 'rating_range' END,
      CASE WHEN sentiment NOT IN ('Positive', 'Negative', 'Neutral') THEN 'sentiment_label' END,
      CASE WHEN resolution_status NOT IN ('Resolved', 'Not Resolved', 'Unresolved') THEN 'resolution_label' END,
      CASE WHEN product_category IS NOT NULL AND product_sub_category IS NOT NULL AND t.tc IS NULL
           THEN 'hierarchy' END,
      CASE WHEN customer_sentiment_score NOT BETWEEN -1 AND 1 THEN 'score_range' END,
      CASE WHEN product_name IS NULL THEN 'missing_product' END], lambda r: r IS NOT NULL) AS reasons
  FROM feedback_log f LEFT JOIN t ON f.product_category = t.tc AND f.product_sub_category = t.ts
)
SELECT {cols}, len(reasons) = 0 AS is_valid, reasons FROM v
""".format(cols=", ".join(LANDING_COLUMNS))


def _repeated_hashes(hashed: DataFrame) -> DataFrame:
    """Values of `_hash` that occur at least twice."""
    return small(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash").checkpoint())


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice (all 32 columns equal, nulls
    equal), with their number of copies.

    Hashes are counted first, so that only rows whose hash recurs are held and
    compared in full.  Their copies are counted map-side before the shuffle."""
    rows = raw.select(*LANDING_COLUMNS, F.xxhash64(*LANDING_COLUMNS).alias("_hash"))
    return (rows.join(_repeated_hashes(rows.select("_hash")), "_hash", "left_semi")
            .groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


DUPLICATE_FEEDBACK_ROWS_SQL = """
SELECT {cols}, count(*) AS copies FROM feedback_log GROUP BY ALL HAVING count(*) > 1
""".format(cols=", ".join(LANDING_COLUMNS))


def dedupe(raw: DataFrame) -> DataFrame:
    """Each distinct landing row once.  Only rows whose hash recurs are compared."""
    rows = raw.select(*LANDING_COLUMNS, F.xxhash64(*LANDING_COLUMNS).alias("_hash"))
    repeated = _repeated_hashes(rows.select("_hash"))
    return rows.join(repeated, "_hash", "left_anti").drop("_hash").unionByName(
        rows.join(repeated, "_hash", "left_semi").drop("_hash").distinct())


DEDUPE_LANDING_SQL = "SELECT DISTINCT {cols} FROM feedback_log".format(cols=", ".join(LANDING_COLUMNS))


def category_hierarchy_check(raw: DataFrame, tree: DataFrame) -> DataFrame:
    """Recorded (category, sub-category) pairs that the tree does not hold,
    with their row count and the category the tree gives the sub-category."""
    pairs = (
        raw.where(F.col("product_category").isNotNull() & F.col("product_sub_category").isNotNull())
        .groupBy("product_category", "product_sub_category").agg(F.count(F.lit(1)).alias("rows"))
    )
    t = tree.select("product_category", "product_sub_category").distinct()
    owner = t.groupBy("product_sub_category").agg(F.min("product_category").alias("expected_category"))
    bad = pairs.join(small(t), ["product_category", "product_sub_category"], "left_anti")
    return bad.join(small(owner), "product_sub_category", "left").select(
        "product_category", "product_sub_category", "rows", "expected_category"
    )


CATEGORY_HIERARCHY_CHECK_SQL = """
WITH p AS (SELECT product_category, product_sub_category, count(*) AS rows FROM feedback_log
           WHERE product_category IS NOT NULL AND product_sub_category IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT product_category, product_sub_category FROM category_tree),
o AS (SELECT product_sub_category, min(product_category) AS expected_category FROM t GROUP BY ALL)
SELECT p.product_category, p.product_sub_category, p.rows, o.expected_category
FROM p LEFT JOIN o ON p.product_sub_category = o.product_sub_category
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.product_category = p.product_category
                                    AND t.product_sub_category = p.product_sub_category)
"""


def label_normalization(raw: DataFrame) -> DataFrame:
    """Each raw spelling of the sentiment and resolution labels, its canonical
    label (null when none matches) and its row count."""
    pairs = raw.select(
        F.explode(F.array(
            F.struct(F.lit("sentiment").alias("column_name"), F.col("sentiment").alias("raw_value")),
            F.struct(F.lit("resolution_status").alias("column_name"), F.col("resolution_status").alias("raw_value")),
        )).alias("p")
    ).select("p.column_name", "p.raw_value")
    counts = pairs.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    canonical = (
        F.when(F.col("column_name") == "sentiment", canonical_label("raw_value", SENTIMENT_LABELS))
        .otherwise(canonical_label("raw_value", RESOLUTION_LABELS))
    )
    return counts.select("column_name", "raw_value", canonical.alias("canonical"), "rows")


LABEL_NORMALIZATION_SQL = """
WITH p AS (
  SELECT 'sentiment' AS column_name, sentiment AS raw_value FROM feedback_log
  UNION ALL SELECT 'resolution_status', resolution_status FROM feedback_log
)
SELECT column_name, raw_value,
       CASE WHEN column_name = 'sentiment' THEN
              CASE lower(trim(raw_value)) WHEN 'positive' THEN 'Positive' WHEN 'negative' THEN 'Negative'
                                          WHEN 'neutral' THEN 'Neutral' END
            ELSE CASE lower(trim(raw_value)) WHEN 'resolved' THEN 'Resolved' WHEN 'not resolved' THEN 'Not Resolved'
                                             WHEN 'unresolved' THEN 'Unresolved' END END AS canonical,
       count(*) AS rows
FROM p GROUP BY ALL
"""


def unknown_products(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Product names the catalog does not hold exactly, with volume, date span
    and the catalog name they equal after trimming and lower-casing."""
    per_name = raw.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("feedback_date").alias("first_date"),
        F.max("feedback_date").alias("last_date"),
    )
    names = catalog.select("product_name").distinct()
    unknown = per_name.join(small(names), "product_name", "left_anti")
    near = catalog.groupBy(normal_key("product_name").alias("_nk")).agg(
        F.min("product_name").alias("near_catalog_name"))
    return unknown.join(small(near), normal_key("product_name") == F.col("_nk"), "left").select(
        "product_name", "rows", "first_date", "last_date", "near_catalog_name"
    )


UNKNOWN_PRODUCTS_SQL = """
WITH u AS (SELECT product_name, count(*) AS rows, min(feedback_date) AS first_date, max(feedback_date) AS last_date
           FROM feedback_log WHERE product_name IS NOT NULL
             AND product_name NOT IN (SELECT product_name FROM product_catalog) GROUP BY ALL),
n AS (SELECT lower(trim(product_name)) AS nk, min(product_name) AS near_catalog_name FROM product_catalog GROUP BY 1)
SELECT u.product_name, rows, first_date, last_date, n.near_catalog_name
FROM u LEFT JOIN n ON lower(trim(u.product_name)) = n.nk
"""


def text_length_mismatch(raw: DataFrame) -> DataFrame:
    """Per feedback category: rows checked and rows whose supplied text length
    differs from the review's code-point length."""
    checked = raw.where(F.col("product_review_text").isNotNull() & F.col("feedback_text_length").isNotNull())
    mismatch = code_point_length("product_review_text") != F.col("feedback_text_length")
    return checked.groupBy("feedback_category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(mismatch).alias("mismatches")
    ).withColumn("mismatch_share", F.col("mismatches") / F.col("rows"))


TEXT_LENGTH_MISMATCH_SQL = """
SELECT feedback_category, count(*) AS rows,
       count(*) FILTER (WHERE length(product_review_text) <> feedback_text_length) AS mismatches,
       count(*) FILTER (WHERE length(product_review_text) <> feedback_text_length) / count(*) AS mismatch_share
FROM feedback_log
WHERE product_review_text IS NOT NULL AND feedback_text_length IS NOT NULL
GROUP BY feedback_category
"""


def customer_identity_normalization(raw: DataFrame) -> DataFrame:
    """Per normalised email: stored spellings, rows and distinct names."""
    return raw.where(F.col("customer_email").isNotNull()).groupBy(
        normal_key("customer_email").alias("normal_email")
    ).agg(
        F.count_distinct("customer_email").alias("variants"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_name").alias("names"),
    )


CUSTOMER_IDENTITY_NORMALIZATION_SQL = """
SELECT lower(trim(customer_email)) AS normal_email, count(DISTINCT customer_email) AS variants,
       count(*) AS rows, count(DISTINCT customer_name) AS names
FROM feedback_log WHERE customer_email IS NOT NULL GROUP BY 1
"""
