"""Profiles of the feedback table: staff, products, customers, stores, time.

Each profile is one grouped aggregation with partial (map-side) aggregation;
rankings and period-over-period changes are windows over the aggregated
rows, never over the raw rows, so a window partition holds at most one row
per group of its period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxdesk.functions.text import canonical_label, normal_key
from voxdesk.schema import LANDING_COLUMNS

LOW_BELOW = 2.5
SLA_HOURS = 4
MIN_RATED_ROWS = 20
TOP_PRODUCTS = 5
MIN_UNRESOLVED = 3
UNRESOLVED_LABELS = ["Unresolved", "Not Resolved"]


def _share(cond) -> F.Column:
    return F.count_if(cond) / F.count(F.lit(1))


def _label_is(c: str, label: str):
    return F.lower(F.trim(F.col(c))) == F.lit(label.lower())


def staff_scorecard(raw: DataFrame) -> DataFrame:
    """Per normalised staff email: rows, mean support rating, low ratings,
    resolved share and mean response hours."""
    return raw.where(F.col("staff_email").isNotNull()).groupBy(normal_key("staff_email").alias("staff_email")).agg(
        F.count(F.lit(1)).alias("rows_handled"),
        F.avg("customer_support_rating").cast("double").alias("avg_support_rating"),
        F.count_if(F.col("customer_support_rating") < LOW_BELOW).alias("low_ratings"),
        _share(_label_is("resolution_status", "Resolved")).alias("resolved_share"),
        F.avg("response_time").cast("double").alias("avg_response_hours"),
    )


STAFF_SCORECARD_SQL = """
SELECT lower(trim(staff_email)) AS staff_email, count(*) AS rows_handled,
       avg(customer_support_rating)::DOUBLE AS avg_support_rating,
       count(*) FILTER (WHERE customer_support_rating < 2.5e0) AS low_ratings,
       count(*) FILTER (WHERE lower(trim(resolution_status)) = 'resolved') / count(*) AS resolved_share,
       avg(response_time)::DOUBLE AS avg_response_hours
FROM feedback_log WHERE staff_email IS NOT NULL GROUP BY 1
"""


def product_metrics_by_category(raw: DataFrame) -> DataFrame:
    """Per recorded (category, sub-category): rows, rating mean, distinct
    orders and customers, positive share."""
    return raw.groupBy("product_category", "product_sub_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("product_rating").cast("double").alias("avg_product_rating"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_email").alias("unique_customers"),
        _share(F.col("sentiment") == "Positive").alias("positive_share"),
    )


PRODUCT_METRICS_BY_CATEGORY_SQL = """
SELECT product_category, product_sub_category, count(*) AS rows, avg(product_rating)::DOUBLE AS avg_product_rating,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_email) AS unique_customers,
       count(*) FILTER (WHERE sentiment = 'Positive') / count(*) AS positive_share
FROM feedback_log GROUP BY ALL
"""


def daily_feedback_trend(raw: DataFrame) -> DataFrame:
    """Per feedback day: volume, mean ratings and supplied-sentiment mix."""
    return raw.where(F.col("feedback_date").isNotNull()).groupBy("feedback_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("product_rating").cast("double").alias("avg_product_rating"),
        F.avg("customer_support_rating").cast("double").alias("avg_support_rating"),
        F.avg("customer_sentiment_score").alias("avg_sentiment_score"),
        F.count_if(_label_is("sentiment", "Positive")).alias("positive"),
        F.count_if(_label_is("sentiment", "Negative")).alias("negative"),
        F.count_if(_label_is("sentiment", "Neutral")).alias("neutral"),
    )


DAILY_FEEDBACK_TREND_SQL = """
SELECT feedback_date, count(*) AS rows, avg(product_rating)::DOUBLE AS avg_product_rating,
       avg(customer_support_rating)::DOUBLE AS avg_support_rating,
       avg(customer_sentiment_score) AS avg_sentiment_score,
       count(*) FILTER (WHERE lower(trim(sentiment)) = 'positive') AS positive,
       count(*) FILTER (WHERE lower(trim(sentiment)) = 'negative') AS negative,
       count(*) FILTER (WHERE lower(trim(sentiment)) = 'neutral') AS neutral
FROM feedback_log WHERE feedback_date IS NOT NULL GROUP BY 1
"""


def store_location_summary(raw: DataFrame) -> DataFrame:
    """Per store: volume, mean rating, return, discount and pending shares."""
    return raw.groupBy("store_location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("product_rating").cast("double").alias("avg_product_rating"),
        _share(F.col("product_return_status") == "Yes").alias("return_share"),
        _share(F.col("discount_applied") == "Yes").alias("discount_share"),
        _share(F.col("delivery_status") == "Pending").alias("pending_share"),
    )


STORE_LOCATION_SUMMARY_SQL = """
SELECT store_location, count(*) AS rows, avg(product_rating)::DOUBLE AS avg_product_rating,
       count(*) FILTER (WHERE product_return_status = 'Yes') / count(*) AS return_share,
       count(*) FILTER (WHERE discount_applied = 'Yes') / count(*) AS discount_share,
       count(*) FILTER (WHERE delivery_status = 'Pending') / count(*) AS pending_share
FROM feedback_log GROUP BY 1
"""


def issue_rate_by_category(raw: DataFrame) -> DataFrame:
    """Issue types within each category as a percentage of the category's
    rows that name an issue."""
    counts = (
        raw.where(F.col("product_category").isNotNull() & F.col("product_issue_type").isNotNull())
        .groupBy("product_category", "product_issue_type").agg(F.count(F.lit(1)).alias("rows"))
    )
    total = F.sum("rows").over(Window.partitionBy("product_category"))
    return counts.withColumn("percentage", F.lit(100.0) * F.col("rows") / total)


ISSUE_RATE_BY_CATEGORY_SQL = """
SELECT product_category, product_issue_type, count(*) AS rows,
       100.0e0 * count(*) / sum(count(*)) OVER (PARTITION BY product_category) AS percentage
FROM feedback_log WHERE product_category IS NOT NULL AND product_issue_type IS NOT NULL GROUP BY 1, 2
"""


def return_rate_by_product(raw: DataFrame) -> DataFrame:
    """Per product name: rows, returns, return share, mean rating, defective share."""
    return raw.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("product_return_status") == "Yes").alias("returns"),
        _share(F.col("product_return_status") == "Yes").alias("return_share"),
        F.avg("product_rating").cast("double").alias("avg_product_rating"),
        _share(F.col("product_issue_type") == "Defective").alias("defective_share"),
    )


RETURN_RATE_BY_PRODUCT_SQL = """
SELECT product_name, count(*) AS rows, count(*) FILTER (WHERE product_return_status = 'Yes') AS returns,
       count(*) FILTER (WHERE product_return_status = 'Yes') / count(*) AS return_share,
       avg(product_rating)::DOUBLE AS avg_product_rating,
       count(*) FILTER (WHERE product_issue_type = 'Defective') / count(*) AS defective_share
FROM feedback_log WHERE product_name IS NOT NULL GROUP BY 1
"""


def _unresolved():
    return F.lower(F.trim(F.col("resolution_status"))).isin(*[u.lower() for u in UNRESOLVED_LABELS])


def customer_feedback_history(raw: DataFrame) -> DataFrame:
    """Per normalised customer email: volume, orders, date span, mean rating,
    unresolved complaints."""
    return raw.where(F.col("customer_email").isNotNull()).groupBy(
        normal_key("customer_email").alias("customer_email")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.min("feedback_date").alias("first_date"),
        F.max("feedback_date").alias("last_date"),
        F.avg("product_rating").cast("double").alias("avg_product_rating"),
        F.count_if(_unresolved()).alias("unresolved"),
    )


CUSTOMER_FEEDBACK_HISTORY_SQL = """
SELECT lower(trim(customer_email)) AS customer_email, count(*) AS rows, count(DISTINCT order_id) AS orders,
       min(feedback_date) AS first_date, max(feedback_date) AS last_date,
       avg(product_rating)::DOUBLE AS avg_product_rating,
       count(*) FILTER (WHERE lower(trim(resolution_status)) IN ('unresolved', 'not resolved')) AS unresolved
FROM feedback_log WHERE customer_email IS NOT NULL GROUP BY 1
"""


def repeat_complainers(raw: DataFrame, at_least: int = MIN_UNRESOLVED) -> DataFrame:
    """Customers with at least `at_least` unresolved complaints, most first."""
    return (
        raw.where(F.col("customer_email").isNotNull() & _unresolved())
        .groupBy(normal_key("customer_email").alias("customer_email"))
        .agg(
            F.count(F.lit(1)).alias("unresolved"),
            F.count_distinct("product_name").alias("distinct_products"),
            F.max("feedback_date").alias("last_date"),
        )
        .where(F.col("unresolved") >= at_least)
        .orderBy(F.col("unresolved").desc(), F.col("customer_email").asc())
    )


REPEAT_COMPLAINERS_SQL = """
SELECT lower(trim(customer_email)) AS customer_email, count(*) AS unresolved,
       count(DISTINCT product_name) AS distinct_products, max(feedback_date) AS last_date
FROM feedback_log
WHERE customer_email IS NOT NULL AND lower(trim(resolution_status)) IN ('unresolved', 'not resolved')
GROUP BY 1 HAVING count(*) >= 3 ORDER BY unresolved DESC, customer_email
"""

FOLLOW_UP_COLUMNS = ["customer_email", "order_id", "product_name", "feedback_date", "staff_email",
                     "resolution_status", "customer_support_rating"]


def follow_up_queue(raw: DataFrame) -> DataFrame:
    """Rows needing follow-up that are not resolved, oldest first.

    A row loaded twice, equal in all 32 columns, counts once."""
    resolved = _label_is("resolution_status", "Resolved")
    return (
        raw.where((F.col("follow_up_required") == "Yes") & ~F.coalesce(resolved, F.lit(False)))
        .select(*LANDING_COLUMNS).distinct().select(*FOLLOW_UP_COLUMNS)
        .orderBy(F.col("feedback_date").asc_nulls_last())
    )


FOLLOW_UP_QUEUE_SQL = """
SELECT customer_email, order_id, product_name, feedback_date, staff_email, resolution_status,
       customer_support_rating
FROM (SELECT DISTINCT * FROM feedback_log)
WHERE follow_up_required = 'Yes' AND coalesce(lower(trim(resolution_status)) <> 'resolved', true)
ORDER BY feedback_date NULLS LAST
"""


def order_rollup(raw: DataFrame) -> DataFrame:
    """Per lower-cased order id: rows, products, mean rating, any return, customers."""
    return raw.where(F.col("order_id").isNotNull()).groupBy(F.lower("order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("product_name").alias("products"),
        F.avg("product_rating").cast("double").alias("avg_product_rating"),
        F.bool_or(F.coalesce(F.col("product_return_status") == "Yes", F.lit(False))).alias("any_return"),
        F.count_distinct("customer_email").alias("customers"),
    )


ORDER_ROLLUP_SQL = """
SELECT lower(order_id) AS order_id, count(*) AS rows, count(DISTINCT product_name) AS products,
       avg(product_rating)::DOUBLE AS avg_product_rating,
       bool_or(coalesce(product_return_status = 'Yes', false)) AS any_return,
       count(DISTINCT customer_email) AS customers
FROM feedback_log WHERE order_id IS NOT NULL GROUP BY 1
"""


def staff_resolution_rates(raw: DataFrame) -> DataFrame:
    """Per (normalised staff email, feedback category): rows by resolution outcome."""
    return raw.where(F.col("staff_email").isNotNull()).groupBy(
        normal_key("staff_email").alias("staff_email"), "feedback_category"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_label_is("resolution_status", "Resolved")).alias("resolved"),
        F.count_if(_label_is("resolution_status", "Not Resolved")).alias("not_resolved"),
        F.count_if(_label_is("resolution_status", "Unresolved")).alias("unresolved"),
    )


STAFF_RESOLUTION_RATES_SQL = """
SELECT lower(trim(staff_email)) AS staff_email, feedback_category, count(*) AS rows,
       count(*) FILTER (WHERE lower(trim(resolution_status)) = 'resolved') AS resolved,
       count(*) FILTER (WHERE lower(trim(resolution_status)) = 'not resolved') AS not_resolved,
       count(*) FILTER (WHERE lower(trim(resolution_status)) = 'unresolved') AS unresolved
FROM feedback_log WHERE staff_email IS NOT NULL GROUP BY 1, 2
"""


def loyalty_program_comparison(raw: DataFrame) -> DataFrame:
    """Per loyalty flag: rows, mean ratings, return share, mean supplied score."""
    return raw.groupBy("customer_loyalty_program").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("product_rating").cast("double").alias("avg_product_rating"),
        F.avg("customer_support_rating").cast("double").alias("avg_support_rating"),
        _share(F.col("product_return_status") == "Yes").alias("return_share"),
        F.avg("customer_sentiment_score").alias("avg_sentiment_score"),
    )


LOYALTY_PROGRAM_COMPARISON_SQL = """
SELECT customer_loyalty_program, count(*) AS rows, avg(product_rating)::DOUBLE AS avg_product_rating,
       avg(customer_support_rating)::DOUBLE AS avg_support_rating,
       count(*) FILTER (WHERE product_return_status = 'Yes') / count(*) AS return_share,
       avg(customer_sentiment_score) AS avg_sentiment_score
FROM feedback_log GROUP BY 1
"""


def monthly_product_ranking(raw: DataFrame, min_rows: int = MIN_RATED_ROWS, k: int = TOP_PRODUCTS) -> DataFrame:
    """Top-k products per month by mean rating among products with at least
    `min_rows` rated rows that month."""
    rated = raw.where(
        F.col("product_name").isNotNull() & F.col("feedback_date").isNotNull()
        & F.col("product_rating").between(1, 5)
    )
    per = rated.groupBy(F.trunc("feedback_date", "month").alias("month"), "product_name").agg(
        F.count(F.lit(1)).alias("rated_rows"), F.avg("product_rating").cast("double").alias("avg_product_rating")
    ).where(F.col("rated_rows") >= min_rows)
    w = Window.partitionBy("month").orderBy(
        F.col("avg_product_rating").desc(), F.col("rated_rows").desc(), F.col("product_name").asc()
    )
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "month", "rank", "product_name", "rated_rows", "avg_product_rating"
    )


MONTHLY_PRODUCT_RANKING_SQL = """
WITH p AS (
  SELECT date_trunc('month', feedback_date)::DATE AS month, product_name, count(*) AS rated_rows,
         avg(product_rating)::DOUBLE AS avg_product_rating
  FROM feedback_log
  WHERE product_name IS NOT NULL AND feedback_date IS NOT NULL AND product_rating BETWEEN 1 AND 5
  GROUP BY ALL HAVING count(*) >= 20
)
SELECT month, rank, product_name, rated_rows, avg_product_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY avg_product_rating DESC, rated_rows DESC,
                                                        product_name)::INTEGER AS rank FROM p)
WHERE rank <= 5
"""


def payment_mode_mix(raw: DataFrame) -> DataFrame:
    """Per store: the share of each (purchase mode, payment mode) pair."""
    counts = raw.groupBy("store_location", "purchase_mode", "payment_mode").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("store_location"))
    return counts.withColumn("share", F.col("rows") / total)


PAYMENT_MODE_MIX_SQL = """
SELECT store_location, purchase_mode, payment_mode, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY store_location) AS share
FROM feedback_log GROUP BY 1, 2, 3
"""


def delivery_delay_impact(raw: DataFrame) -> DataFrame:
    """Per (fulfilment days, delivery status): rows, mean in-range rating,
    return share and delivery complaints."""
    in_range = F.when(F.col("product_rating").between(1, 5), F.col("product_rating"))
    return raw.groupBy("order_fulfillment_time", "delivery_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(in_range).cast("double").alias("avg_product_rating"),
        _share(F.col("product_return_status") == "Yes").alias("return_share"),
        F.count_if(F.col("feedback_category") == "Delivery").alias("delivery_complaints"),
    )


DELIVERY_DELAY_IMPACT_SQL = """
SELECT order_fulfillment_time, delivery_status, count(*) AS rows,
       avg(CASE WHEN product_rating BETWEEN 1 AND 5 THEN product_rating END)::DOUBLE AS avg_product_rating,
       count(*) FILTER (WHERE product_return_status = 'Yes') / count(*) AS return_share,
       count(*) FILTER (WHERE feedback_category = 'Delivery') AS delivery_complaints
FROM feedback_log GROUP BY ALL
"""


def weekly_staff_leaderboard(raw: DataFrame) -> DataFrame:
    """Per Monday-starting week: every staff member ranked by mean support rating."""
    rated = raw.where(
        F.col("staff_email").isNotNull() & F.col("feedback_date").isNotNull()
        & F.col("customer_support_rating").isNotNull()
    )
    per = rated.groupBy(
        F.to_date(F.date_trunc("week", F.col("feedback_date").cast("timestamp"))).alias("week"),
        normal_key("staff_email").alias("staff_email"),
    ).agg(F.count(F.lit(1)).alias("rated_rows"),
          F.avg("customer_support_rating").cast("double").alias("avg_support_rating"))
    w = Window.partitionBy("week").orderBy(
        F.col("avg_support_rating").desc(), F.col("rated_rows").desc(), F.col("staff_email").asc()
    )
    return per.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "week", "rank", "staff_email", "rated_rows", "avg_support_rating"
    )


WEEKLY_STAFF_LEADERBOARD_SQL = """
WITH p AS (
  SELECT date_trunc('week', feedback_date)::DATE AS week, lower(trim(staff_email)) AS staff_email,
         count(*) AS rated_rows, avg(customer_support_rating)::DOUBLE AS avg_support_rating
  FROM feedback_log
  WHERE staff_email IS NOT NULL AND feedback_date IS NOT NULL AND customer_support_rating IS NOT NULL
  GROUP BY ALL
)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY avg_support_rating DESC, rated_rows DESC,
                                                       staff_email)::INTEGER AS rank,
       staff_email, rated_rows, avg_support_rating
FROM p
"""


def response_sla_by_staff(raw: DataFrame, hours: int = SLA_HOURS) -> DataFrame:
    """Per (normalised staff email, month): rows answered within `hours` hours."""
    rows = raw.where(
        F.col("staff_email").isNotNull() & F.col("feedback_date").isNotNull() & F.col("response_time").isNotNull()
    )
    return rows.groupBy(
        normal_key("staff_email").alias("staff_email"), F.trunc("feedback_date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("response_time") <= hours).alias("within_sla")
    ).withColumn("sla_share", F.col("within_sla") / F.col("rows"))


RESPONSE_SLA_BY_STAFF_SQL = """
SELECT lower(trim(staff_email)) AS staff_email, date_trunc('month', feedback_date)::DATE AS month,
       count(*) AS rows, count(*) FILTER (WHERE response_time <= 4) AS within_sla,
       count(*) FILTER (WHERE response_time <= 4) / count(*) AS sla_share
FROM feedback_log
WHERE staff_email IS NOT NULL AND feedback_date IS NOT NULL AND response_time IS NOT NULL
GROUP BY 1, 2
"""


def product_sentiment_drift(raw: DataFrame) -> DataFrame:
    """Per (product, month): positive share and its change from the product's
    previous month with rows."""
    per = raw.where(F.col("product_name").isNotNull() & F.col("feedback_date").isNotNull()).groupBy(
        "product_name", F.trunc("feedback_date", "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"), _share(_label_is("sentiment", "Positive")).alias("positive_share"))
    prev = F.lag("positive_share").over(Window.partitionBy("product_name").orderBy("month"))
    return per.withColumn("change", F.col("positive_share") - prev)


PRODUCT_SENTIMENT_DRIFT_SQL = """
WITH p AS (
  SELECT product_name, date_trunc('month', feedback_date)::DATE AS month, count(*) AS rows,
         count(*) FILTER (WHERE lower(trim(sentiment)) = 'positive') / count(*) AS positive_share
  FROM feedback_log WHERE product_name IS NOT NULL AND feedback_date IS NOT NULL GROUP BY ALL
)
SELECT product_name, month, rows, positive_share,
       positive_share - lag(positive_share) OVER (PARTITION BY product_name ORDER BY month) AS change
FROM p
"""


def staff_product_mix(raw: DataFrame) -> DataFrame:
    """Rows per staff member and product category, and their share of the
    staff member's rows."""
    counts = raw.where(F.col("staff_email").isNotNull()).groupBy(
        normal_key("staff_email").alias("staff_email"), "product_category").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("staff_email")))


STAFF_PRODUCT_MIX_SQL = """
WITH c AS (SELECT lower(trim(staff_email)) AS staff, product_category, count(*) AS rows
           FROM feedback_log WHERE staff_email IS NOT NULL GROUP BY 1, 2)
SELECT staff AS staff_email, product_category, rows, rows / sum(rows) OVER (PARTITION BY staff) AS share FROM c
"""
