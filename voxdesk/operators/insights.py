"""Staff and complaint insights of the notification report.

Rankings are top-k queries: `orderBy(...).limit(k)` plans as a per-partition
top-k followed by a k-row merge, so no task ever holds more than k rows per
input partition.  Ranks are numbered on those k rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxdesk.functions.scores import training_recommendation

LOW_SCORE_BELOW = 2.5
HIGH_SCORE_AT_LEAST = 4
TOP_K = 5

REPORT_INPUT_SQL = """
SELECT staff_email, customer_support_rating AS feedback_score, customer_email,
       resolution_status AS complaint_status, product_issue_type
FROM feedback_log
"""

LOW_FEEDBACK_SQL = """
SELECT row_number() OVER (ORDER BY customer_support_rating, customer_email NULLS LAST,
                                   staff_email NULLS LAST)::INTEGER AS rank,
       staff_email, customer_support_rating AS feedback_score, customer_email
FROM feedback_log
WHERE customer_support_rating < 2.5e0
QUALIFY rank <= 5
"""

WORST_PERFORMERS_SQL = """
SELECT row_number() OVER (ORDER BY customer_support_rating, customer_email NULLS LAST,
                                   staff_email NULLS LAST)::INTEGER AS rank,
       staff_email, customer_support_rating AS feedback_score
FROM feedback_log
WHERE customer_support_rating < 2.5e0
QUALIFY rank <= 5
"""

TRAINING_PLAN_SQL = """
SELECT row_number() OVER (ORDER BY customer_support_rating, customer_email NULLS LAST,
                                   staff_email NULLS LAST)::INTEGER AS rank,
       staff_email, customer_support_rating AS feedback_score,
       CASE WHEN customer_support_rating < 2.0e0 THEN 'Product Knowledge, Customer Handling, Communication Skills'
            WHEN customer_support_rating < 2.5e0 THEN 'Customer Handling, Communication Skills'
            WHEN customer_support_rating < 3.0e0 THEN 'Communication Skills'
            ELSE 'No Training Required' END AS training_recommendation
FROM feedback_log
WHERE customer_support_rating < 2.5e0
QUALIFY rank <= 5
"""

BEST_PERFORMERS_SQL = """
SELECT row_number() OVER (ORDER BY avg(customer_support_rating) DESC, staff_email)::INTEGER AS rank,
       staff_email, avg(customer_support_rating)::DOUBLE AS avg_feedback_score
FROM feedback_log
WHERE customer_support_rating >= 4 AND staff_email IS NOT NULL
GROUP BY staff_email
QUALIFY rank <= 5
"""

COMPLAINT_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE resolution_status = 'Resolved') AS total_resolved,
       count(*) FILTER (WHERE resolution_status = 'Unresolved') AS total_unresolved
FROM feedback_log
"""

ISSUE_BREAKDOWN_SQL = """
SELECT product_issue_type, 100.0e0 * count(*) / sum(count(*)) OVER () AS percentage
FROM feedback_log
WHERE product_issue_type IS NOT NULL
GROUP BY product_issue_type
ORDER BY percentage DESC, product_issue_type
"""


def report_input(analysis: DataFrame) -> DataFrame:
    """The five report columns of every analysed row, copied as stored."""
    return analysis.select(
        "staff_email",
        F.col("customer_support_rating").alias("feedback_score"),
        "customer_email",
        F.col("resolution_status").alias("complaint_status"),
        "product_issue_type",
    )


def _number(df: DataFrame, order: list, k: int) -> DataFrame:
    """Keep the first k rows by `order` and number them 1..k.

    The limit plans as a per-partition top-k; the numbering window then sees
    at most k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def _low_order() -> list:
    return [
        F.col("feedback_score").asc(),
        F.col("customer_email").asc_nulls_last(),
        F.col("staff_email").asc_nulls_last(),
    ]


def low_feedback(report: DataFrame, below: float = LOW_SCORE_BELOW, k: int = TOP_K) -> DataFrame:
    """The k lowest-scored rows with a score below `below` (rows, not people)."""
    low = report.where(F.col("feedback_score") < F.lit(below)).select("staff_email", "feedback_score", "customer_email")
    return _number(low, _low_order(), k).select("rank", "staff_email", "feedback_score", "customer_email")


def worst_performers(report: DataFrame, below: float = LOW_SCORE_BELOW, k: int = TOP_K) -> DataFrame:
    """Staff email and score of the low-feedback rows, ascending by score."""
    return low_feedback(report, below, k).select("rank", "staff_email", "feedback_score")


def training_plan(report: DataFrame, below: float = LOW_SCORE_BELOW, k: int = TOP_K) -> DataFrame:
    """The low-feedback rows with their training recommendation."""
    return low_feedback(report, below, k).select(
        "rank", "staff_email", "feedback_score",
        training_recommendation("feedback_score").alias("training_recommendation"),
    )


def best_performers(report: DataFrame, at_least: int = HIGH_SCORE_AT_LEAST, k: int = TOP_K) -> DataFrame:
    """The k staff emails with the highest mean score among scores >= at_least.

    Filtering happens before averaging, so a person's low scores do not pull
    the mean down.  The per-staff aggregate is partial on the map side."""
    means = (
        report.where((F.col("feedback_score") >= F.lit(at_least)) & F.col("staff_email").isNotNull())
        .groupBy("staff_email")
        .agg(F.avg("feedback_score").cast("double").alias("avg_feedback_score"))
    )
    order = [F.col("avg_feedback_score").desc(), F.col("staff_email").asc()]
    return _number(means, order, k).select("rank", "staff_email", "avg_feedback_score")


def complaint_counts(report: DataFrame, resolved: tuple[str, ...] = ("Resolved",),
                     unresolved: tuple[str, ...] = ("Unresolved",)) -> DataFrame:
    """One row: rows whose status is exactly one of `resolved` / `unresolved`."""
    status = F.col("complaint_status")
    return report.agg(
        F.count_if(status.isin(*resolved)).alias("total_resolved"),
        F.count_if(status.isin(*unresolved)).alias("total_unresolved"),
    )


def issue_breakdown(report: DataFrame) -> DataFrame:
    """Each issue type's percentage of the rows that name an issue, largest first.

    The grouped counts hold one row per issue label; the total is taken over
    that small aggregate, not over the rows."""
    counts = report.where(F.col("product_issue_type").isNotNull()).groupBy("product_issue_type").count()
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(
        "product_issue_type",
        (F.lit(100.0) * F.col("count") / total).alias("percentage"),
    ).orderBy(F.col("percentage").desc(), F.col("product_issue_type").asc())


RECENT_DAYS = 30


def recent_complaint_counts(analysis: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Resolved and unresolved complaints in the `days` days up to the newest
    feedback date: the date-bounded reading of the report's "recently
    resolved" line.  Labels are compared exactly, as in complaint_counts."""
    # Known first, the date can be pushed down to the scan.
    newest = F.lit(analysis.agg(F.max("feedback_date")).first()[0]).cast("date")
    in_window = analysis.where(F.col("feedback_date") > F.date_sub(newest, days))
    return in_window.groupBy(newest.alias("newest")).agg(
        F.count_if(F.col("resolution_status") == "Resolved").alias("recently_resolved"),
        F.count_if(F.col("resolution_status") == "Unresolved").alias("recently_unresolved"),
    ).select(F.date_sub("newest", days - 1).alias("window_start"), F.col("newest").alias("window_end"),
             "recently_resolved", "recently_unresolved")


RECENT_COMPLAINT_COUNTS_SQL = """
WITH n AS (SELECT max(feedback_date) AS newest FROM feedback_log)
SELECT (newest - INTERVAL 29 DAY)::DATE AS window_start, newest AS window_end,
       count(*) FILTER (WHERE resolution_status = 'Resolved') AS recently_resolved,
       count(*) FILTER (WHERE resolution_status = 'Unresolved') AS recently_unresolved
FROM feedback_log, n WHERE feedback_date > newest - INTERVAL 30 DAY GROUP BY newest
"""


def staff_training_needs(analysis: DataFrame) -> DataFrame:
    """Each staff member (normalised email) with the mean of all their support
    ratings and the training tier that mean falls in."""
    per = analysis.where(F.col("staff_email").isNotNull() & F.col("customer_support_rating").isNotNull()).groupBy(
        F.lower(F.trim("staff_email")).alias("staff_email")
    ).agg(F.count(F.lit(1)).alias("rated_rows"), F.avg("customer_support_rating").cast("double").alias("avg_rating"))
    return per.withColumn("training_recommendation", training_recommendation("avg_rating"))


STAFF_TRAINING_NEEDS_SQL = """
SELECT lower(trim(staff_email)) AS staff_email, count(*) AS rated_rows,
       avg(customer_support_rating)::DOUBLE AS avg_rating,
       CASE WHEN avg(customer_support_rating) < 2.0e0 THEN 'Product Knowledge, Customer Handling, Communication Skills'
            WHEN avg(customer_support_rating) < 2.5e0 THEN 'Customer Handling, Communication Skills'
            WHEN avg(customer_support_rating) < 3.0e0 THEN 'Communication Skills'
            ELSE 'No Training Required' END AS training_recommendation
FROM feedback_log WHERE staff_email IS NOT NULL AND customer_support_rating IS NOT NULL GROUP BY 1
"""
