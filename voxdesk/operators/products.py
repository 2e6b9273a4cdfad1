"""Per-product feedback metrics and the published customer_feedback table.

`product_metrics` is one grouped aggregation: Spark runs it as a partial
(map-side) aggregate followed by a final one, and the two exact distinct
counts are expanded on (product, value) so that a hot product's ids spread
over many reducers instead of landing in one task.

`attach_product_metrics` joins the metrics back to every landing row.  The
metrics side has one row per product name; it is materialised once, its row
count is read, and it is broadcast only when that count is under a bound, so
the landing side (the large one) is never shuffled in the common case.  Above
the bound the join is a shuffle join, and adaptive execution splits the hot
product's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxdesk.schema import LANDING_COLUMNS, METRIC_COLUMNS, PUBLISHED_COLUMNS
from voxdesk.session import spread

# Largest metrics table (rows = distinct product names) that is broadcast:
# a metrics row is under 100 bytes plus its name, so this stays well under
# the usual broadcast budget of executors.
MAX_BROADCAST_PRODUCTS = 500_000

PRODUCT_METRICS_SQL = """
SELECT product_name,
       avg(product_rating)::DOUBLE AS avg_product_rating,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_email) AS unique_customers,
       CASE WHEN count(customer_email) = 0 THEN NULL
            ELSE sum(customer_sentiment_score) / count(customer_email) END AS avg_sentiment_score,
       count(*) FILTER (WHERE sentiment = 'Positive') AS positive_feedback_count,
       count(*) FILTER (WHERE sentiment = 'Negative') AS negative_feedback_count,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral_feedback_count
FROM feedback_log
GROUP BY product_name
"""


BUILD_CUSTOMER_FEEDBACK_SQL = """
WITH m AS (""" + PRODUCT_METRICS_SQL + """)
SELECT f.*, m.avg_product_rating, m.total_orders, m.unique_customers, m.avg_sentiment_score,
       m.positive_feedback_count, m.negative_feedback_count, m.neutral_feedback_count
FROM feedback_log f LEFT JOIN m ON f.product_name = m.product_name
"""


def metric_aggregates() -> list:
    """The seven metric expressions, for use in any grouped aggregation."""
    return [
        F.avg("product_rating").cast("double").alias("avg_product_rating"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_email").alias("unique_customers"),
        # The supplied-score mean divides by the count of known emails, as the
        # source model does; a zero divisor gives null instead of failing.
        F.try_divide(F.sum("customer_sentiment_score"), F.count("customer_email")).alias("avg_sentiment_score"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive_feedback_count"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative_feedback_count"),
        F.count_if(F.col("sentiment") == "Neutral").alias("neutral_feedback_count"),
    ]


def product_metrics(raw: DataFrame) -> DataFrame:
    """One row per product_name (null included) with the seven metrics."""
    return raw.groupBy("product_name").agg(*metric_aggregates())


def attach_product_metrics(raw: DataFrame, metrics: DataFrame,
                           max_broadcast: int = MAX_BROADCAST_PRODUCTS) -> DataFrame:
    """Left-join each landing row to its product's metrics, keeping 39 columns.

    Rows whose product_name is null match nothing and get null metrics.  The
    metrics are checkpointed (cut from their lineage into the shared folder)
    so that counting them and joining them reads the aggregate once.
    """
    metrics = metrics.select("product_name", *METRIC_COLUMNS).checkpoint(eager=True)
    n_products = metrics.count()
    side = F.broadcast(metrics) if n_products <= max_broadcast else metrics
    joined = raw.join(side, "product_name", "left")
    return joined.select(*PUBLISHED_COLUMNS)


def stage_feedback(raw: DataFrame) -> DataFrame:
    """Landing rows with their product metrics: the staging view's rows."""
    raw = spread(raw.select(*LANDING_COLUMNS))
    return attach_product_metrics(raw, product_metrics(raw))
