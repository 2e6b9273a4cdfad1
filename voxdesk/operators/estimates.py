"""Fast estimates: distinct counts by HyperLogLog++, quantiles by the
Greenwald-Khanna sketch, and heavy-hitter products.

Sketches are merged map-side and per group, so a hot group costs one sketch,
not one row per record, in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxdesk.functions.text import normal_key

# The customer sketch has 2**14 registers, a relative standard deviation of
# 0.8%; that of the order sketch is 0.5%.  Allowed errors of 5% and 3% are six
# standard deviations away.
CUSTOMER_SKETCH_BITS = 14
ORDER_RSD = 0.005
QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000  # rank error at most rows / accuracy
HEAVY_SHARE = 0.01


APPROX_TOP_PRODUCTS_SQL = """
SELECT product_name, count(*) AS approx_rows FROM feedback_log WHERE product_name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01e0 * (SELECT count(*) FROM feedback_log WHERE product_name IS NOT NULL)
"""


def approx_unique_customers(raw: DataFrame, bits: int = CUSTOMER_SKETCH_BITS) -> DataFrame:
    """Per product name: exact rows and estimated distinct customer emails.

    Most product names are rare; their sketches hold a few values each and
    only grow with the customers they meet."""
    return raw.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("customer_email", bits)), F.lit(0)).cast("long").alias("approx_customers"),
    )


def approx_daily_distinct_orders(raw: DataFrame, rsd: float = ORDER_RSD) -> DataFrame:
    """Per feedback day: exact rows and estimated distinct order ids."""
    return raw.where(F.col("feedback_date").isNotNull()).groupBy("feedback_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
    )


def approx_response_time_quantiles(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per normalised staff email: rows and the 50th, 90th and 99th percentile
    response hours, each an actual value of that staff member."""
    rows = raw.where(F.col("staff_email").isNotNull() & F.col("response_time").isNotNull())
    q = F.percentile_approx("response_time", QUANTILES, accuracy)
    per = rows.groupBy(normal_key("staff_email").alias("staff_email")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return per.select(
        "staff_email", "rows",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_top_products(raw: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding at least `share` of the rows with a product name.

    Counts are exact per-product counts (combined map-side before the
    shuffle); the threshold is one number computed first, so the filter runs
    in parallel over the per-product counts."""
    named = raw.where(F.col("product_name").isNotNull())
    total = named.count()
    counts = named.groupBy("product_name").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share * total)).select("product_name", "approx_rows")
