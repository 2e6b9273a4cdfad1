"""Returned products: sudden rises, and training rows for models that predict
returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxdesk.functions.text import normal_key

# A day is compared with the calendar days before it, this many.
BASE_DAYS = 28
DEVIATIONS = 3

RETURN_SPIKES_SQL = """
WITH daily AS (
  SELECT product_name, feedback_date AS day, count(*) AS returns FROM feedback_log
  WHERE product_name IS NOT NULL AND feedback_date IS NOT NULL AND product_return_status = 'Yes' GROUP BY 1, 2
),
calendar AS (SELECT *, unnest(generate_series(1, 28)) AS back FROM daily),
filled AS (
  SELECT c.product_name, c.day, c.returns, coalesce(b.returns, 0) AS before
  FROM calendar c LEFT JOIN daily b ON b.product_name = c.product_name AND b.day = c.day - c.back::INTEGER
),
limits AS (
  SELECT product_name, day, returns, avg(before) AS expected_returns,
         avg(before) + 3 * greatest(1, stddev_pop(before)) AS upper_limit
  FROM filled GROUP BY 1, 2, 3
)
SELECT *, returns > upper_limit + 0.000001 AS alert FROM limits
WHERE day >= (SELECT min(feedback_date) + 28 FROM feedback_log)
"""

RETURN_TRAINING_TABLE_SQL = """
WITH f AS (
  SELECT row_number() OVER () AS id, feedback_date, product_name, product_return_status AS status, product_rating, customer_support_rating,
         lower(trim(customer_email, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS customer_email,
         lower(trim(staff_email, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS staff_email
  FROM feedback_log WHERE feedback_date IS NOT NULL
),
product AS (
  SELECT a.id, count(b.id) AS n, count(b.id) FILTER (WHERE b.status = 'Yes') AS returns, avg(b.product_rating) AS rating
  FROM f a LEFT JOIN f b ON b.product_name = a.product_name AND b.feedback_date < a.feedback_date
  WHERE a.product_name IS NOT NULL GROUP BY a.id
),
customer AS (
  SELECT a.id, count(b.id) AS n, count(b.id) FILTER (WHERE b.status = 'Yes') AS returns,
         (any_value(a.feedback_date) - max(b.feedback_date))::INTEGER AS since
  FROM f a LEFT JOIN f b ON b.customer_email = a.customer_email AND b.feedback_date < a.feedback_date
  WHERE a.customer_email IS NOT NULL GROUP BY a.id
),
staff AS (
  SELECT a.id, count(b.id) AS n, avg(b.customer_support_rating) AS rating
  FROM f a LEFT JOIN f b ON b.staff_email = a.staff_email AND b.feedback_date < a.feedback_date
  WHERE a.staff_email IS NOT NULL GROUP BY a.id
)
SELECT f.feedback_date, f.product_name, f.customer_email, f.staff_email, f.status = 'Yes' AS returned,
       product.n, product.returns, product.rating, customer.n, customer.returns, customer.since, staff.n, staff.rating
FROM f LEFT JOIN product USING (id) LEFT JOIN customer USING (id) LEFT JOIN staff USING (id)
WHERE f.status IN ('Yes', 'No')
"""


def return_spikes(raw: DataFrame) -> DataFrame:
    """Returns per product and day, next to what the four weeks before let
    expect; `alert` marks days far above that.

    Days without returns count as zero.  Days less than four weeks after the
    table's first are left out, as they have nothing to be compared with.  The
    window goes over one row per product and day."""
    returned = raw.where("product_name IS NOT NULL AND feedback_date IS NOT NULL AND product_return_status = 'Yes'")
    daily = returned.groupBy("product_name", F.col("feedback_date").alias("day")).agg(F.count("*").alias("returns"))
    before = Window.partitionBy("product_name").orderBy(F.unix_date("day")).rangeBetween(-BASE_DAYS, -1)
    total = F.coalesce(F.sum("returns").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("returns") * F.col("returns")).over(before), F.lit(0))
    # Whole numbers up to the root, so that equal days give a deviation of exactly zero.
    deviation = F.sqrt(BASE_DAYS * F.col("squares") - F.col("total") * F.col("total")) / BASE_DAYS
    expected = F.col("total") / BASE_DAYS
    limits = daily.withColumns({"total": total, "squares": squares}).select(
        "product_name", "day", "returns", expected.alias("expected_returns"),
        (expected + DEVIATIONS * F.greatest(F.lit(1.0), deviation)).alias("upper_limit"))
    first = raw.agg(F.min("feedback_date")).scalar()
    return limits.where(F.col("day") >= F.date_add(first, BASE_DAYS)).withColumn("alert", F.col("returns") > F.col("upper_limit") + 1e-6)


def _earlier(rows: DataFrame, key: str, totals: dict[str, Column]) -> DataFrame:
    """Per key and day, the sums of `totals` over the key's earlier days (0
    without any), and `<key>_last`, the latest of these days."""
    daily = rows.where(F.col(key).isNotNull()).groupBy(key, "feedback_date").agg(*(c.alias(name) for name, c in totals.items()))
    order = Window.partitionBy(key).orderBy("feedback_date")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    return daily.select(key, "feedback_date", F.lag("feedback_date").over(order).alias(f"{key}_last"),
                        *(F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in totals))


def return_training_table(raw: DataFrame) -> DataFrame:
    """One row per feedback row that says whether the product was returned, with
    what was known of its product, customer and staff member before that day.

    Rows of the same day or later never count, so a model trained on this table
    sees nothing that it would not have at the time.  A row without a product
    name or email has nulls in that one's columns.  History is added up per key
    and day before it is joined, however many rows a product has."""
    rows = raw.where("feedback_date IS NOT NULL").select(
        "feedback_date", "product_name", normal_key("customer_email").alias("customer_email"), normal_key("staff_email").alias("staff_email"),
        "product_return_status", "product_rating", "customer_support_rating")
    returns = F.count_if(F.col("product_return_status") == "Yes")
    product = _earlier(rows, "product_name", {
        "product_prior_rows": F.count("*"), "product_prior_returns": returns, "stars": F.sum("product_rating"), "starred": F.count("product_rating")})
    customer = _earlier(rows, "customer_email", {"customer_prior_rows": F.count("*"), "customer_prior_returns": returns})
    staff = _earlier(rows, "staff_email", {
        "staff_prior_rows": F.count("*"), "marks": F.sum("customer_support_rating"), "marked": F.count("customer_support_rating")})
    return (
        rows.where(F.col("product_return_status").isin("Yes", "No"))
        .join(product, ["product_name", "feedback_date"], "left")
        .join(customer, ["customer_email", "feedback_date"], "left")
        .join(staff, ["staff_email", "feedback_date"], "left")
        .select("feedback_date", "product_name", "customer_email", "staff_email", (F.col("product_return_status") == "Yes").alias("returned"),
                "product_prior_rows", "product_prior_returns", F.try_divide("stars", "starred").alias("product_prior_rating"),
                "customer_prior_rows", "customer_prior_returns", F.datediff("feedback_date", "customer_email_last").alias("customer_days_since"),
                "staff_prior_rows", F.try_divide("marks", "marked").alias("staff_prior_rating"))
    )
