"""Feedback over time: product metrics day by day, customers after a bad
contact, and the volume that stores can expect."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxdesk.functions.text import normal_key

LOW_RATING_BELOW, HIGH_RATING_FROM = 2.5, 4

PRODUCT_METRICS_HISTORY_SQL = """
WITH f AS (SELECT * FROM feedback_log WHERE product_name IS NOT NULL AND feedback_date IS NOT NULL),
days AS (SELECT DISTINCT product_name, feedback_date FROM f)
SELECT d.product_name, d.feedback_date,
       avg(f.product_rating)::DOUBLE AS avg_product_rating,
       count(DISTINCT f.order_id) AS total_orders,
       count(DISTINCT f.customer_email) AS unique_customers,
       CASE WHEN count(f.customer_email) = 0 THEN NULL
            ELSE sum(f.customer_sentiment_score) / count(f.customer_email) END AS avg_sentiment_score,
       count(*) FILTER (WHERE f.sentiment = 'Positive') AS positive_feedback_count,
       count(*) FILTER (WHERE f.sentiment = 'Negative') AS negative_feedback_count,
       count(*) FILTER (WHERE f.sentiment = 'Neutral') AS neutral_feedback_count
FROM days d JOIN f ON f.product_name = d.product_name AND f.feedback_date <= d.feedback_date
GROUP BY d.product_name, d.feedback_date
"""

LOW_RATING_RECOVERY_SQL = """
WITH contacts AS (
  SELECT lower(trim(customer_email, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS customer_email,
         feedback_date AS contact_date, avg(customer_support_rating)::DOUBLE AS rating
  FROM feedback_log
  WHERE customer_email IS NOT NULL AND feedback_date IS NOT NULL AND customer_support_rating IS NOT NULL GROUP BY 1, 2
),
followed AS (
  SELECT *, lead(contact_date) OVER w AS next_date, lead(rating) OVER w AS next_rating
  FROM contacts WINDOW w AS (PARTITION BY customer_email ORDER BY contact_date)
)
SELECT customer_email, contact_date, rating, next_date, (next_date - contact_date)::INTEGER AS days_to_next,
       next_rating, next_rating >= 4 AS recovered
FROM followed WHERE rating < 2.5
"""


def product_metrics_history(raw: DataFrame) -> DataFrame:
    """The seven product metrics as they stood at the end of every day on which
    the product had feedback.

    Rows are added up per product and day first, and so are the orders and
    customers seen for the first time on a day; the running totals then go over
    one row per day, however many rows a product has."""
    key = ["product_name", "feedback_date"]
    rows = raw.where("product_name IS NOT NULL AND feedback_date IS NOT NULL")
    label = lambda name: F.count_if(F.col("sentiment") == name)
    daily = rows.groupBy(*key).agg(
        F.sum("product_rating").alias("stars"), F.count("product_rating").alias("rated"),
        F.sum("customer_sentiment_score").alias("scores"), F.count("customer_email").alias("emails"),
        label("Positive").alias("positive"), label("Negative").alias("negative"), label("Neutral").alias("neutral"))
    seen = F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("order_id", "customer_email")))).alias("seen")
    firsts = (rows.select(*key, seen).where("seen.value IS NOT NULL").groupBy("product_name", "seen").agg(F.min("feedback_date").alias("feedback_date"))
              .groupBy(*key).agg(F.count_if(F.col("seen.kind") == "order_id").alias("orders"), F.count_if(F.col("seen.kind") == "customer_email").alias("customers")))
    so_far = Window.partitionBy("product_name").orderBy("feedback_date")
    total = lambda c: F.sum(c).over(so_far)
    return daily.join(firsts, key, "left").select(
        *key,
        F.try_divide(total("stars").cast("double"), total("rated")).alias("avg_product_rating"),
        F.coalesce(total("orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(total("customers"), F.lit(0)).alias("unique_customers"),
        F.try_divide(total("scores"), total("emails")).alias("avg_sentiment_score"),
        total("positive").alias("positive_feedback_count"), total("negative").alias("negative_feedback_count"),
        total("neutral").alias("neutral_feedback_count"))


def low_rating_recovery(raw: DataFrame) -> DataFrame:
    """One row per customer and day with a mean support rating below 2.5: the
    customer's next day of contact, and whether its rating was high again."""
    known = raw.where("customer_email IS NOT NULL AND feedback_date IS NOT NULL AND customer_support_rating IS NOT NULL")
    contacts = known.groupBy(normal_key("customer_email").alias("customer_email"), F.col("feedback_date").alias("contact_date")).agg(
        F.avg("customer_support_rating").alias("rating"))
    later = Window.partitionBy("customer_email").orderBy("contact_date")
    followed = contacts.withColumns({"next_date": F.lead("contact_date").over(later), "next_rating": F.lead("rating").over(later)})
    return followed.where(F.col("rating") < LOW_RATING_BELOW).select(
        "customer_email", "contact_date", "rating", "next_date", F.datediff("next_date", "contact_date").alias("days_to_next"),
        "next_rating", (F.col("next_rating") >= HIGH_RATING_FROM).alias("recovered"))


# Forecast ------------------------------------------------------------------------

HORIZON_DAYS = 28
# A store's level is its mean over the last weeks; the shape of a week comes from a year.
LEVEL_DAYS, SEASON_DAYS = 56, 364
# A store's own week counts as much as the week of all stores once it has so many rows.
SHARED_ROWS = 500


def expected_volume(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """store_location, weekday (1 is Sunday) and predicted_rows, learned from the
    counts `daily` of the days from `first` to `last`."""
    length = (last - first).days + 1
    days = Counter((last - dt.timedelta(i)).isoweekday() % 7 + 1 for i in range(min(SEASON_DAYS, length)))
    season = (daily.where(F.col("day").between(last - dt.timedelta(SEASON_DAYS - 1), last))
              .groupBy("store_location", F.dayofweek("day").alias("weekday")).agg(F.sum("n").alias("n")))
    week = {r["weekday"]: r["n"] for r in season.groupBy("weekday").agg(F.sum("n").alias("n")).collect()}

    def of_weekday(numbers: dict[int, float]) -> Column:
        return F.get(F.array(*(F.lit(numbers.get(d, 0) / max(1, sum(numbers.values()))) for d in range(1, 8))), F.col("weekday") - 1)

    recent = daily.where(F.col("day").between(last - dt.timedelta(LEVEL_DAYS - 1), last)).groupBy("store_location").agg(F.sum("n").alias("recent"))
    stores = recent.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7)))).join(season, ["store_location", "weekday"], "left")
    own = F.coalesce("n", F.lit(0))
    share = (own + SHARED_ROWS * of_weekday(week)) / (F.sum(own).over(Window.partitionBy("store_location")) + SHARED_ROWS)
    busier = F.coalesce(F.try_divide(share, of_weekday(days)), F.lit(1.0))
    return stores.select("store_location", "weekday", (F.col("recent") / max(1, min(LEVEL_DAYS, length)) * busier).alias("predicted_rows"))


def staffing_forecast(raw: DataFrame) -> DataFrame:
    """Expected rows per store and day for the four weeks after the newest
    feedback date, and for the four weeks up to it as they would have been
    predicted before, next to what came.

    The forecast is the store's recent daily mean times the share of the
    weekday.  A store without earlier rows is expected to have none.  Only
    counts per store and day are handled after the first step."""
    rows = raw.where("store_location IS NOT NULL AND feedback_date IS NOT NULL")
    daily = rows.groupBy("store_location", F.col("feedback_date").alias("day")).agg(F.count("*").alias("n")).checkpoint()
    first, newest = daily.agg(F.min("day"), F.max("day")).first()
    first, newest = first or dt.date(2000, 1, 1), newest or dt.date(2000, 1, 1)  # no rows: any dates
    month = dt.timedelta(HORIZON_DAYS)
    forecast = (expected_volume(daily, first, newest - month).withColumn("ahead", F.lit(False))
                .unionByName(expected_volume(daily, first, newest).withColumn("ahead", F.lit(True))))
    day = F.explode(F.sequence(F.lit(newest - month + dt.timedelta(1)), F.lit(newest + month)))
    wanted = daily.select("store_location").distinct().withColumn("day", day).withColumns(
        {"ahead": F.col("day") > F.lit(newest), "weekday": F.dayofweek("day")})
    return (wanted.join(forecast, ["store_location", "ahead", "weekday"], "left").join(daily, ["store_location", "day"], "left")
            .select("store_location", "day", F.when(~F.col("ahead"), F.coalesce("n", F.lit(0))).alias("actual_rows"),
                    F.coalesce("predicted_rows", F.lit(0.0)).alias("predicted_rows")))
