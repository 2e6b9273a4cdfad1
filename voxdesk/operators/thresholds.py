"""Score limits for Negative and Positive that agree best with supplied labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxdesk.functions.text import normal_key

# Limits in use: Negative up to the first, Positive from the second.
CURRENT_LIMITS = (-0.1, 0.1)
# Limits that no score reaches, as scores lie between -1 and 1.
BELOW_ALL, ABOVE_ALL = -2.0, 2.0


def best_limits(scored: DataFrame) -> DataFrame:
    """The pair lower < upper for which calling rows Negative up to `lower`,
    Positive from `upper` and Neutral between agrees most often with `sentiment`.

    Takes rows with `sentiment` and `sentiment_score`; rows with another label or
    no score do not count.  Returns one row: rows, lower, upper, agreement and
    current_agreement, that of the limits in use; rows is 0 and the rest null
    where nothing counts.

    Every pair of limits calls rows like a pair of scores does, or one beyond
    all scores.  Scores have four decimals, so at most 20,001 counts are left
    after the first step; one pass over them in order finds the best lower limit
    for each upper one."""
    label = normal_key("sentiment")
    count = lambda name: F.count_if(label == name).alias(name)
    # Rows without a score are told by their count: a filter on the score itself would move ahead of the scoring and score every text twice.
    counts = (scored.where(label.isin("negative", "neutral", "positive"))
              .groupBy(F.col("sentiment_score").alias("score")).agg(count("negative"), count("neutral"), count("positive"), F.count("sentiment_score").alias("with_score"))
              .where("with_score > 0").drop("with_score"))
    ends = scored.sparkSession.createDataFrame([(BELOW_ALL, 0, 0, 0), (ABOVE_ALL, 0, 0, 0)], "score double, negative long, neutral long, positive long")
    order = Window.orderBy("score")
    up_to, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # With these limits, rows called right are: negative up to lower, less neutral up to lower, plus neutral before upper, plus positive from upper.
    gains = counts.unionByName(ends).select(
        "*", F.sum(F.col("negative") - F.col("neutral")).over(up_to).alias("as_lower"),
        # Positive from upper is all positive less that before it; summing onwards from every row would take the square of their number.
        (F.coalesce(F.sum(F.col("neutral") - F.col("positive")).over(before), F.lit(0)) + F.sum("positive").over(everywhere)).alias("as_upper"))
    pairs = gains.withColumn("lower", F.max(F.struct("as_lower", "score")).over(before))
    low, high = CURRENT_LIMITS
    score = F.col("score")
    right_now = F.when(score <= low, F.col("negative")).when(score >= high, F.col("positive")).otherwise(F.col("neutral"))
    best = pairs.agg(
        F.sum(F.col("negative") + F.col("neutral") + F.col("positive")).alias("rows"), F.sum(right_now).alias("right_now"),
        F.max(F.when(F.col("lower").isNotNull(), F.struct(
            (F.col("lower.as_lower") + F.col("as_upper")).alias("right"), F.col("lower.score").alias("lower"), score.alias("upper")))).alias("best"))
    known = lambda c: F.when(F.col("rows") > 0, c)
    return best.select("rows", known(F.col("best.lower")).alias("lower"), known(F.col("best.upper")).alias("upper"),
                       F.try_divide("best.right", "rows").alias("agreement"), F.try_divide("right_now", "rows").alias("current_agreement"))
