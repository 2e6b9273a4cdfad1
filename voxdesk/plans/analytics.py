"""Quality checks, profiles, text views and estimates over a folder of
feedback tables.  Each job takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from voxdesk.operators import column_profile, delivery, estimates, history, models, profiles, quality, returns, synthetic, textmining, thresholds
from voxdesk.session import read_table, scratch_path
from voxdesk.sources import landing


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback_log")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return textmining.scored_rows(_log(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))


# Quality -----------------------------------------------------------------------

def landing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landing row; write valid rows to a clean table and the
    others, with their reasons, to a quarantine; return both read back."""
    checked = quality.landing_validation(_log(spark, data_dir), read_table(spark, data_dir, "category_tree"))
    return quality.write_checked(checked, scratch_path(spark, "validation"))


def duplicate_feedback_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(_log(spark, data_dir))


def category_hierarchy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_hierarchy_check(_log(spark, data_dir), read_table(spark, data_dir, "category_tree"))


def label_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_normalization(_log(spark, data_dir))


def unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_products(_log(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def text_length_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.text_length_mismatch(_log(spark, data_dir))


def customer_identity_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_identity_normalization(_log(spark, data_dir))


# Profiles ----------------------------------------------------------------------

def staff_scorecard(spark, data_dir):
    return profiles.staff_scorecard(_log(spark, data_dir))


def product_metrics_by_category(spark, data_dir):
    return profiles.product_metrics_by_category(_log(spark, data_dir))


def daily_feedback_trend(spark, data_dir):
    return profiles.daily_feedback_trend(_log(spark, data_dir))


def store_location_summary(spark, data_dir):
    return profiles.store_location_summary(_log(spark, data_dir))


def issue_rate_by_category(spark, data_dir):
    return profiles.issue_rate_by_category(_log(spark, data_dir))


def return_rate_by_product(spark, data_dir):
    return profiles.return_rate_by_product(_log(spark, data_dir))


def customer_feedback_history(spark, data_dir):
    return profiles.customer_feedback_history(_log(spark, data_dir))


def repeat_complainers(spark, data_dir):
    return profiles.repeat_complainers(_log(spark, data_dir))


def follow_up_queue(spark, data_dir):
    return profiles.follow_up_queue(_log(spark, data_dir))


def order_rollup(spark, data_dir):
    return profiles.order_rollup(_log(spark, data_dir))


def staff_resolution_rates(spark, data_dir):
    return profiles.staff_resolution_rates(_log(spark, data_dir))


def loyalty_program_comparison(spark, data_dir):
    return profiles.loyalty_program_comparison(_log(spark, data_dir))


def monthly_product_ranking(spark, data_dir):
    return profiles.monthly_product_ranking(_log(spark, data_dir))


def payment_mode_mix(spark, data_dir):
    return profiles.payment_mode_mix(_log(spark, data_dir))


def delivery_delay_impact(spark, data_dir):
    return profiles.delivery_delay_impact(_log(spark, data_dir))


def weekly_staff_leaderboard(spark, data_dir):
    return profiles.weekly_staff_leaderboard(_log(spark, data_dir))


def response_sla_by_staff(spark, data_dir):
    return profiles.response_sla_by_staff(_log(spark, data_dir))


def product_sentiment_drift(spark, data_dir):
    return profiles.product_sentiment_drift(_log(spark, data_dir))


# Text and scores -----------------------------------------------------------------

def review_token_frequencies(spark, data_dir):
    return textmining.review_token_frequencies(_log(spark, data_dir))


def complaint_keywords(spark, data_dir):
    return textmining.complaint_keywords(_log(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))


def lexicon_coverage(spark, data_dir):
    return textmining.lexicon_coverage(_log(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))


def repeated_review_texts(spark, data_dir):
    return textmining.repeated_review_texts(_log(spark, data_dir))


def response_time_satisfaction(spark, data_dir):
    return textmining.response_time_satisfaction(_scored(spark, data_dir))


def satisfaction_by_segment(spark, data_dir):
    return textmining.satisfaction_by_segment(_scored(spark, data_dir))


def sentiment_label_agreement(spark, data_dir):
    return textmining.sentiment_label_agreement(_scored(spark, data_dir))


def scaled_score_accuracy(spark, data_dir):
    return textmining.scaled_score_accuracy(_scored(spark, data_dir))


# Estimates -----------------------------------------------------------------------

def approx_unique_customers(spark, data_dir):
    return estimates.approx_unique_customers(_log(spark, data_dir))


def approx_response_time_quantiles(spark, data_dir):
    return estimates.approx_response_time_quantiles(_log(spark, data_dir))


def approx_top_products(spark, data_dir):
    return estimates.approx_top_products(_log(spark, data_dir))


def approx_daily_distinct_orders(spark, data_dir):
    return estimates.approx_daily_distinct_orders(_log(spark, data_dir))


# Synthetic rows ----------------------------------------------------------------

SYNTHETIC_SEED = 7
SYNTHETIC_AS_OF = datetime.date(2026, 12, 31)


def synthetic_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic landing rows as the landing table holds, drawn from
    the folder's category tree and staff pool."""
    n = _log(spark, data_dir).count()
    return synthetic.generate_feedback(
        spark, n, read_table(spark, data_dir, "category_tree"), read_table(spark, data_dir, "staff_pool"),
        seed=SYNTHETIC_SEED, as_of=SYNTHETIC_AS_OF,
    )


# Learned views ---------------------------------------------------------------------

def staff_rating_effects(spark, data_dir):
    return models.staff_rating_effects(_log(spark, data_dir))


def sentiment_label_classifier(spark, data_dir):
    return models.sentiment_label_classifier(_log(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))


def rating_regressor(spark, data_dir):
    return models.rating_regressor(_log(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))


def return_risk_model(spark, data_dir):
    return models.return_risk_model(_log(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))


def review_topic_clusters(spark, data_dir):
    return models.review_topic_clusters(_log(spark, data_dir))


def lexicon_expansion(spark, data_dir):
    return models.lexicon_expansion(_log(spark, data_dir), read_table(spark, data_dir, "sentiment_lexicon"))


def escalation_queue(spark, data_dir):
    """Unresolved complaints with a negative review and a low support rating, oldest first."""
    return textmining.escalation_queue(_scored(spark, data_dir))


def customer_sentiment_trend(spark, data_dir):
    """Monthly sentiment of each customer and its change, to spot customers turning negative."""
    return textmining.customer_sentiment_trend(_scored(spark, data_dir))


def staff_product_mix(spark, data_dir):
    """How each staff member's rows spread over product categories."""
    return profiles.staff_product_mix(_log(spark, data_dir))


def product_metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's metrics as they stood on every feedback day."""
    return history.product_metrics_history(read_table(spark, data_dir, "feedback_log"))


def low_rating_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether customers came back after a badly rated contact, and how it went."""
    return history.low_rating_recovery(read_table(spark, data_dir, "feedback_log"))


def staffing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily feedback per store for the next four weeks, with a back-test."""
    return history.staffing_forecast(read_table(spark, data_dir, "feedback_log"))


def outbox_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which report messages arrived, failed or were never sent."""
    return delivery.delivery_log(read_table(spark, data_dir, "outbox_chunks"), read_table(spark, data_dir, "outbox_posts"))


def return_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that come back far more often than in the four weeks before."""
    return returns.return_spikes(_log(spark, data_dir))


def return_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows for training return models, with only what was known before each day."""
    return returns.return_training_table(_log(spark, data_dir))


def landing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values, lengths and ranges of every landing column."""
    return column_profile.landing_profile(_log(spark, data_dir))


def sentiment_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score limits for Negative and Positive that fit the supplied labels best."""
    return thresholds.best_limits(_scored(spark, data_dir).where("product_review_text IS NOT NULL"))
