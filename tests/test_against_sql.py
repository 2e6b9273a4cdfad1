"""Every operator that has a reference SQL statement, compared with DuckDB
on the odd-rows tables (nulls, repeated rows, repeated keys) and on sf0.01."""

from __future__ import annotations

import math

import duckdb
import pytest

from voxdesk.operators import (column_profile, delivery, estimates, feed_fields, history, insights, products, profiles, quality, reports, returns,
                               scoring, textmining)
from voxdesk.schema import LANDING_COLUMNS
from voxdesk.session import read_table
from voxdesk.sources import payloads

TABLES = ["feedback_log", "feedback_payloads", "feedback_csv_files", "product_catalog", "staff_pool",
          "category_tree", "sentiment_lexicon", "outbox_chunks", "outbox_posts"]


def _log(t):
    return t("feedback_log")


def _scored(t):
    return textmining.scored_rows(t("feedback_log"), t("sentiment_lexicon"))


def _report(t):
    return insights.report_input(t("feedback_log"))


CASES = {
    "product_metrics": (products.PRODUCT_METRICS_SQL, lambda t: products.product_metrics(_log(t))),
    "report_input": (insights.REPORT_INPUT_SQL, _report),
    "low_feedback": (insights.LOW_FEEDBACK_SQL, lambda t: insights.low_feedback(_report(t))),
    "worst_performers": (insights.WORST_PERFORMERS_SQL, lambda t: insights.worst_performers(_report(t))),
    "best_performers": (insights.BEST_PERFORMERS_SQL, lambda t: insights.best_performers(_report(t))),
    "training_plan": (insights.TRAINING_PLAN_SQL, lambda t: insights.training_plan(_report(t))),
    "complaint_counts": (insights.COMPLAINT_COUNTS_SQL, lambda t: insights.complaint_counts(_report(t))),
    "issue_breakdown": (insights.ISSUE_BREAKDOWN_SQL, lambda t: insights.issue_breakdown(_report(t))),
    "recent_complaint_counts": (insights.RECENT_COMPLAINT_COUNTS_SQL,
                                lambda t: insights.recent_complaint_counts(_log(t))),
    "staff_training_needs": (insights.STAFF_TRAINING_NEEDS_SQL, lambda t: insights.staff_training_needs(_log(t))),
    "build_customer_feedback": (products.BUILD_CUSTOMER_FEEDBACK_SQL, lambda t: products.stage_feedback(_log(t))),
    "feedback_analysis_scoring": (scoring.FEEDBACK_ANALYSIS_SCORING_SQL,
                                  lambda t: scoring.analyze_feedback(products.stage_feedback(_log(t)),
                                                                     t("sentiment_lexicon"))),
    "json_payload_ingest": (payloads.JSON_PAYLOAD_INGEST_SQL,
                            lambda t: payloads.payload_records(t("feedback_payloads"))),
    "accepted_records": (payloads.ACCEPTED_RECORDS_SQL,
                         lambda t: payloads.accepted_records(t("feedback_payloads")).select(*LANDING_COLUMNS)),
    "report_messages": (reports.REPORT_MESSAGES_SQL, lambda t: reports.report_messages(_report(t))),
    "outbox_rows": (reports.NOTIFICATION_OUTBOX_SQL,
                    lambda t: reports.outbox_rows(reports.report_messages(_report(t)))),
    "message_chunks": (reports.MESSAGE_CHUNKS_SQL, lambda t: reports.review_chunks(_log(t))),
    "approx_top_products": (estimates.APPROX_TOP_PRODUCTS_SQL, lambda t: estimates.approx_top_products(_log(t))),
    "escalation_queue": (textmining.ESCALATION_QUEUE_SQL, lambda t: textmining.escalation_queue(_scored(t))),
    "review_sentiment": (scoring.REVIEW_SENTIMENT_SQL,
                         lambda t: scoring.review_sentiment(_log(t), t("sentiment_lexicon"))),
    "response_time_satisfaction": (textmining.RESPONSE_TIME_SATISFACTION_SQL,
                                   lambda t: textmining.response_time_satisfaction(_scored(t))),
    "satisfaction_by_segment": (textmining.SATISFACTION_BY_SEGMENT_SQL,
                                lambda t: textmining.satisfaction_by_segment(_scored(t))),
    "sentiment_label_agreement": (textmining.SENTIMENT_LABEL_AGREEMENT_SQL,
                                  lambda t: textmining.sentiment_label_agreement(_scored(t))),
    "scaled_score_accuracy": (textmining.SCALED_SCORE_ACCURACY_SQL,
                              lambda t: textmining.scaled_score_accuracy(_scored(t))),
    "customer_sentiment_trend": (textmining.CUSTOMER_SENTIMENT_TREND_SQL,
                                 lambda t: textmining.customer_sentiment_trend(_scored(t))),
    "rejected_payloads": (payloads.REJECTED_PAYLOADS_SQL, lambda t: payloads.rejected_payloads(t("feedback_payloads"))),
    "landing_validation": (quality.LANDING_VALIDATION_SQL,
                           lambda t: quality.landing_validation(_log(t), t("category_tree"))),
    "duplicate_rows": (quality.DUPLICATE_FEEDBACK_ROWS_SQL, lambda t: quality.duplicate_rows(_log(t))),
    "dedupe": (quality.DEDUPE_LANDING_SQL, lambda t: quality.dedupe(_log(t))),
    "category_hierarchy_check": (quality.CATEGORY_HIERARCHY_CHECK_SQL,
                                 lambda t: quality.category_hierarchy_check(_log(t), t("category_tree"))),
    "label_normalization": (quality.LABEL_NORMALIZATION_SQL, lambda t: quality.label_normalization(_log(t))),
    "unknown_products": (quality.UNKNOWN_PRODUCTS_SQL,
                         lambda t: quality.unknown_products(_log(t), t("product_catalog"))),
    "text_length_mismatch": (quality.TEXT_LENGTH_MISMATCH_SQL, lambda t: quality.text_length_mismatch(_log(t))),
    "customer_identity_normalization": (quality.CUSTOMER_IDENTITY_NORMALIZATION_SQL,
                                        lambda t: quality.customer_identity_normalization(_log(t))),
    "review_token_frequencies": (textmining.REVIEW_TOKEN_FREQUENCIES_SQL,
                                 lambda t: textmining.review_token_frequencies(_log(t))),
    "complaint_keywords": (textmining.COMPLAINT_KEYWORDS_SQL,
                           lambda t: textmining.complaint_keywords(_log(t), t("sentiment_lexicon"))),
    "lexicon_coverage": (textmining.LEXICON_COVERAGE_SQL,
                         lambda t: textmining.lexicon_coverage(_log(t), t("sentiment_lexicon"))),
    "product_metrics_history": (history.PRODUCT_METRICS_HISTORY_SQL, lambda t: history.product_metrics_history(_log(t))),
    "low_rating_recovery": (history.LOW_RATING_RECOVERY_SQL, lambda t: history.low_rating_recovery(_log(t))),
    "outbox_delivery_log": (delivery.OUTBOX_DELIVERY_LOG_SQL,
                            lambda t: delivery.delivery_log(t("outbox_chunks"), t("outbox_posts"))),
    "return_spikes": (returns.RETURN_SPIKES_SQL, lambda t: returns.return_spikes(_log(t))),
    "return_training_table": (returns.RETURN_TRAINING_TABLE_SQL, lambda t: returns.return_training_table(_log(t))),
    "landing_profile": (column_profile.LANDING_PROFILE_SQL, lambda t: column_profile.landing_profile(_log(t))),
    "payload_field_drift": (feed_fields.PAYLOAD_FIELD_DRIFT_SQL, lambda t: feed_fields.field_types(t("feedback_payloads"))),
    "repeated_review_texts": (textmining.REPEATED_REVIEW_TEXTS_SQL, lambda t: textmining.repeated_review_texts(_log(t))),
}
for _name in ["staff_scorecard", "product_metrics_by_category", "daily_feedback_trend", "store_location_summary",
              "issue_rate_by_category", "return_rate_by_product", "customer_feedback_history", "repeat_complainers",
              "follow_up_queue", "order_rollup", "staff_resolution_rates", "loyalty_program_comparison",
              "monthly_product_ranking", "payment_mode_mix", "delivery_delay_impact", "weekly_staff_leaderboard",
              "response_sla_by_staff", "product_sentiment_drift", "staff_product_mix"]:
    CASES[_name] = (getattr(profiles, _name.upper() + "_SQL"),
                    (lambda fn: (lambda t: fn(_log(t))))(getattr(profiles, _name)))


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_matches_sql(spark, odd_dir, medium_dir, folder, name):
    data_dir = odd_dir if folder == "odd" else medium_dir
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    sql, op = CASES[name]
    want = con.execute(sql).fetchall()
    got = op(lambda t: read_table(spark, data_dir, t)).collect()
    assert _rows([tuple(r) for r in got]) == _rows(want)
