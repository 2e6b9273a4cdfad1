"""Estimates against exact answers, staff effects against a dense solve, and
learned models against their held-out quality bars."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxdesk.functions.text import canonical_label
from voxdesk.operators import estimates, models
from voxdesk.plans import refresh
from voxdesk.schema import SENTIMENT_LABELS
from voxdesk.session import read_table


def test_distinct_estimates_within_bounds(spark, medium_dir):
    log = read_table(spark, medium_dir, "feedback_log")
    got = {r[0]: r for r in estimates.approx_unique_customers(log).collect()}
    exact = log.groupBy("product_name").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_distinct("customer_email").alias("n")).collect()
    for r in exact:
        g = got[r["product_name"]]
        assert g["rows"] == r["rows"]
        assert abs(g["approx_customers"] - r["n"]) <= (2 if r["n"] < 40 else 0.05 * r["n"])
    got = {r[0]: r for r in estimates.approx_daily_distinct_orders(log).collect()}
    exact = log.where(F.col("feedback_date").isNotNull()).groupBy("feedback_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["feedback_date"]]
        assert g["rows"] == r["rows"]
        assert abs(g["approx_orders"] - r["n"]) <= (2 if r["n"] < 70 else 0.03 * r["n"])


def test_quantiles_are_actual_values_near_the_exact_rank(spark, medium_dir):
    log = read_table(spark, medium_dir, "feedback_log")
    got = {r["staff_email"]: r for r in estimates.approx_response_time_quantiles(log).collect()}
    rows = log.where(F.col("staff_email").isNotNull() & F.col("response_time").isNotNull()).select(
        F.lower(F.trim("staff_email")).alias("s"), "response_time").collect()
    by = {}
    for r in rows:
        by.setdefault(r["s"], []).append(r["response_time"])
    for staff, values in by.items():
        values.sort()
        n = len(values)
        g = got[staff]
        assert g["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == g[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters(spark, medium_dir):
    log = read_table(spark, medium_dir, "feedback_log").where(F.col("product_name").isNotNull())
    total = log.count()
    exact = {r[0]: r[1] for r in log.groupBy("product_name").count().collect()}
    got = {r[0]: r[1] for r in estimates.approx_top_products(log).collect()}
    for name, n in exact.items():
        if n >= 0.015 * total:
            assert name in got
        if n < 0.005 * total:
            assert name not in got
    for name, n in got.items():
        assert abs(n - exact[name]) <= 0.001 * total


def test_staff_effects_equal_dense_ridge_solution(spark, odd_dir):
    log = read_table(spark, odd_dir, "feedback_log")
    rows = log.where(F.col("customer_support_rating").between(1, 5) & F.col("staff_email").isNotNull()
                     & F.col("product_name").isNotNull()).select(
        F.lower(F.trim("staff_email")).alias("s"), "product_name", "customer_support_rating").collect()
    staff = sorted({r[0] for r in rows})
    prods = sorted({r[1] for r in rows})
    si, pi = {s: i for i, s in enumerate(staff)}, {p: i for i, p in enumerate(prods)}
    y = np.array([r[2] for r in rows], dtype=float)
    x = np.zeros((len(rows), len(staff) + len(prods)))
    for k, r in enumerate(rows):
        x[k, si[r[0]]] = 1.0
        x[k, len(staff) + pi[r[1]]] = 1.0
    coef = np.linalg.solve(x.T @ x + 10.0 * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    want = dict(zip(staff, coef[:len(staff)]))
    got = {r["staff_email"]: r["staff_effect"] for r in models.staff_rating_effects(log).collect()}
    assert set(got) == set(want)
    for s in staff:
        assert abs(got[s] - want[s]) <= max(1e-3, 0.01 * abs(want[s]))
    with pytest.raises(RuntimeError):
        models.staff_rating_effects(log, max_sweeps=1)


def test_label_classifier_beats_majority(spark, medium_dir):
    log = read_table(spark, medium_dir, "feedback_log")
    lex = read_table(spark, medium_dir, "sentiment_lexicon")
    pred = models.sentiment_label_classifier(log, lex)
    assert pred.count() == log.where(F.col("product_review_text").isNotNull()).select(
        "product_review_text").distinct().count()
    rows = log.where(F.trim("product_review_text") != "").select(
        "product_review_text", canonical_label("sentiment", SENTIMENT_LABELS).alias("y")).where("y IS NOT NULL")
    held = rows.join(pred.where("held_out"), "product_review_text")
    acc = held.agg(F.avg((F.col("y") == F.col("predicted_label")).cast("double"))).first()[0]
    majority = max(r[1] for r in held.groupBy("y").count().collect()) / held.count()
    assert acc >= majority + 0.10


def test_rating_regressor_and_return_model(spark, medium_dir):
    log = read_table(spark, medium_dir, "feedback_log")
    lex = read_table(spark, medium_dir, "sentiment_lexicon")
    reg = models.rating_regressor(log, lex)
    assert reg.count() == log.where(F.col("product_rating").between(1, 5)).count()
    mean = reg.where(~F.col("held_out")).agg(F.avg("product_rating")).first()[0]
    held = reg.where("held_out")
    mae, base = held.agg(F.avg(F.abs(F.col("predicted_rating") - F.col("product_rating"))),
                         F.avg(F.abs(F.lit(mean) - F.col("product_rating")))).first()
    assert mae <= 0.85 * base
    risk = models.return_risk_model(log, lex)
    assert risk.where((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0
    assert models.roc_auc(risk.where("held_out")) >= 0.65


def test_themes_and_lexicon_proposals(spark, small_dir):
    log = read_table(spark, small_dir, "feedback_log")
    themed = models.review_topic_clusters(log, k=4)
    assert themed.count() == log.count()
    labelled = themed.where(F.trim("product_review_text") != "")
    assert labelled.where(F.col("theme").isNull()).count() == 0
    assert {r[0] for r in themed.select("theme").distinct().collect() if r[0] is not None} <= {0, 1, 2, 3}
    lex = read_table(spark, small_dir, "sentiment_lexicon")
    proposals = models.lexicon_expansion(log, lex, min_rows=5)
    known = {r[0].lower() for r in lex.select("token").collect()}
    assert all(r["token"] not in known and r["rows"] >= 5 for r in proposals.collect())


def test_end_to_end_outbox(spark, small_dir):
    outbox = refresh.feedback_refresh_end_to_end(spark, small_dir).collect()
    seqs = sorted({r["message_seq"] for r in outbox})
    assert seqs == [1, 2, 3, 4]
    assert all(r["channel"] == ("training" if r["message_seq"] == 4 else "main") for r in outbox)
