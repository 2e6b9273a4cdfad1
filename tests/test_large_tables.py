"""Work per task stays bounded, however large the landing table is."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxdesk.operators import column_profile, models, quality
from voxdesk.operators.products import product_metrics
from voxdesk.plans import erasure, refresh
from voxdesk.schema import LANDING_COLUMNS, PUBLISHED_COLUMNS
from voxdesk.session import scratch_path
from voxdesk.sources import csv_files

from tests.helpers import landing_rows


def file_names(spark, path):
    return {r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").collect()}


def plan_of(df):
    return df._jdf.queryExecution().toString()


def test_profile_does_not_gather_a_columns_values(spark):
    log = landing_rows(spark, [{"order_id": f"o{i}", "product_name": "Lamp"} for i in range(5)])
    profile = column_profile.landing_profile(log)
    assert "SortMergeJoin" not in plan_of(profile)
    found = {r["column_name"]: r for r in profile.collect()}
    assert len(found) == len(LANDING_COLUMNS)
    assert (found["order_id"]["distinct_values"], found["product_name"]["top_rows"], found["staff_name"]["nulls"]) == (5, 5, 5)


def test_themes_are_fitted_on_kept_reviews(spark, monkeypatch):
    assert "InMemoryRelation" in fitted_on(spark, monkeypatch, models.review_topic_clusters)


def test_erasure_joins_new_metrics_without_moving_rows(spark):
    log = landing_rows(spark, [{"order_id": "1", "product_name": "Lamp", "product_rating": 4}, {"order_id": "2"}])
    published = log.select("*", *(F.lit(None).cast("double").alias(c) for c in PUBLISHED_COLUMNS if c not in LANDING_COLUMNS))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = erasure._with_metrics_of(published, product_metrics(log.where("product_name IS NOT NULL")))
        assert "SortMergeJoin" not in plan_of(joined)
        assert {r["order_id"]: r["avg_product_rating"] for r in joined.collect()} == {"1": 4.0, "2": None}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_csv_files_hold_a_limited_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 10)
    path = scratch_path(spark, "csv-pieces")
    csv_files.write_csv(landing_rows(spark, [{"order_id": str(i)} for i in range(35)]).coalesce(1), path)
    assert len([f for f in file_names(spark, path) if f.endswith(".csv")]) == 4
    assert csv_files.read_csv(spark, path, encoding="UTF-8").select("order_id").distinct().count() == 35


def test_staff_effects_of_many_rows_take_few_sweeps(spark):
    # Made-up ratings: three staff members and three products with thousands of rows for each pair.
    log = spark.range(60_000).select(
        F.concat(F.lit("s"), (F.col("id") % 3).cast("string")).alias("staff_email"),
        F.concat(F.lit("p"), F.when(F.col("id") % 7 < 3, F.col("id") % 3).otherwise(F.col("id") % 11 % 3).cast("string")).alias("product_name"),
        (1 + (F.col("id") * (F.col("id") % 3 + 1)) % 13 % 5).cast("int").alias("customer_support_rating"))
    got = {r["staff_email"]: r["staff_effect"] for r in models.staff_rating_effects(log, max_sweeps=10).collect()}
    rows = log.toPandas()
    x = np.column_stack([rows.staff_email == f"s{i}" for i in range(3)] + [rows.product_name == f"p{i}" for i in range(3)]).astype(float)
    y = rows.customer_support_rating.to_numpy(dtype=float)
    want = np.linalg.solve(x.T @ x + 10.0 * np.eye(6), x.T @ (y - y.mean()))
    assert [got[f"s{i}"] for i in range(3)] == pytest.approx(want[:3], abs=1e-6)


class Fitted(Exception):
    """Carries the plan of the rows that a model was to be fitted on."""


def fitted_on(spark, monkeypatch, job, *args):
    class Stop:
        def __init__(self, stages):
            pass

        def fit(self, rows):
            raise Fitted(plan_of(rows))

    monkeypatch.setattr(models, "Pipeline", Stop)
    log = landing_rows(spark, [{"product_review_text": f"good lamp {i}", "sentiment": "Positive", "product_return_status": "Yes"} for i in range(20)])
    with pytest.raises(Fitted) as stopped:
        job(log, *args)
    return str(stopped.value)


@pytest.fixture
def lexicon(spark):
    return spark.createDataFrame([("good", "valence", 1.9)], "token string, kind string, weight double")


def test_labels_are_fitted_on_kept_rows(spark, monkeypatch, lexicon):
    assert "InMemoryRelation" in fitted_on(spark, monkeypatch, models.sentiment_label_classifier, lexicon)


def test_refresh_leaves_stored_rows_in_their_parts(spark, monkeypatch):
    path = scratch_path(spark, "refreshed")
    refresh.publish_layer(landing_rows(spark, [{"order_id": "1", "product_name": "Lamp"}, {"order_id": "2", "product_name": "Desk"}]), path)
    plans, add = [], refresh.add_layer
    monkeypatch.setattr(refresh, "add_layer", lambda rows, to: (plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), add(rows, to)))
    assert refresh.refresh_published(spark, path, landing_rows(spark, [{"order_id": "3", "product_name": "Lamp"}])) == 1
    assert plans[0].index("Union") < plans[0].index("RebalancePartitions")
    assert {(r["order_id"], r["total_orders"]) for r in refresh.read_published(spark, path).collect()} == {("1", 2), ("2", 1), ("3", 2)}


def test_only_rows_with_a_recurring_hash_are_compared(spark):
    day = date(2026, 1, 2)
    log = landing_rows(spark, [{"order_id": "1", "customer_sentiment_score": 0.0}, {"order_id": "1", "customer_sentiment_score": -0.0},
                               {"order_id": "2", "feedback_date": day}, {"order_id": "2"}, {}, {}, {}])
    repeats = quality.duplicate_rows(log)
    assert "LeftSemi" in plan_of(repeats)
    assert {(r["order_id"], r["copies"]) for r in repeats.collect()} == {("1", 2), (None, 3)}
    assert sorted(r["order_id"] or "" for r in quality.dedupe(log).collect()) == ["", "1", "2", "2"]


def test_return_risk_is_fitted_on_even_parts(spark, monkeypatch, lexicon):
    assert "REBALANCE_PARTITIONS" in fitted_on(spark, monkeypatch, models.return_risk_model, lexicon)


def test_json_export_is_compressed(spark):
    path = scratch_path(spark, "json-compressed")
    csv_files.write_json_records(landing_rows(spark, [{"order_id": "1"}]), path, compression="gzip")
    assert [f for f in file_names(spark, path) if f.endswith(".json.gz")]
    line = spark.read.text(path).first()[0]
    assert all(f'"{c}":' in line for c in LANDING_COLUMNS)


def test_keys_of_new_layers_are_found_once(spark, monkeypatch):
    path = scratch_path(spark, "layered")
    refresh.publish_layer(landing_rows(spark, [{"order_id": "1", "product_name": "Lamp"}, {"order_id": "2", "product_name": "Lamp"}, {"order_id": "3"}]), path)
    plans, add = [], refresh.add_layer
    monkeypatch.setattr(refresh, "add_layer", lambda rows, to: (plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), add(rows, to)))
    refresh.refresh_published(spark, path, landing_rows(spark, [{"order_id": "4", "product_name": "Lamp"}, {"order_id": "4", "product_name": "Lamp"}, {"order_id": "5"}]))
    # Stored rows and new ones are read for what they hold, not again for their products.
    assert plans[0].count("Relation [") == 2
    whole = refresh.read_published(spark, path)
    assert whole._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    found = sorted((r["order_id"], r["product_name"], r["total_orders"]) for r in whole.collect())
    assert found == [("1", "Lamp", 3), ("2", "Lamp", 3), ("3", None, None), ("4", "Lamp", 3), ("4", "Lamp", 3), ("5", None, None)]
