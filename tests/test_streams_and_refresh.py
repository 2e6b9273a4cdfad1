"""Streaming restarts, incremental refresh, the end-to-end chain and
synthetic rows."""

from __future__ import annotations

import datetime as dt
import json
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from voxdesk.operators import synthetic
from voxdesk.operators.products import product_metrics, stage_feedback
from voxdesk.plans import ingest, publishing, refresh
from voxdesk.schema import LANDING_COLUMNS
from voxdesk.session import read_table, scratch_path
from voxdesk.sources import payloads
from voxdesk.sources.layers import add_layer, count_layers


def _split_payloads(spark, data_dir, parts: int):
    """The payload table written as `parts` folders of files, oldest first."""
    src = read_table(spark, data_dir, "feedback_payloads")
    bounds = src.select(F.ntile(parts).over(Window.orderBy("received_at", "batch_id")).alias("part"), *src.columns)
    root = scratch_path(spark, "payload-parts")
    for p in range(1, parts + 1):
        bounds.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{root}/part{p}")
    return root


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir):
    log = read_table(spark, odd_dir, "feedback_log").select(*LANDING_COLUMNS)
    new = payloads.accepted_records(read_table(spark, odd_dir, "feedback_payloads")).select(*LANDING_COLUMNS)
    full = stage_feedback(log.unionByName(new))
    # Marked so that a product that is worked out anew loses the mark.
    marked = scratch_path(spark, "marked")
    add_layer(stage_feedback(log).withColumn("total_orders", F.lit(-1).cast("long")), marked)
    assert refresh.refresh_published(spark, marked, new) == new.count()
    after = refresh.read_published(spark, marked)
    named = new.select("product_name").where("product_name IS NOT NULL").distinct()
    both = lambda df: df.join(named, "product_name", "left_semi")
    assert both(after).exceptAll(both(full)).count() == 0 and both(full).exceptAll(both(after)).count() == 0
    others = after.where("product_name IS NOT NULL").join(named, "product_name", "left_anti")
    assert others.count() > 0 and others.where("total_orders <> -1").count() == 0
    assert after.count() == full.count()
    written = spark.read.parquet(f"{marked}/layer=1")
    assert written.where("product_name IS NOT NULL").join(named, "product_name", "left_anti").count() == 0

    path = scratch_path(spark, "published")
    refresh.publish_layer(log, path)
    half = F.xxhash64("order_id") % 2 == 0
    for part in (new.where(half), new.where(~F.coalesce(half, F.lit(False)))):
        refresh.refresh_published(spark, path, part)
    whole = refresh.read_published(spark, path)
    assert whole.exceptAll(full).count() == 0 and full.exceptAll(whole).count() == 0
    assert refresh.refresh_published(spark, path, new.where(F.lit(False))) == 0 and count_layers(spark, path) == 3


def test_synthetic_rows_are_reproducible_and_in_domain(spark, small_dir):
    tree, staff = read_table(spark, small_dir, "category_tree"), read_table(spark, small_dir, "staff_pool")
    as_of = dt.date(2026, 6, 30)
    a = synthetic.generate_feedback(spark, 2000, tree, staff, seed=3, as_of=as_of)
    b = synthetic.generate_feedback(spark, 2000, tree, staff, seed=3, as_of=as_of).repartition(5)
    assert a.exceptAll(b).count() == 0 and a.count() == 2000
    row = a.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in LANDING_COLUMNS]).first()
    assert all(v == 0 for v in row)
    stats = a.agg(F.min("feedback_date"), F.max("feedback_date"), F.min("product_rating"), F.max("product_rating"),
                  F.max("feedback_text_length"), F.min("customer_sentiment_score"),
                  F.max("customer_sentiment_score")).first()
    assert stats[0] >= dt.date(2026, 1, 1) and stats[1] <= as_of
    assert (stats[2], stats[3]) == (1, 5) and stats[4] <= 200 and -1 <= stats[5] and stats[6] <= 1
    assert a.where(F.length("product_review_text") != F.col("feedback_text_length")).count() == 0
    cats = {r[0] for r in tree.select("product_category").collect()}
    assert {r[0] for r in a.select("product_category").distinct().collect()} <= cats
    c = synthetic.generate_feedback(spark, 2000, tree, staff, seed=4, as_of=as_of)
    assert c.exceptAll(a).count() > 0


def test_jobs_over_named_tables_replace_them(spark, small_dir):
    for _ in range(2):
        published = publishing.build_customer_feedback(spark, small_dir)
        assert spark.table(publishing.PUBLISHED_TABLE).count() == published.count()
    assert spark.table(publishing.STAGE_VIEW).count() == published.count()
    listed = [tuple(r) for r in publishing.analysis_schema(spark, small_dir).collect()]
    assert len(listed) == 42 and listed[0] == (1, "customer_name", "string") and listed[-1][1:] == ("customer_satisfaction_index", "double")


def test_streamed_load_takes_in_each_delivery_once(spark, odd_dir):
    before = spark.table(ingest.LANDING_TABLE).count() if spark.catalog.tableExists(ingest.LANDING_TABLE) else 0
    first = ingest.landing_table_load(spark, odd_dir).count()
    assert ingest.landing_table_load(spark, odd_dir).count() == first == spark.table(ingest.LANDING_TABLE).count() - before


def test_sources_add_up_in_the_landing_table(spark, odd_dir, small_dir):
    loads = [(ingest.landing_table_load, odd_dir), (ingest.landing_table_load, small_dir), (ingest.csv_landing_load, small_dir)]
    for _ in range(2):
        rows = [load(spark, folder).count() for load, folder in loads]
        assert all(rows) and spark.table(ingest.LANDING_TABLE).count() == sum(rows)
