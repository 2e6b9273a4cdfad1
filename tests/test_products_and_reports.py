"""Product metrics, the published table, report rankings and messages on a
hand-worked case, plus chunking laws and plan shape."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from voxdesk.operators import insights
from voxdesk.operators.products import product_metrics, stage_feedback
from voxdesk.operators.reports import chunk_text, outbox_rows, report_messages
from voxdesk.schema import PUBLISHED_COLUMNS
from voxdesk.session import read_table
from tests.helpers import report_case


def test_product_metrics_hand_worked(spark):
    got = {r["product_name"]: tuple(r)[1:] for r in product_metrics(report_case(spark)).collect()}
    assert got["kettle"] == (4.0, 2, 1, 0.5, 1, 1, 1)
    assert got["pen"] == (2.0, 1, 0, None, 0, 0, 0)
    assert got["soap"] == (None, 1, 1, None, 0, 0, 0)
    assert got[None] == (1.0, 1, 1, -1.0, 0, 1, 0)


def test_staged_rows_keep_count_order_and_null_names(spark):
    staged = stage_feedback(report_case(spark))
    assert staged.columns == PUBLISHED_COLUMNS
    rows = staged.collect()
    assert len(rows) == 6
    null_named = [r for r in rows if r["product_name"] is None]
    assert all(r["total_orders"] is None and r["avg_product_rating"] is None for r in null_named)
    kettles = [r for r in rows if r["product_name"] == "kettle"]
    assert {r["avg_sentiment_score"] for r in kettles} == {0.5}


def test_rankings_counts_and_shares(spark):
    report = insights.report_input(report_case(spark))
    assert [tuple(r) for r in insights.worst_performers(report).collect()] == [(1, "s1", 1), (2, "s2", 2)]
    assert [tuple(r) for r in insights.best_performers(report).collect()] == [(1, "s1", 5.0), (2, "s2", 4.5)]
    plan = insights.training_plan(report).collect()
    assert [r["training_recommendation"] for r in plan] == [
        "Product Knowledge, Customer Handling, Communication Skills", "Customer Handling, Communication Skills"]
    assert tuple(insights.complaint_counts(report).first()) == (2, 1)
    issues = [(r[0], round(r[1], 9)) for r in insights.issue_breakdown(report).collect()]
    assert issues == [("Defective", 60.0), ("Missing Parts", 20.0), ("Other", 20.0)]


def test_rankings_do_not_depend_on_partitioning(spark, medium_dir):
    report = insights.report_input(read_table(spark, medium_dir, "feedback_log"))
    for op in (insights.low_feedback, insights.best_performers):
        a = op(report.repartition(7)).collect()
        b = op(report.coalesce(1)).collect()
        assert a == b


def test_messages_headings_and_tables(spark):
    msgs = {r["message_seq"]: r for r in report_messages(insights.report_input(report_case(spark))).collect()}
    assert [msgs[i]["channel"] for i in (1, 2, 3, 4)] == ["main", "main", "main", "training"]
    assert msgs[1]["text"].startswith("📉 **Feedback Analysis**:\nTop 5 Staff with Low Feedback:\n<table border=\"1\"")
    assert "Total Recently Resolved Complaints: 2\nTotal Unresolved Complaints: 1\n" in msgs[2]["text"]
    assert msgs[3]["text"].count("<table") == 2 and "🟢 Best Performers (Appreciate):" in msgs[3]["text"]
    assert msgs[4]["text"].startswith("**Training Recommendations:**\n")


def test_empty_ranking_gives_header_only_table(spark):
    report = insights.report_input(report_case(spark).where(F.lit(False)))
    msg = {r["message_seq"]: r["text"] for r in report_messages(report).collect()}
    assert "<tbody></tbody>" in msg[1]


def test_html_escaping(spark):
    df = report_case(spark).withColumn("staff_email", F.lit("<b>&\"x\"</b>"))
    text = {r["message_seq"]: r["text"] for r in report_messages(insights.report_input(df)).collect()}[1]
    assert "&lt;b&gt;&amp;&quot;x&quot;&lt;/b&gt;" in text and "<b>" not in text


def test_chunk_laws(spark):
    texts = ["", "x" * 3000, "y" * 3001, "😀" * 3001, "short"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(9, None)], "id int, t string")
    chunks = chunk_text(df, "t").collect()
    by = {}
    for r in chunks:
        by.setdefault(r["id"], []).append((r["chunk_seq"], r["chunk"]))
    assert 0 not in by and 9 not in by
    assert [len(c) for _, c in sorted(by[1])] == [3000]
    assert [len(c) for _, c in sorted(by[2])] == [3000, 1]
    assert [len(c) for _, c in sorted(by[3])] == [3000, 1]
    for i, t in enumerate(texts):
        if t:
            assert "".join(c for _, c in sorted(by[i])) == t


def test_outbox_rebuilds_messages(spark, medium_dir):
    msgs = report_messages(insights.report_input(read_table(spark, medium_dir, "feedback_log")))
    texts = {r["message_seq"]: r["text"] for r in msgs.collect()}
    rows = outbox_rows(msgs, size=500).collect()
    rebuilt = {}
    for r in sorted(rows, key=lambda r: (r["message_seq"], r["chunk_seq"])):
        assert r["channel"] == ("training" if r["message_seq"] == 4 else "main")
        rebuilt[r["message_seq"]] = rebuilt.get(r["message_seq"], "") + json.loads(r["payload"])["text"]
    assert rebuilt == texts


def test_publish_plan_broadcasts_metrics_and_has_no_python(spark, small_dir):
    staged = stage_feedback(read_table(spark, small_dir, "feedback_log"))
    plan = staged._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "Python" not in plan


def test_top_k_plans_without_full_sort(spark, small_dir):
    low = insights.low_feedback(insights.report_input(read_table(spark, small_dir, "feedback_log")))
    assert "TakeOrderedAndProject" in low._jdf.queryExecution().executedPlan().toString()
