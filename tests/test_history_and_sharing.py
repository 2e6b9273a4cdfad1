"""Metrics over time, forecasts, delivery states, pseudonyms and named tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.helpers import landing_rows
from voxdesk.operators import delivery, history, sharing
from voxdesk.operators.products import product_metrics, stage_feedback
from voxdesk.operators.scoring import analyze_feedback
from voxdesk.plans import publishing
from voxdesk.session import named_table, read_table, replace_table, table_folder


def test_last_day_of_history_equals_present_metrics(spark, odd_dir):
    raw = read_table(spark, odd_dir, "feedback_log").where("product_name IS NOT NULL AND feedback_date IS NOT NULL")
    daily = history.product_metrics_history(raw)
    last = daily.groupBy("product_name").agg(F.max("feedback_date").alias("feedback_date"))
    last, now = daily.join(last, ["product_name", "feedback_date"]).drop("feedback_date"), product_metrics(raw)
    assert last.exceptAll(now).count() == 0 and now.exceptAll(last).count() == 0


def test_next_contact_is_the_next_day_with_one(spark):
    day = lambda d: dt.date(2026, 1, d)
    # Made-up contacts: two ratings on one day, a day without ratings, a spelling variant.
    rows = [("a@x.test", day(1), 1), ("A@x.test ", day(1), 3), ("a@x.test", day(2), None), ("a@x.test", day(4), 5), ("a@x.test", day(4), 3),
            ("a@x.test", day(9), 2), ("b@x.test", day(1), 2), ("b@x.test", day(1), 3), ("b@x.test", day(2), 1), (None, day(3), 1)]
    raw = landing_rows(spark, [dict(zip(("customer_email", "feedback_date", "customer_support_rating"), r)) for r in rows])
    assert sorted(map(tuple, history.low_rating_recovery(raw).collect())) == [
        ("a@x.test", day(1), 2.0, day(4), 3, 4.0, True), ("a@x.test", day(9), 2.0, None, None, None, None),
        ("b@x.test", day(2), 1.0, None, None, None, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_the_mean(spark, small_dir, folder):
    raw = read_table(spark, f"{os.path.dirname(small_dir)}/{folder}", "feedback_log")
    found = history.staffing_forecast(raw).toPandas()
    stores = found.store_location.nunique()
    assert len(found) == 56 * stores and found.predicted_rows.min() >= 0 and found.actual_rows.isna().sum() == 28 * stores
    newest = raw.where("store_location IS NOT NULL").agg(F.max("feedback_date")).first()[0]
    earlier = raw.where(F.col("feedback_date") <= F.lit(newest - dt.timedelta(28)))
    days = (newest - raw.where("store_location IS NOT NULL").agg(F.min("feedback_date")).first()[0]).days + 1 - 28
    mean = {r[0]: r[1] / days for r in earlier.where("store_location IS NOT NULL").groupBy("store_location").count().collect()}
    past = found[found.actual_rows.notna()]
    error = (past.actual_rows - past.predicted_rows).abs().mean()
    plain = (past.actual_rows - past.store_location.map(mean).fillna(0)).abs().mean()
    assert error <= (0.8 if past.actual_rows.mean() >= 10 else 1.1) * plain
    before = history.staffing_forecast(earlier).where("actual_rows IS NULL").toPandas()
    both = past.merge(before, on=["store_location", "day"])
    assert len(both) == len(past) and (both.predicted_rows_x - both.predicted_rows_y).abs().max() < 1e-9


def test_forecast_of_few_rows(spark):
    one = landing_rows(spark, [{"store_location": "X", "feedback_date": dt.date(2026, 1, 5)}, {"store_location": None}])
    assert history.staffing_forecast(one).count() == 56
    assert history.staffing_forecast(one.where("false")).count() == 0


def test_a_delivered_chunk_stays_delivered(spark):
    at = lambda hour: dt.datetime(2026, 5, 1, hour)
    chunks = spark.createDataFrame([(i, 1, "main", 1, i, at(0), f"p{i}") for i in range(1, 5)],
                                   "chunk_id long, run_id long, channel string, message_seq int, chunk_seq int, composed_at timestamp, payload string")
    posts = [(1, 1, at(1), 200), (2, 1, at(2), 500), (3, 2, at(1), 201), (4, 2, at(1), None), (5, 3, at(3), None), (6, 3, at(2), 200), (7, 99, at(1), 200)]
    posts = spark.createDataFrame(posts, "post_id long, chunk_id long, posted_at timestamp, http_status int")
    found = {r.chunk_id: tuple(r)[5:] for r in delivery.delivery_log(chunks, posts).collect()}
    assert found == {1: ("delivered", 2, at(2), 500, None), 2: ("failed", 2, at(1), None, "p2"),
                     3: ("delivered", 2, at(3), None, None), 4: ("unsent", 0, None, None, "p4")}


def test_pseudonyms_are_keyed_and_keep_the_secret(spark, small_dir, capsys):
    secret = b"made up for this test"
    scored = analyze_feedback(stage_feedback(read_table(spark, small_dir, "feedback_log")), read_table(spark, small_dir, "sentiment_lexicon"))
    shared = sharing.without_personal_data(scored, secret)
    assert not set(sharing.PERSONAL_COLUMNS) & set(shared.columns) and len(shared.columns) == 39
    keyed = lambda name: None if name is None else hmac.new(secret, name.encode(), hashlib.sha256).hexdigest()
    clean = lambda email: None if email is None else email.strip(" \t\n\x0b\f\r").lower()
    want = sorted(((keyed(clean(r.customer_email)), keyed(r.order_id and r.order_id.lower()), keyed(clean(r.staff_email))) for r in scored.collect()), key=repr)
    assert sorted((tuple(r) for r in shared.select("customer_key", "order_key", "staff_key").collect()), key=repr) == want
    other = sharing.without_personal_data(scored, b"another one").select("customer_key").where("customer_key IS NOT NULL")
    assert other.join(shared.select("customer_key").distinct(), "customer_key", "left_semi").count() == 0
    shared.explain("extended")
    padded = bytes(b ^ 0x36 for b in secret)
    assert not any(x in capsys.readouterr().out.lower() for x in (secret.hex(), secret.decode(), padded.hex()))
    assert sharing.pseudonym_secret(spark) == sharing.pseudonym_secret(spark) != b""


LATER_SESSION = """
import sys
from voxdesk.plans.publishing import audit_named_tables
from voxdesk.session import build_session
spark = build_session("local[2]", conf={"spark.sql.warehouse.dir": sys.argv[1]})
print("found", sorted(map(tuple, audit_named_tables(spark).collect())))
"""


def test_a_later_session_reads_the_tables_by_name(spark, small_dir):
    found = sorted(map(tuple, publishing.named_table_audit(spark, small_dir).collect()))
    assert [(r[0], r[2]) for r in found] == [("analysis", 42), ("landing", 32), ("published", 39), ("staged", 39)]
    assert len({(r[1], *r[3:]) for r in found}) == 1 and found[0][1] == read_table(spark, small_dir, "feedback_log").count()
    later = subprocess.run([sys.executable, "-c", LATER_SESSION, spark.conf.get("spark.sql.warehouse.dir")], capture_output=True, text=True,
                           env=os.environ | {"PYTHONPATH": os.getcwd()}, timeout=300)
    assert f"found {found}" in later.stdout, later.stderr[-2000:]
    with pytest.raises(LookupError):
        named_table(spark, "never_written")


def test_only_the_last_versions_are_kept(spark):
    frames = [replace_table(spark.range(n), "version_test") for n in range(1, 8)]
    assert [f.count() for f in frames[-4:]] == [4, 5, 6, 7] and spark.table("version_test").count() == 7
    assert len(os.listdir(table_folder(spark, "version_test").removeprefix("file:"))) == 4
