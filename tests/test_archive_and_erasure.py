"""Report tables read back from the outbox, fields of deliveries, and erased customers."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from tests.helpers import landing_rows
from voxdesk.operators import archive, feed_fields
from voxdesk.operators.products import stage_feedback
from voxdesk.operators.scoring import analyze_feedback
from voxdesk.plans import erasure, publishing
from voxdesk.session import named_table, read_table, replace_table, table_folder

CHUNKS = "chunk_id long, run_id long, channel string, message_seq int, chunk_seq int, composed_at timestamp, payload string"
AT = dt.datetime(2026, 5, 1)


def _message(run: int, payloads: list[tuple[int, int, str | None]]) -> list[tuple]:
    return [(chunk, run, "main", 1, seq, AT + dt.timedelta(hours=seq), payload) for chunk, seq, payload in payloads]


@pytest.mark.parametrize("text, rows", [
    ("", []),
    ("no table, but 1 < 2 & so on", []),
    ("<TABLE><TR CLASS='x'><TH>a &amp; b</TH><th></th></TR><tr><td>1<b>2</b>\n3</td><td/>4</tr></TABLE> after", [["a & b", ""], ["12\n3", "4"]]),
    ("<table><tr><td>open<td>ends<tr><td>&lt;td&gt;&eacute;&#233;</table>tail", [["open", "ends"], ["<td>éé"]]),
    ("<tr></tr>", [[]]),
])
def test_table_rows(text, rows):
    assert archive.table_rows(text) == rows


def test_reports_are_joined_from_their_slices(spark):
    whole = "<table><tr><th>staff</th></tr><tr><td>Zoë \U0001f600</td></tr></table>"
    # Made-up outbox: slices cut inside tags and queued twice, a gap, and payloads that hold no text.
    cut = [json.dumps({"text": part}) for part in (whole[:10], whole[10:41], whole[41:])]
    rows = _message(1, [(3, 3, cut[2]), (1, 1, '{"text": "old"}'), (5, 1, cut[0]), (2, 2, cut[1])])
    rows += _message(2, [(11, 1, cut[0]), (13, 3, cut[2])]) + _message(3, [(21, 2, cut[0])])
    for run, payload in enumerate(['{"text": 5}', '["text"]', '{"text": "a"} x', '{"text": "a"}, {}', '{"text": null}', "{}", "", None], 4):
        rows += _message(run, [(100 + run, 1, payload)])
    messages = archive.report_texts(spark.createDataFrame(rows, CHUNKS))
    found = {r.run_id: (r.text, r.left_out) for r in messages.collect()}
    assert found == {1: (whole, None), 2: (None, archive.MISSING_SLICE), 3: (None, archive.MISSING_SLICE)} | {
        run: (None, archive.NO_TEXT) for run in range(4, 12)}
    assert [tuple(r) for r in archive.report_tables(messages).orderBy("row_pos").collect()] == [
        (1, 1, 1, AT + dt.timedelta(hours=1), ["staff"]), (1, 1, 2, AT + dt.timedelta(hours=1), ["Zoë \U0001f600"])]


def test_archive_covers_every_message(spark, odd_dir):
    found = publishing.report_archive(spark, odd_dir)
    chunks = {}
    for r in read_table(spark, odd_dir, "outbox_chunks").orderBy("chunk_id").collect():
        chunks.setdefault((r.run_id, r.message_seq), {})[r.chunk_seq] = r.payload
    want = []
    for key, slices in chunks.items():
        if set(range(1, max(slices) + 1)) <= set(slices):
            rows = archive.table_rows("".join(json.loads(slices[i])["text"] for i in sorted(slices)))
            want += [(*key, i, cells) for i, cells in enumerate(rows, 1)]
    assert want and sorted((r.run_id, r.message_seq, r.row_pos, r.cells) for r in found.collect()) == sorted(want)


def test_fields_keep_their_spelling_and_types(spark):
    # Made-up deliveries: a repeated name, nested values, and bodies that do not count.
    bodies = ['[{"a": 1, "a": 2.5, "a": "x", "Order_ID": null}, {"a": [1], "order_id": {"b": true}}]', "[]", '[{"a": 1}, 3]', '{"a": 1}', "[{", None]
    rows = [(i, AT + dt.timedelta(days=i), "u", 200, body) for i, body in enumerate(bodies)] + [(9, AT, "u", 500, '[{"a": true}]')]
    found = feed_fields.field_types(spark.createDataFrame(rows, "batch_id long, received_at timestamp, source_url string, http_status int, body string"))
    found = {(r.field, r.json_type): (r.known, r.records, r.first_received_at) for r in found.collect()}
    missing = {k for k in found if k[1] == feed_fields.MISSING}
    assert len(missing) == 31 and ("order_id", "missing") not in missing and {found[k] for k in missing} == {(True, 2, AT)}
    assert {k: v for k, v in found.items() if k not in missing} == {
        ("a", "number"): (False, 1, AT), ("a", "string"): (False, 1, AT), ("a", "array"): (False, 1, AT),
        ("Order_ID", "null"): (True, 1, AT), ("order_id", "object"): (True, 1, AT)}


def test_erased_customers_leave_no_trace(spark, small_dir):
    lexicon = read_table(spark, small_dir, "sentiment_lexicon")
    # Made-up customers; one of them spells the same address in three ways.
    rows = [("a@x.test", "kettle", 5), (" A@X.test\t", "kettle", 1), ("A@x.test", "pen", 2), ("b@x.test", "kettle", 2), ("b@x.test", "kettle", 2),
            (None, "pen", 4), ("b@x.test", "soap", 3), ("a@x.test", None, 3)]
    keys = ("customer_email", "product_name", "product_rating")
    raw = landing_rows(spark, [dict(zip(keys, r), product_review_text="very good", customer_support_rating=4) for r in rows])
    scored = publishing.write_analysis(publishing.publish_customer_feedback(replace_table(raw, publishing.RAW_TABLE)), lexicon)
    request = lambda *emails: spark.createDataFrame([(e,) for e in emails], "customer_email string")
    tables = (publishing.RAW_TABLE, publishing.PUBLISHED_TABLE, publishing.ANALYSIS_TABLE)
    versions = lambda: [sorted(os.listdir(table_folder(spark, name).removeprefix("file:"))) for name in tables]

    erasure.erase_customers(spark, request(None, "nobody@x.test"))
    before = versions()
    assert all(len(v) == 1 for v in before) and scored.count() == len(rows)
    erasure.erase_customers(spark, request("A@x.test ", "a@X.test", None))
    after = versions()
    assert all(len(v) == 1 for v in after) and not any(set(a) & set(b) for a, b in zip(after, before))
    kept = raw.where("customer_email IS NULL OR customer_email = 'b@x.test'")
    for name, want in zip(tables, (kept, stage_feedback(kept), analyze_feedback(stage_feedback(kept), lexicon))):
        found = named_table(spark, name)
        assert found.columns == want.columns and found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
    erasure.erase_customers(spark, request("a@x.test"))
    assert versions() == after


def test_erasure_works_out_its_requests_once(spark, small_dir):
    publishing.publish_named_tables(spark, small_dir)
    asked = spark.sparkContext.accumulator(0)

    def email(value):
        asked.add(1)
        return (value,)

    # A made-up customer, who has no rows, and one of the table's own.
    known = named_table(spark, publishing.RAW_TABLE).where("customer_email IS NOT NULL").first()["customer_email"]
    requests = spark.sparkContext.parallelize([known, "nobody@x.test"], 1).map(email)
    erasure.erase_customers(spark, spark.createDataFrame(requests, "customer_email string"))
    assert asked.value == 2


def test_stopped_erasure_is_finished_by_another(spark, small_dir):
    lexicon = read_table(spark, small_dir, "sentiment_lexicon")
    # Made-up customers.  The landing and published tables are as after an erasure that stopped there;
    # the landing table has since got a row of a pen.
    rows = [("a@x.test", "kettle", 5), ("a@x.test", None, 1), ("b@x.test", "kettle", 2), (None, "pen", 4)]
    keys = ("customer_email", "product_name", "product_rating")
    landed = lambda found: landing_rows(spark, [dict(zip(keys, r), product_review_text="good", customer_support_rating=4) for r in found])
    publishing.write_analysis(publishing.publish_customer_feedback(replace_table(landed(rows), publishing.RAW_TABLE)), lexicon)
    publishing.publish_customer_feedback(replace_table(landed(rows[2:]), publishing.RAW_TABLE))
    replace_table(landed(rows[2:] + [("c@x.test", "pen", 1)]), publishing.RAW_TABLE)

    erasure.erase_customers(spark, landed(rows[:1]).select("customer_email"))
    for name in (publishing.PUBLISHED_TABLE, publishing.ANALYSIS_TABLE):
        found = named_table(spark, name).select("customer_email", "product_name", "avg_product_rating", "total_orders").collect()
        assert sorted(map(tuple, found), key=repr) == [("b@x.test", "kettle", 2.0, 0), (None, "pen", 4.0, 0)]
