"""Payload parsing, CSV export parsing, landing loads and file round trips."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voxdesk.schema import LANDING_COLUMNS
from voxdesk.session import read_table, replace_table, scratch_path
from voxdesk.sources import csv_files, keyed, landing, payloads
from voxdesk.sources.layers import count_layers
from tests.helpers import landing_rows

PAYLOAD_SCHEMA = "batch_id bigint, received_at timestamp, source_url string, http_status int, body string"
T0 = dt.datetime(2026, 5, 1, 12, 0, 0)


def _payloads(spark, bodies):
    rows = [(i, T0, "https://api.example.test/b", status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_payload_acceptance_and_reasons(spark):
    # Made-up response bodies covering each way a delivery can go wrong.
    good = json.dumps([{"CUSTOMER_EMAIL": "A@x.test ", "product_rating": "4", "feedback_date": "2026-04-30",
                        "customer_sentiment_score": 0.25, "product_review_text": None}])
    bodies = [
        (200, good),
        (200, "[]"),
        (500, "upstream timeout"),
        (200, '[{"customer_email": "b@x.test"}, {"product_rat'),
        (200, json.dumps([{"customer_email": "c@x.test", "channel": "web"}])),
        (200, json.dumps({"customer_email": "d@x.test"})),
        (200, "[1, 2]"),
    ]
    df = _payloads(spark, bodies)
    reasons = {r["batch_id"]: r["reason"] for r in payloads.rejected_payloads(df).collect()}
    assert reasons == {2: "http_error", 3: "malformed", 4: "unknown_field", 5: "malformed", 6: "malformed"}
    acc = payloads.accepted_records(df).collect()
    assert len(acc) == 1
    r = acc[0]
    assert r["customer_email"] == "A@x.test " and r["product_rating"] == 4
    assert r["feedback_date"] == dt.date(2026, 4, 30) and r["customer_sentiment_score"] == 0.25
    assert r["product_review_text"] is None and r["staff_email"] is None
    ingested = payloads.payload_records(df).collect()
    assert sorted((x["batch_id"], x["record_pos"]) for x in ingested) == [(0, 0), (4, 0)]


def test_payload_records_match_plain_json(spark, medium_dir):
    df = read_table(spark, medium_dir, "feedback_payloads")
    got = payloads.payload_records(df).select("batch_id", "record_pos", "customer_email", "product_rating",
                                              "order_id").collect()
    want = []
    for row in df.collect():
        if row["http_status"] != 200:
            continue
        try:
            objs = json.loads(row["body"])
        except ValueError:
            continue
        if not isinstance(objs, list) or not all(isinstance(o, dict) for o in objs):
            continue
        for i, o in enumerate(objs):
            low = {k.lower(): v for k, v in o.items()}
            rating = low.get("product_rating")
            want.append((row["batch_id"], i, low.get("customer_email"),
                         int(rating) if rating is not None else None, low.get("order_id")))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_landing_load_appends_by_name(spark):
    path = scratch_path(spark, "landing-test")
    landing.ensure_landing_table(spark, path)
    first = landing_rows(spark, [{"customer_email": "a", "product_rating": 5}])
    landing.append_by_name(first, path)
    reordered = spark.createDataFrame([("3", "b")], "PRODUCT_RATING string, customer_email string")
    landing.append_by_name(reordered, path)
    landing.append_by_name(first.where(F.lit(False)), path)
    landing.append_by_name(first, path)
    rows = sorted((r["customer_email"], r["product_rating"]) for r in landing.read_landing(spark, path).collect())
    assert rows == [("a", 5), ("a", 5), ("b", 3)]
    try:
        landing.append_by_name(spark.createDataFrame([(1,)], "channel int"), path)
        raise AssertionError("an unknown column must be refused")
    except ValueError:
        pass


def _csv_bytes(header, records, encoding="utf-8", newline="\n"):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=newline)
    w.writerow(header)
    for rec in records:
        w.writerow(rec)
    return buf.getvalue().encode(encoding)


def test_csv_files_parse_quotes_headers_and_charsets(spark):
    cols = list(LANDING_COLUMNS)
    rec = {c: "" for c in cols}
    rec.update(customer_name="Zoë \"Z\", Jr.", product_review_text="line one\nline two ", product_rating="4",
               feedback_date="2026-02-03", customer_sentiment_score="-0.5", sentiment="NA")
    upper = [c.upper() for c in reversed(cols)]
    files = [
        (1, "exports/2026/2026-02-03/a.csv", "UTF-8", _csv_bytes(cols, [[rec[c] for c in cols]], newline="\r\n")),
        (2, "exports/2026/2026-02-03/b.csv", "ISO-8859-1",
         _csv_bytes(upper, [[rec[c.lower()] for c in upper]], encoding="latin-1")),
        (3, "exports/2026/2026-02-04/c.csv", "UTF-8", _csv_bytes(cols, [])),
    ]
    df = spark.createDataFrame([(i, p, e, T0, bytearray(b)) for i, p, e, b in files],
                               "file_id bigint, file_path string, encoding string, written_at timestamp, content binary")
    recs = {r["file_id"]: r for r in csv_files.csv_records(df).collect()}
    assert set(recs) == {1, 2}
    for r in recs.values():
        assert r["customer_name"] == 'Zoë "Z", Jr.'
        assert r["product_review_text"] == "line one\nline two "
        assert r["product_rating"] == 4 and r["customer_sentiment_score"] == -0.5
        assert r["feedback_date"] == dt.date(2026, 2, 3) and r["sentiment"] == "NA"
        assert r["customer_email"] is None
    audit = {r["file_id"]: tuple(r)[1:] for r in csv_files.file_audit(df).collect()}
    assert audit == {1: (True, 1, 0, 32), 2: (True, 1, 0, 32), 3: (True, 0, 0, 0)}


def test_csv_conversion_writes_json_with_nulls(spark, small_dir):
    path = scratch_path(spark, "csv-json-test")
    csv_files.csv_to_json(read_table(spark, small_dir, "feedback_csv_files"), path)
    first = None
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".json"):
                with open(os.path.join(root, n), encoding="utf-8") as fh:
                    line = fh.readline()
                    if line:
                        first = json.loads(line)
                        break
        if first:
            break
    assert first is not None and set(LANDING_COLUMNS) <= set(first)


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up values: accents, quotes, commas, a line break, edge spaces, NA, emoji.
    odd = ["café", 'say "hi", ok', "two\nlines", "  padded  ", "NA", "👍 fine", None, ""]
    rows = landing_rows(spark, [{"customer_name": v, "product_review_text": v, "customer_sentiment_score": 0.1 + i / 3,
                                 "feedback_date": dt.date(2026, 1, 1 + i)} for i, v in enumerate(odd)])
    path = tempfile.mkdtemp(prefix="rt-", dir=scratch_path(spark, "x").rsplit("/", 1)[0])
    csv_files.write_csv(rows, path + "/out")
    back = csv_files.read_csv(spark, path + "/out", encoding="UTF-8")
    want = [tuple(None if v == "" else v for v in r) for r in rows.collect()]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(want, key=repr)


def test_landing_round_trips_at_scale(spark, medium_dir):
    from voxdesk.plans import ingest

    log = read_table(spark, medium_dir, "feedback_log").select(*LANDING_COLUMNS)
    empty_to_null = log.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                                 if t == "string" else F.col(c) for c, t in log.dtypes])
    rt = ingest.csv_roundtrip(spark, medium_dir)
    assert rt.exceptAll(empty_to_null).count() == 0 and empty_to_null.exceptAll(rt).count() == 0
    js = ingest.feedback_json_export(spark, medium_dir)
    assert js.exceptAll(log).count() == 0 and log.exceptAll(js).count() == 0


def test_json_record_files_and_column_case(spark):
    folder = scratch_path(spark, "json-files")
    os.makedirs(folder)
    # Made-up delivery files: an upper-case batch, an empty one and a broken one.
    with open(f"{folder}/a.json", "w", encoding="utf-8") as fh:
        json.dump([{"CUSTOMER_EMAIL": "x@y.test", "PRODUCT_RATING": "2"}, {"customer_email": "z@y.test"}], fh)
    with open(f"{folder}/b.json", "w", encoding="utf-8") as fh:
        fh.write("[]")
    with open(f"{folder}/c.json", "w", encoding="utf-8") as fh:
        fh.write('[{"customer_email": ')
    recs = landing.read_json_records(spark, folder).collect()
    assert sorted((r["customer_email"], r["product_rating"], r["record_pos"]) for r in recs) == [
        ("x@y.test", 2, 0), ("z@y.test", None, 1)]
    table = scratch_path(spark, "json-landing")
    assert landing.load_feedback_files(spark, folder, table) == 2
    assert landing.read_landing(spark, table).count() == 2
    upper = landing.normalize_columns(landing.read_landing(spark, table))
    assert upper.columns[0] == "CUSTOMER_NAME" and landing.normalize_columns(upper, "lower").columns[0] == "customer_name"


def test_dedupe_replaces_table_with_distinct_rows(spark, odd_dir):
    path = f"{scratch_path(spark, 'dedupe-test')}/landing"
    log = read_table(spark, odd_dir, "feedback_log").select(*LANDING_COLUMNS)
    landing.append_by_name(log, path)
    landing.create_landing_table(spark, "dedupe_test", path)
    assert spark.table("dedupe_test").count() == log.count()
    out = landing.dedupe_landing_table(spark, "dedupe_test")
    distinct = log.distinct()
    assert out.count() == spark.table("dedupe_test").count() == distinct.count() < log.count()
    assert out.exceptAll(distinct).count() == 0


def test_replacement_is_whole_or_not_at_all(spark):
    first = replace_table(spark.range(3).toDF("n"), "swap_test")
    replace_table(spark.table("swap_test").where("n > 0"), "swap_test")
    assert first.count() == 3 and spark.table("swap_test").count() == 2
    try:
        replace_table(spark.range(1).select(F.raise_error(F.lit("stop")).cast("long").alias("n")), "swap_test")
        raise AssertionError("the write must fail")
    except Exception as e:
        assert "stop" in str(e)
    assert spark.table("swap_test").count() == 2


# Bodies made up for the test, each with the reason for its rejection.
BODIES = [('[{"customer_email": "a", "product_rating": 4.0}]', None), ("[]", None), ('[{"customer_email": "a"}] trailing', "malformed"),
          ("[{'customer_email': 'a'}]", "malformed"), ('[{"customer_email": "a"}][{"customer_email": "b"}]', "malformed"),
          ('[{"customer_email": "a"}],[{"customer_email": "b"}]', "malformed"), ("NaN", "malformed"), ('[{"product_rating": NaN}]', "malformed"),
          ('{"customer_email": "a"}', "malformed"), ("[1]", "malformed"), ("", "malformed"), (None, "malformed"),
          ('[{"customer_email": "a"', "malformed"), ('[{"channel": "a"}]', "unknown_field")]


def test_only_json_arrays_of_objects_are_accepted(spark):
    rows = spark.createDataFrame([(i, 200, b) for i, (b, _) in enumerate(BODIES)], "batch_id int, http_status int, body string")
    found = {r.batch_id: r.reason for r in payloads.with_body_status(rows).collect()}
    assert found == {i: reason for i, (_, reason) in enumerate(BODIES)}
    records = payloads.explode_records(payloads.with_body_status(rows.where("batch_id = 0")), ["batch_id"]).first()
    assert records.product_rating == 4


def test_written_csv_keeps_edge_spaces(spark):
    path = scratch_path(spark, "edge-csv")
    rows = landing_rows(spark, [{"customer_name": v} for v in ("  pad  ", "NA", 'a "b", c', "x\ny", None)])
    csv_files.write_csv(rows, path)
    assert any('"  pad  "' in r.value for r in spark.read.text(path).collect())
    assert {r.customer_name for r in csv_files.read_csv(spark, path).collect()} == {"  pad  ", "NA", 'a "b", c', "x\ny", None}


def _files(spark, contents):
    rows = [(i, f"exports/{i}.csv", "UTF-8", T0, bytearray(c.encode())) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id bigint, file_path string, encoding string, written_at timestamp, content binary")


def test_a_lone_carriage_return_is_data(spark):
    # Made-up content with a CR inside a field.
    files = _files(spark, ["customer_name,product_name\r\na\rb,c\r\nd,e\n"])
    assert [(r.customer_name, r.product_name) for r in csv_files.csv_records(files).orderBy("record_no").collect()] == [("a\rb", "c"), ("d", "e")]


def test_csv_files_load_whole_or_not_at_all(spark):
    # Made-up files, each with the reason for its rejection.
    cases = [
        ("Customer_Name,PRODUCT_RATING\nA,4.0\nA,4.0\nB\n", None), ("customer_name\n", None), ("", None),
        ('customer_name\n"open', "does_not_parse"), ("customer_name,CUSTOMER_NAME\na,b\n", "repeated_column"),
        ("customer_name,channel\na,b\n", "unknown_column"), ("customer_name\nfine\na,b\n", "too_many_fields"),
        ("customer_name,product_rating\na,4\nb,4.5\n", "invalid_value"), ("feedback_date\n2026-02-30\n", "invalid_value"),
        (f"customer_name,customer_email\n{'é' * 100},a\n", None), (f"customer_name\n{'é' * 101}\n", "text_too_long"),
        ("discount_applied\nNo, no\n", "too_many_fields"), ('discount_applied\n"No, no"\n', "text_too_long"),
        (f"product_review_text\n{'x' * 5000}\n", None),
    ]
    files = _files(spark, [content for content, _ in cases])
    for _ in range(2):
        added = landing.load_csv_files(files, "csv_load_test", "first", "csv_reject_test")
        assert sorted((r.customer_name, r.product_rating) for r in added.collect() if r.customer_name and len(r.customer_name) == 1) == [
            ("A", 4), ("A", 4), ("B", None)]
        assert added.count() == spark.table("csv_load_test").count() == 5
        assert {r.file_id: r.reason for r in spark.table("csv_reject_test").collect()} == {
            i: reason for i, (_, reason) in enumerate(cases) if reason}
    landing.load_csv_files(files, "csv_load_test", "second", "csv_reject_test")
    assert spark.table("csv_load_test").count() == 10
    declared = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE csv_load_test").collect()}
    assert declared["order_id"] == "varchar(36)" and declared["product_review_text"] == "string" and declared["product_rating"] == "int"
    audit = {r.file_id: r for r in csv_files.file_audit(files).collect()}
    assert len(audit) == len(cases) and (audit[3].header_ok, audit[3].records) == (False, 0)


def test_invalid_values_are_refused(spark):
    path = scratch_path(spark, "strict-landing")
    with pytest.raises(Exception, match="not a valid product_rating: many"):
        landing.append_by_name(spark.createDataFrame([("many",)], "product_rating string"), path)
    assert landing.read_landing(spark, path).count() == 0


def test_keyed_load_does_not_depend_on_the_order_of_loads(spark, odd_dir):
    at = lambda hour: dt.datetime(2026, 5, 1, hour)
    body = lambda *names: json.dumps([{"customer_name": n} for n in names])
    # Made-up deliveries: repeats, a shorter and an empty redelivery, a tie, a rejected one.
    rows = [(1, at(1), 200, body("a", "a", "b")), (1, at(2), 200, body("a")), (2, at(1), 200, body("c")), (2, at(3), 200, "[]"),
            (3, at(1), 200, body("d", "e")), (3, at(1), 200, body("f")), (4, at(1), 200, body("g", "g")), (4, at(2), 500, body("h")), (4, at(1), 200, body("g", "g"))]
    want = [(1, 0, "a"), (3, 0, "f"), (4, 0, "g"), (4, 1, "g")]
    for order in (rows, rows[::-1], rows[::2] + rows[1::2]):
        path = scratch_path(spark, "keyed")
        for part in (order[:2], order[2:5], order[5:], order):
            keyed.merge_deliveries(spark.createDataFrame(part, "batch_id bigint, received_at timestamp, http_status int, body string"), path)
        found = keyed.current_records(spark, path)
        assert sorted((r.batch_id, r.record_pos, r.customer_name) for r in found.collect()) == want
    layers = count_layers(spark, path)
    assert keyed.merge_deliveries(spark.createDataFrame(rows, "batch_id bigint, received_at timestamp, http_status int, body string"), path) == 0
    assert count_layers(spark, path) == layers
