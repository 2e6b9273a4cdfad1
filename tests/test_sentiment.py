"""The review scorer: hand-worked cases and agreement with a plain-Python
scorer on every review text of the test tables."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from voxdesk.functions.sentiment import score_texts
from voxdesk.functions.text import raw_tokens
from voxdesk.functions.scores import sentiment_category, satisfaction_index, scaled_sentiment, training_recommendation
from voxdesk.session import read_table
from tests.reference_scorer import score as py_score

# A made-up lexicon for the hand-worked cases.
TOY_LEXICON = [
    ("good", "valence", 2.0), ("great", "valence", 3.0), ("bad", "valence", -2.0),
    ("okay", "valence", 0.3), ("very", "booster", 0.293), ("not", "negation", -0.74),
]

HAND_CASES = [
    ("good", 0.4588, "Positive"), ("great", 0.6124, "Positive"), ("bad", -0.4588, "Negative"),
    ("okay", 0.0772, "Neutral"), ("very good", 0.5095, "Positive"), ("very bad", -0.5095, "Negative"),
    ("not good", -0.357, "Negative"), ("not very good", -0.4013, "Negative"),
    ("GOOD item", 0.5766, "Positive"), ("good!", 0.5093, "Positive"), ("good!!!!!", 0.6331, "Positive"),
    ("good but bad", -0.4588, "Negative"), ("a box", 0.0, "Neutral"), ("", 0.0, "Neutral"),
    (None, None, None),
]


def test_hand_worked_cases(spark):
    lex = spark.createDataFrame(TOY_LEXICON, "token string, kind string, weight double")
    texts = spark.createDataFrame([(t,) for t, _, _ in HAND_CASES], "t string")
    # Words that occur in no text, so that the lexicon needs many maps.
    many = spark.range(5000).selectExpr("concat('unused', id) AS token", "'valence' AS kind", "1.5D AS weight")
    for lexicon in (lex, lex.unionByName(many)):
        got = score_texts(texts, "t", lexicon, "s").withColumn("c", sentiment_category("s")).collect()
        by_text = {r["t"]: (r["s"], r["c"]) for r in got}
        for text, want, cat in HAND_CASES:
            assert by_text[text] == (want, cat), (text, by_text[text])


def test_matches_plain_python_on_all_reviews(spark, medium_dir):
    lexicon = read_table(spark, medium_dir, "sentiment_lexicon")
    lex = {r["token"].lower(): (r["kind"], r["weight"]) for r in lexicon.collect()}
    texts = read_table(spark, medium_dir, "feedback_log").select("product_review_text").distinct()
    got = score_texts(texts, "product_review_text", lexicon, "s").collect()
    assert len(got) > 1000
    bad = [(r[0], r[1], py_score(r[0], lex)) for r in got if r[1] != py_score(r[0], lex)]
    assert not bad, bad[:5]


def test_time_grows_with_the_text_and_not_its_square(spark):
    lex = spark.createDataFrame(TOY_LEXICON, "token string, kind string, weight double")
    def seconds(words):
        texts = spark.range(20).select(F.concat_ws(" ", F.array_repeat(F.lit("good"), words)).alias("t"))
        began = time.time()
        score_texts(texts, "t", lex, "s").agg(F.sum("s")).collect()
        return time.time() - began
    seconds(100)
    assert seconds(8000) < 8 * max(seconds(1000), 0.5)


@pytest.mark.parametrize("score,want", [(0.1, "Positive"), (0.0999, "Neutral"), (-0.0999, "Neutral"), (-0.1, "Negative")])
def test_category_thresholds(spark, score, want):
    row = spark.range(1).select(sentiment_category(F.lit(score)).alias("c")).first()
    assert row["c"] == want


def test_index_scaled_and_training(spark):
    rows = spark.createDataFrame(
        [(-1.0, 1), (0.0, 3), (0.5, 4), (1.0, 5), (0.0, None)], "s double, r int"
    ).select(satisfaction_index("s", "r").alias("i"), scaled_sentiment("s").alias("x")).collect()
    assert [r["i"] for r in rows] == [10.0, 55.0, 77.5, 100.0, None]
    assert [r["x"] for r in rows[:4]] == [0.0, 2.5, 3.75, 5.0]
    tiers = spark.createDataFrame([(1.99,), (2.0,), (2.5,), (3.0,), (None,)], "s double").select(
        training_recommendation("s").alias("t")).collect()
    assert [r["t"] for r in tiers] == [
        "Product Knowledge, Customer Handling, Communication Skills",
        "Customer Handling, Communication Skills", "Communication Skills",
        "No Training Required", "No Training Required",
    ]


def test_large_lexicons_score_alike(spark, odd_dir):
    texts = read_table(spark, odd_dir, "feedback_log").select("product_review_text").union(
        spark.createDataFrame([(None,), ("",), ("no such words",)], "product_review_text string"))
    lexicon = read_table(spark, odd_dir, "sentiment_lexicon")
    small, large = (score_texts(texts, "product_review_text", lexicon, most_literals=n) for n in (1_000, 10))
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0


def test_long_runs_of_punctuation_take_no_time(spark):
    # Made-up texts: one long run of marks before, within and after words.
    marks = "!?" * 100_000
    texts = spark.createDataFrame([(marks + "a",), ("a" + marks + "b",), (f"good {marks}",), (f"a{marks}",), ("«ok» (fine), a-b!",)], "t string")
    start = time.monotonic()
    found = [r[0] for r in texts.select(raw_tokens("t")).collect()]
    assert time.monotonic() - start < 20
    assert found == [["a"], ["a" + marks + "b"], ["good"], ["a"], ["«ok»", "fine", "a-b"]]
