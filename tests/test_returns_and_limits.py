"""Return spikes, training rows without hindsight, column profiles, score limits."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from tests.helpers import landing_rows
from voxdesk.operators import column_profile, returns, thresholds
from voxdesk.operators.scoring import text_scores
from voxdesk.schema import LANDING_COLUMNS


def _returned(spark, days: dict[int, int]):
    """As many returns of a kettle as `days` says, by day of the year."""
    first = dt.date(2026, 1, 1)
    return landing_rows(spark, [{"product_name": "kettle", "product_return_status": "Yes", "feedback_date": first + dt.timedelta(d)}
                                for d, n in days.items() for _ in range(n)])


def test_spike_needs_more_than_three_deviations(spark):
    steady = {d: 2 for d in range(28)}
    found = {(r["day"] - dt.date(2026, 1, 1)).days: r for r in returns.return_spikes(_returned(spark, steady | {28: 5, 29: 9})).collect()}
    assert sorted(found) == [28, 29]  # earlier days have no four weeks before them
    assert (found[28]["expected_returns"], found[28]["upper_limit"], found[28]["alert"]) == (2.0, 5.0, False)
    assert found[29]["alert"]


def test_later_rows_change_nothing_before_them(spark):
    row = lambda day, status, stars: {"feedback_date": dt.date(2026, 1, day), "product_name": "pen", "customer_email": " A@x.test",
                                      "product_return_status": status, "product_rating": stars}
    early = [row(1, "Yes", 1), row(1, "No", 3), row(3, "No", 5)]
    rows = lambda more: sorted(map(tuple, returns.return_training_table(landing_rows(spark, early + more)).where("feedback_date <= '2026-01-03'").collect()), key=repr)
    assert rows([]) == rows([row(4, "Yes", 1), row(9, None, 2)])
    assert rows([])[-1][5:] == (2, 1, 2.0, 2, 1, 2, None, None)


def test_profile_of_an_empty_table_has_every_column(spark):
    found = sorted(column_profile.landing_profile(landing_rows(spark, [])).collect(), key=lambda r: r["position"])
    assert [r["column_name"] for r in found] == LANDING_COLUMNS
    assert all((r["nulls"], r["distinct_values"], r["top_value"], r["top_rows"], r["longest"], r["lowest"]) == (0, 0, None, 0, None, None) for r in found)


def _agreement(rows, lower, upper):
    called = lambda s: "negative" if s <= lower else "positive" if s >= upper else "neutral"
    return sum(called(score) == label.strip().lower() for label, score in rows) / len(rows)


def test_no_pair_of_limits_agrees_more(spark):
    draw = random.Random(3)
    for size in (1, 2, 7, 40):
        rows = [(draw.choice(["Positive", " negative", "NEUTRAL"]), draw.randint(-5, 5) / 5) for _ in range(size)]
        found = thresholds.best_limits(spark.createDataFrame(rows + [("Mixed", 0.5), ("Positive", None)], "sentiment string, sentiment_score double")).first()
        edges = [i / 10 for i in range(-13, 14)]
        assert found["rows"] == size and found["lower"] < found["upper"]
        assert found["agreement"] == max(_agreement(rows, a, b) for a, b in itertools.combinations(edges, 2))
        assert found["agreement"] == _agreement(rows, found["lower"], found["upper"])
        assert found["current_agreement"] == _agreement(rows, -0.1, 0.1)


def test_no_labelled_rows_give_no_limits(spark):
    none = spark.createDataFrame([], "sentiment string, sentiment_score double")
    assert tuple(thresholds.best_limits(none).first()) == (0, None, None, None, None)


def test_limits_score_each_text_once(spark):
    rows = landing_rows(spark, [{"product_review_text": text, "sentiment": label} for text, label in
                                [("good", "Positive"), ("good", "Positive"), ("bad", " negative"), ("odd", "Neutral"), (None, "Positive"), ("good", None)]])
    # A word without a weight leaves its text without a score.
    lexicon = spark.createDataFrame([("good", "valence", 2.0), ("bad", "valence", -2.0), ("odd", "valence", None)], "token string, kind string, weight double")
    found = thresholds.best_limits(text_scores(rows, lexicon))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("SQRT(") == 1
    assert (found.first()["rows"], found.first()["agreement"]) == (3, 1.0)


def test_limits_sum_in_one_pass_over_the_scores(spark):
    rows = spark.createDataFrame([("Positive", 0.5), ("Negative", -0.5)], "sentiment string, sentiment_score double")
    plan = thresholds.best_limits(rows)._jdf.queryExecution().optimizedPlan().toString()
    # Such a frame is summed anew for every row.
    assert "currentrow$(), unboundedfollowing$()" not in plan
