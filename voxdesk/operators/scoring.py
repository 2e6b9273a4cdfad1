"""Review sentiment and customer satisfaction scoring.

`analyze_feedback` turns the 39 published columns into the 42 analysis
columns.  Scoring is a per-row projection (see `voxdesk.functions.sentiment`),
so the analysis keeps the published table's partitioning and row count and
adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxdesk.functions.scores import satisfaction_index, scaled_sentiment, sentiment_category
from voxdesk.functions.sentiment import score_texts
from voxdesk.session import spread
from voxdesk.schema import ANALYSIS_COLUMNS, PUBLISHED_COLUMNS, SCORE_FIELDS, extend_schema


# DuckDB statement of the review scorer, written independently of the Spark
# expressions: a CTE chain ending in review_scores(product_review_text,
# sentiment_score, sentiment_category, scaled_score).
REVIEW_SCORES_CTE = r"""
WITH lex AS (
  SELECT map_from_entries(list({'key': lower(token), 'value': {'kind': kind, 'weight': weight}})) AS m
  FROM sentiment_lexicon
),
texts AS (SELECT DISTINCT product_review_text AS txt FROM feedback_log WHERE product_review_text IS NOT NULL),
tok AS (
  SELECT txt,
         list_filter(list_transform(string_split_regex(txt, '\s+'),
                                    lambda w: regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')),
                     lambda w: w <> '') AS toks,
         (txt = upper(txt) AND txt <> lower(txt)) AS text_caps
  FROM texts
),
ent AS (
  SELECT txt, toks, text_caps,
         list_transform(toks, lambda w: m[lower(w)]) AS ents,
         list_position(list_transform(toks, lambda w: lower(w)), 'but') AS but
  FROM tok, lex
),
val AS (
  SELECT txt,
         list_reduce(list_transform(ents, lambda e, i: CASE WHEN e.kind = 'valence' THEN
             (list_reduce([
                 CASE WHEN i > 1 AND ents[i - 1].kind IN ('booster', 'dampener') THEN ents[i - 1].weight * 1.0e0 ELSE 0.0e0 END,
                 CASE WHEN i > 2 AND ents[i - 2].kind IN ('booster', 'dampener') THEN ents[i - 2].weight * 0.95e0 ELSE 0.0e0 END,
                 CASE WHEN i > 3 AND ents[i - 3].kind IN ('booster', 'dampener') THEN ents[i - 3].weight * 0.9e0 ELSE 0.0e0 END],
                 lambda acc, mo: acc + CASE WHEN acc < 0 THEN -mo ELSE mo END,
                 e.weight + CASE WHEN toks[i] = upper(toks[i]) AND toks[i] <> lower(toks[i]) AND NOT text_caps
                                 THEN CASE WHEN e.weight > 0 THEN 0.733e0 ELSE -0.733e0 END ELSE 0.0e0 END)
              * ((CASE WHEN i > 1 AND ents[i - 1].kind = 'negation' THEN ents[i - 1].weight ELSE 1.0e0 END
                  * CASE WHEN i > 2 AND ents[i - 2].kind = 'negation' THEN ents[i - 2].weight ELSE 1.0e0 END)
                 * CASE WHEN i > 3 AND ents[i - 3].kind = 'negation' THEN ents[i - 3].weight ELSE 1.0e0 END))
             * CASE WHEN but IS NULL OR but = 0 THEN 1.0e0 WHEN i < but THEN 0.5e0 WHEN i > but THEN 1.5e0 ELSE 1.0e0 END
           ELSE 0.0e0 END), lambda a, b: a + b, 0.0e0) AS s,
         least(length(txt) - length(replace(txt, '!', '')), 4) AS bangs
  FROM ent
),
sc AS (
  SELECT txt, s + CASE WHEN s > 0 THEN bangs * 0.292e0 WHEN s < 0 THEN -(bangs * 0.292e0) ELSE 0.0e0 END AS s2 FROM val
),
fin AS (SELECT txt, round(s2 / sqrt(s2 * s2 + 15.0e0), 4) AS sentiment_score FROM sc),
review_scores AS (
  SELECT txt AS product_review_text, sentiment_score,
         CASE WHEN sentiment_score >= 0.1e0 THEN 'Positive' WHEN sentiment_score <= -0.1e0 THEN 'Negative'
              ELSE 'Neutral' END AS sentiment_category,
         (sentiment_score + 1.0e0) * 2.5e0 AS scaled_score
  FROM fin
)
"""

REVIEW_SENTIMENT_SQL = REVIEW_SCORES_CTE + "SELECT * FROM review_scores"

# Feedback rows with the scores of their own text and the satisfaction index.
SCORED_ROWS_CTE = REVIEW_SCORES_CTE + """,
scored AS (
  SELECT f.*, r.sentiment_score, r.sentiment_category, r.scaled_score,
         ((r.sentiment_score + 1.0e0) / 2.0e0) * 50.0e0 + (f.customer_support_rating / 5.0e0) * 50.0e0
           AS customer_satisfaction_index
  FROM feedback_log f LEFT JOIN review_scores r ON f.product_review_text = r.product_review_text
)
"""


FEEDBACK_ANALYSIS_SCORING_SQL = SCORED_ROWS_CTE + """,
m AS (
  SELECT product_name, avg(product_rating)::DOUBLE AS avg_product_rating, count(DISTINCT order_id) AS total_orders,
         count(DISTINCT customer_email) AS unique_customers,
         CASE WHEN count(customer_email) = 0 THEN NULL
              ELSE sum(customer_sentiment_score) / count(customer_email) END AS avg_sentiment_score,
         count(*) FILTER (WHERE sentiment = 'Positive') AS positive_feedback_count,
         count(*) FILTER (WHERE sentiment = 'Negative') AS negative_feedback_count,
         count(*) FILTER (WHERE sentiment = 'Neutral') AS neutral_feedback_count
  FROM feedback_log GROUP BY product_name
)
SELECT s.* EXCLUDE (sentiment_score, sentiment_category, scaled_score, customer_satisfaction_index),
       m.avg_product_rating, m.total_orders, m.unique_customers, m.avg_sentiment_score,
       m.positive_feedback_count, m.negative_feedback_count, m.neutral_feedback_count,
       s.sentiment_score, s.sentiment_category, s.customer_satisfaction_index
FROM scored s LEFT JOIN m ON s.product_name = m.product_name
"""


def analyze_feedback(published: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Append sentiment_score, sentiment_category and customer_satisfaction_index.

    The target schema is derived from the source's own schema plus the three
    score columns, so the source's column order and types carry over.  A null
    review gives a null score and category; a null score or support rating
    gives a null index.
    """
    target = extend_schema(published.select(*PUBLISHED_COLUMNS).schema, SCORE_FIELDS)
    scored = score_texts(spread(published), "product_review_text", lexicon, "sentiment_score")
    scored = scored.withColumns({
        "sentiment_category": sentiment_category("sentiment_score"),
        "customer_satisfaction_index": satisfaction_index("sentiment_score", "customer_support_rating"),
    })
    return scored.select(*[F.col(f.name).cast(f.dataType) for f in target.fields])


def review_sentiment(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per distinct non-null review text with its score, category and
    0..5 scaled score.  Texts are de-duplicated first (a partial, map-side
    distinct), then each distinct text is scored once."""
    texts = raw.select("product_review_text").where(F.col("product_review_text").isNotNull()).distinct()
    scored = score_texts(texts, "product_review_text", lexicon, "sentiment_score")
    return scored.select(
        "product_review_text",
        "sentiment_score",
        sentiment_category("sentiment_score").alias("sentiment_category"),
        scaled_sentiment("sentiment_score").alias("scaled_score"),
    )


def text_scores(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Feedback rows with sentiment_score, sentiment_category and scaled_score
    of their own review text, scored in place."""
    scored = score_texts(spread(raw), "product_review_text", lexicon, "sentiment_score")
    return scored.withColumns({
        "sentiment_category": sentiment_category("sentiment_score"),
        "scaled_score": scaled_sentiment("sentiment_score"),
    })


__all__ = ["analyze_feedback", "review_sentiment", "text_scores", "ANALYSIS_COLUMNS"]
