"""Word-level views of review texts and score-based summaries.

Texts are tokenised in place (split on white space, edge punctuation
stripped, lower-cased) and exploded once; counts are aggregated per token
with map-side partial aggregation, so frequent words are combined before the
shuffle.  The lexicon joins against the aggregated vocabulary, not the raw
token stream, and is broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxdesk.functions.binding import bind
from voxdesk.functions.scores import satisfaction_index
from voxdesk.functions.text import canonical_label, lower_tokens, normal_key, normal_text
from voxdesk.operators.quality import small
from voxdesk.operators.scoring import SCORED_ROWS_CTE, text_scores
from voxdesk.schema import SENTIMENT_LABELS

TOP_KEYWORDS = 10
UNKNOWN = "Unknown"

# Tokenisation in DuckDB, matching `voxdesk.functions.text.lower_tokens`.
_DUCK_TOKENS = (
    "list_filter(list_transform(string_split_regex(product_review_text, '\\s+'), "
    "lambda t: lower(regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g'))), lambda t: t <> '')"
)


def token_occurrences(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: `keep` columns and token."""
    return raw.where(F.col("product_review_text").isNotNull()).select(
        *keep, F.explode(lower_tokens("product_review_text")).alias("token"))


def review_token_frequencies(raw: DataFrame) -> DataFrame:
    """Per lower-cased token: total occurrences and rows containing it.

    Every row gives its tokens once each for the rows, and all of them for the
    occurrences."""
    entry = lambda occurrence, row: lambda t: F.struct(
        t.alias("token"), F.lit(occurrence).alias("occurrence"), F.lit(row).alias("row"))
    entries = bind(lower_tokens("product_review_text"), lambda toks: F.concat(
        F.transform(toks, entry(1, 0)), F.transform(F.array_distinct(toks), entry(0, 1))))
    return (raw.where(F.col("product_review_text").isNotNull()).select(F.explode(entries).alias("e"))
            .groupBy("e.token").agg(F.sum("e.occurrence").alias("occurrences"), F.sum("e.row").alias("rows")))


REVIEW_TOKEN_FREQUENCIES_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, unnest({_DUCK_TOKENS}) AS token
           FROM feedback_log WHERE product_review_text IS NOT NULL)
SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS rows FROM t GROUP BY 1
"""


def complaint_keywords(raw: DataFrame, lexicon: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Per issue type, the k most frequent negative-valence lexicon words."""
    keywords = lexicon.where((F.col("kind") == "valence") & (F.col("weight") < 0)).select(
        F.lower("token").alias("token")).distinct()
    occ = token_occurrences(raw.where(F.col("product_issue_type").isNotNull()), keep=("product_issue_type",))
    counts = occ.join(small(keywords), "token", "left_semi").groupBy("product_issue_type", "token").agg(
        F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("product_issue_type").orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "product_issue_type", "rank", "token", "occurrences")


COMPLAINT_KEYWORDS_SQL = f"""
WITH t AS (SELECT product_issue_type, unnest({_DUCK_TOKENS}) AS token FROM feedback_log
           WHERE product_review_text IS NOT NULL AND product_issue_type IS NOT NULL),
k AS (SELECT DISTINCT lower(token) AS token FROM sentiment_lexicon WHERE kind = 'valence' AND weight < 0),
c AS (SELECT product_issue_type, token, count(*) AS occurrences FROM t WHERE token IN (SELECT token FROM k)
      GROUP BY ALL)
SELECT product_issue_type, rank, token, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY product_issue_type ORDER BY occurrences DESC, token)::INTEGER AS rank
  FROM c) WHERE rank <= 10
"""


def lexicon_coverage(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per lexicon kind (and `none` for words outside the lexicon): token
    occurrences, distinct tokens and share of all occurrences."""
    vocab = token_occurrences(raw).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    kinds = lexicon.groupBy(F.lower("token").alias("token")).agg(F.max("kind").alias("kind"))
    per_kind = vocab.join(small(kinds), "token", "left").groupBy(
        F.coalesce(F.col("kind"), F.lit("none")).alias("kind")
    ).agg(F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("distinct_tokens"))
    return per_kind.withColumn("share", F.col("occurrences") / F.sum("occurrences").over(Window.partitionBy()))


LEXICON_COVERAGE_SQL = f"""
WITH t AS (SELECT unnest({_DUCK_TOKENS}) AS token FROM feedback_log WHERE product_review_text IS NOT NULL),
v AS (SELECT token, count(*) AS occurrences FROM t GROUP BY 1),
k AS (SELECT lower(token) AS token, max(kind) AS kind FROM sentiment_lexicon GROUP BY 1),
c AS (SELECT coalesce(k.kind, 'none') AS kind, sum(occurrences)::BIGINT AS occurrences,
             count(*) AS distinct_tokens FROM v LEFT JOIN k USING (token) GROUP BY 1)
SELECT kind, occurrences, distinct_tokens, occurrences / sum(occurrences) OVER () AS share FROM c
"""


def repeated_review_texts(raw: DataFrame) -> DataFrame:
    """Normalised review texts found in at least two rows, with rows, distinct
    customers and distinct products."""
    rows = raw.where(F.col("product_review_text").isNotNull() & (F.trim("product_review_text") != ""))
    rows = rows.where(normal_text("product_review_text") != "")
    return rows.groupBy(normal_text("product_review_text").alias("normal_text")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_email").alias("customers"),
        F.count_distinct("product_name").alias("products"),
    ).where(F.col("rows") >= 2)


REPEATED_REVIEW_TEXTS_SQL = """
SELECT trim(regexp_replace(lower(product_review_text), '\\s+', ' ', 'g')) AS normal_text, count(*) AS rows,
       count(DISTINCT customer_email) AS customers, count(DISTINCT product_name) AS products
FROM feedback_log
WHERE product_review_text IS NOT NULL AND trim(regexp_replace(lower(product_review_text), '\\s+', ' ', 'g')) <> ''
GROUP BY 1 HAVING count(*) >= 2
"""


def scored_rows(raw: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Feedback rows with their text scores and satisfaction index."""
    return text_scores(raw, lexicon).withColumn(
        "customer_satisfaction_index", satisfaction_index("sentiment_score", "customer_support_rating"))


def response_time_satisfaction(scored: DataFrame) -> DataFrame:
    """Per response hour: rows, mean support rating, mean satisfaction index,
    resolved share."""
    return scored.where(F.col("response_time").isNotNull()).groupBy("response_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("customer_support_rating").cast("double").alias("avg_support_rating"),
        F.avg("customer_satisfaction_index").alias("avg_satisfaction_index"),
        (F.count_if(F.col("resolution_status") == "Resolved") / F.count(F.lit(1))).alias("resolved_share"),
    )


def satisfaction_by_segment(scored: DataFrame) -> DataFrame:
    """Per (gender, age group): rows, mean index, mean support rating,
    share of reviews scored Negative."""
    return scored.groupBy("customer_gender", "customer_age_group").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("customer_satisfaction_index").alias("avg_satisfaction_index"),
        F.avg("customer_support_rating").cast("double").alias("avg_support_rating"),
        (F.count_if(F.col("sentiment_category") == "Negative") / F.count(F.lit(1))).alias("negative_share"),
    )


def sentiment_label_agreement(scored: DataFrame) -> DataFrame:
    """Supplied label against the category computed from the text, with the
    share of all rows in each pair."""
    pairs = scored.groupBy(
        F.coalesce(canonical_label("sentiment", SENTIMENT_LABELS), F.lit(UNKNOWN)).alias("supplied"),
        F.coalesce(F.col("sentiment_category"), F.lit(UNKNOWN)).alias("computed"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    return pairs.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def scaled_score_accuracy(scored: DataFrame) -> DataFrame:
    """Per category: how far the 0..5 scaled text score lies from the star rating."""
    rows = scored.where(F.col("product_review_text").isNotNull() & F.col("product_rating").between(1, 5))
    err = F.abs(F.col("scaled_score") - F.col("product_rating"))
    return rows.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err).alias("mean_abs_error"),
        (F.count_if(err <= 1) / F.count(F.lit(1))).alias("within_one_share"),
    )


RESPONSE_TIME_SATISFACTION_SQL = SCORED_ROWS_CTE + """
SELECT response_time, count(*) AS rows, avg(customer_support_rating)::DOUBLE AS avg_support_rating,
       avg(customer_satisfaction_index) AS avg_satisfaction_index,
       count(*) FILTER (WHERE resolution_status = 'Resolved') / count(*) AS resolved_share
FROM scored WHERE response_time IS NOT NULL GROUP BY 1
"""

SATISFACTION_BY_SEGMENT_SQL = SCORED_ROWS_CTE + """
SELECT customer_gender, customer_age_group, count(*) AS rows,
       avg(customer_satisfaction_index) AS avg_satisfaction_index,
       avg(customer_support_rating)::DOUBLE AS avg_support_rating,
       count(*) FILTER (WHERE sentiment_category = 'Negative') / count(*) AS negative_share
FROM scored GROUP BY 1, 2
"""

SENTIMENT_LABEL_AGREEMENT_SQL = SCORED_ROWS_CTE + """
SELECT coalesce(CASE lower(trim(sentiment)) WHEN 'positive' THEN 'Positive' WHEN 'negative' THEN 'Negative'
                                            WHEN 'neutral' THEN 'Neutral' END, 'Unknown') AS supplied,
       coalesce(sentiment_category, 'Unknown') AS computed,
       count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM scored GROUP BY 1, 2
"""

SCALED_SCORE_ACCURACY_SQL = SCORED_ROWS_CTE + """
SELECT product_category, count(*) AS rows, avg(abs(scaled_score - product_rating)) AS mean_abs_error,
       count(*) FILTER (WHERE abs(scaled_score - product_rating) <= 1) / count(*) AS within_one_share
FROM scored WHERE product_review_text IS NOT NULL AND product_rating BETWEEN 1 AND 5 GROUP BY 1
"""


ESCALATION_COLUMNS = ["customer_email", "order_id", "product_name", "feedback_date", "staff_email",
                      "resolution_status", "customer_support_rating", "sentiment_score"]


def escalation_queue(scored: DataFrame, below: float = 2.5) -> DataFrame:
    """Open complaints that read negative and were rated low: rows whose
    status (trimmed, any case) is Unresolved or Not Resolved, whose review
    scores Negative and whose support rating is below `below`; oldest first,
    then most negative.  Repeated rows stay, one per feedback record."""
    status = F.lower(F.trim("resolution_status"))
    rows = scored.where(status.isin("unresolved", "not resolved") & (F.col("sentiment_category") == "Negative")
                        & (F.col("customer_support_rating") < F.lit(below)))
    return rows.select(*ESCALATION_COLUMNS).orderBy(
        F.col("feedback_date").asc_nulls_last(), F.col("sentiment_score").asc(), F.col("customer_email").asc_nulls_last())


ESCALATION_QUEUE_SQL = SCORED_ROWS_CTE + """
SELECT customer_email, order_id, product_name, feedback_date, staff_email, resolution_status,
       customer_support_rating, sentiment_score
FROM scored
WHERE lower(trim(resolution_status)) IN ('unresolved', 'not resolved') AND sentiment_category = 'Negative'
  AND customer_support_rating < 2.5e0
ORDER BY feedback_date NULLS LAST, sentiment_score, customer_email NULLS LAST
"""


def customer_sentiment_trend(scored: DataFrame) -> DataFrame:
    """Per customer and month: mean supplied and computed sentiment, and how
    each changed since the customer's last month with feedback."""
    months = scored.where(F.col("customer_email").isNotNull() & F.col("feedback_date").isNotNull()).groupBy(
        normal_key("customer_email").alias("customer_email"), F.trunc("feedback_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("customer_sentiment_score").alias("avg_supplied_score"),
        F.avg("sentiment_score").alias("avg_computed_score"))
    earlier = Window.partitionBy("customer_email").orderBy("month")
    change = lambda c: F.col(c) - F.lag(c).over(earlier)
    return months.withColumns({"supplied_change": change("avg_supplied_score"), "computed_change": change("avg_computed_score")})


CUSTOMER_SENTIMENT_TREND_SQL = SCORED_ROWS_CTE + """,
m AS (
  SELECT lower(trim(customer_email)) AS customer_email, date_trunc('month', feedback_date)::DATE AS month, count(*) AS rows,
         avg(customer_sentiment_score) AS avg_supplied_score, avg(sentiment_score) AS avg_computed_score
  FROM scored WHERE customer_email IS NOT NULL AND feedback_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, avg_supplied_score - lag(avg_supplied_score) OVER w AS supplied_change,
       avg_computed_score - lag(avg_computed_score) OVER w AS computed_change
FROM m WINDOW w AS (PARTITION BY customer_email ORDER BY month)
"""
