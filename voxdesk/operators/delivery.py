"""What became of the report messages in the outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERED_STATUS = 200

OUTBOX_DELIVERY_LOG_SQL = """
WITH latest AS (
  SELECT chunk_id, posted_at AT TIME ZONE 'UTC' AS last_posted_at, http_status AS last_http_status FROM outbox_posts
  QUALIFY row_number() OVER (PARTITION BY chunk_id ORDER BY posted_at DESC, post_id DESC) = 1
),
tried AS (SELECT chunk_id, count(*) AS attempts, count(*) FILTER (WHERE http_status = 200) > 0 AS arrived FROM outbox_posts GROUP BY chunk_id)
SELECT chunk_id, run_id, channel, message_seq, chunk_seq,
       CASE WHEN attempts IS NULL THEN 'unsent' WHEN arrived THEN 'delivered' ELSE 'failed' END AS status,
       coalesce(attempts, 0) AS attempts, last_posted_at, last_http_status, CASE WHEN arrived THEN NULL ELSE payload END AS resend_payload
FROM outbox_chunks LEFT JOIN tried USING (chunk_id) LEFT JOIN latest USING (chunk_id)
"""


def delivery_log(chunks: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per outbox chunk: delivered, failed or unsent, its attempts and
    the latest of them, and the payload to send again if it never arrived.

    One successful attempt is enough, whatever came after it.  Attempts are
    folded to one row per chunk before they meet the chunks, so payloads are
    shuffled once and attempts of unknown chunks go."""
    attempts = posts.groupBy("chunk_id").agg(
        F.coalesce(F.bool_or(F.col("http_status") == DELIVERED_STATUS), F.lit(False)).alias("arrived"), F.count("*").alias("attempts"),
        F.max(F.struct("posted_at", "post_id", "http_status")).alias("last"))
    known = chunks.join(attempts, "chunk_id", "left")
    status = F.when(F.col("attempts").isNull(), "unsent").when(F.col("arrived"), "delivered").otherwise("failed")
    return known.select(
        "chunk_id", "run_id", "channel", "message_seq", "chunk_seq", status.alias("status"), F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.col("last.posted_at").alias("last_posted_at"), F.col("last.http_status").alias("last_http_status"),
        F.when(status != "delivered", F.col("payload")).alias("resend_payload"))
