"""Feedback records keyed by delivery and position.

The API may deliver a batch again.  The latest delivery, by arrival and then by
body, counts as a whole, even if it has fewer records or none; equal records of
one delivery, or of different batches, all stay.  Which delivery counts does not
depend on the order of loads, so loads may be repeated and run in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxdesk.schema import LANDING_COLUMNS, LANDING_FIELDS
from voxdesk.session import scratch_path
from voxdesk.sources.layers import add_layer, count_layers, read_layers
from voxdesk.sources.payloads import PAYLOAD_RECORDS_CTE, explode_records, with_body_status

KEYED_FEEDBACK_SQL = PAYLOAD_RECORDS_CTE + """,
latest AS (SELECT batch_id, max(received_at) AS received_at FROM flagged WHERE accepted GROUP BY batch_id)
SELECT DISTINCT ON (batch_id, record_pos) batch_id, record_pos, {cols}
FROM records JOIN latest USING (batch_id, received_at) WHERE accepted
""".format(cols=", ".join(LANDING_COLUMNS))


def merge_deliveries(payloads: DataFrame, path: str) -> int:
    """Merge the accepted payload rows into the table at `path`; returns how many
    deliveries it took in.  Rejected ones, and those not later than the stored
    delivery of their batch, change nothing."""
    spark = payloads.sparkSession
    accepted = with_body_status(payloads).where("reason IS NULL")
    latest = accepted.groupBy("batch_id").agg(F.max(F.struct("received_at", "body")).alias("new"))
    if count_layers(spark, path):
        # The row of a delivery that stands for it holds its body.
        stored = read_layers(spark, path, "batch_id").where("body IS NOT NULL")
        stored = stored.select("batch_id", F.struct("received_at", "body").alias("old"))
        latest = latest.join(stored, "batch_id", "left").where("old IS NULL OR new > old")
    taken = scratch_path(spark, "deliveries")
    latest.select("batch_id", "new.*", F.lit(200).alias("http_status")).write.parquet(taken)
    new = spark.read.parquet(taken)
    n = new.count()
    if n:
        records = explode_records(with_body_status(new), ["batch_id", "received_at"])
        bodies = new.select("batch_id", "received_at", "body")
        add_layer(records.unionByName(bodies, allowMissingColumns=True), path)
    return n


def current_records(spark: SparkSession, path: str) -> DataFrame:
    """batch_id, record_pos and the landing columns of the deliveries that count."""
    rows = read_layers(spark, path, "batch_id").where("record_pos IS NOT NULL")
    return rows.select("batch_id", "record_pos", *(F.col(name) for name, _, _ in LANDING_FIELDS))
