"""Ingest jobs: API payloads and CSV exports into the landing table, file
round trips, and delivery monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxdesk.operators import feed_fields
from voxdesk.schema import LANDING_COLUMNS, LANDING_SCHEMA, LANDING_TYPES
from voxdesk.session import job_path, read_table, scratch_path, source_key, table_folder, table_path
from voxdesk.plans import streams
from voxdesk.sources import csv_files, keyed, landing, payloads

LATE_AFTER_DAYS = 7

LATE_FEEDBACK_ARRIVALS_SQL = payloads.PAYLOAD_RECORDS_CTE + """
SELECT received_at::DATE AS arrival_day, count(*) AS records,
       count(*) FILTER (WHERE received_at::DATE - feedback_date > 7) AS late_records,
       max(received_at::DATE - feedback_date)::INTEGER AS max_lag_days,
       count(*) FILTER (WHERE received_at::DATE - feedback_date < 0) AS future_records
FROM records WHERE accepted AND feedback_date IS NOT NULL GROUP BY 1
"""


CSV_ROUNDTRIP_SQL = "SELECT {cols} FROM feedback_log".format(cols=", ".join(
    f"nullif({c}, '') AS {c}" if t.simpleString() == "string" else c for c, t in LANDING_TYPES.items()))

FEEDBACK_JSON_EXPORT_SQL = "SELECT {cols} FROM feedback_log".format(cols=", ".join(LANDING_COLUMNS))

PAYLOAD_DELIVERY_HEALTH_SQL = """
WITH p AS (
  SELECT batch_id, received_at AT TIME ZONE 'UTC' AS received_at, http_status, try(json(body)) AS j,
         min(received_at) OVER (PARTITION BY batch_id) AS first_seen, received_at AS arrived
  FROM feedback_payloads
),
s AS (
  SELECT *, http_status = 200 AND j IS NOT NULL AND json_type(j) = 'ARRAY'
            AND json_array_length(j) = len(list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
            AS objects
  FROM p
)
SELECT received_at::DATE AS day, count(*) AS deliveries, count(DISTINCT batch_id) AS distinct_batches,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed,
       count(*) FILTER (WHERE objects AND json_array_length(j) = 0) AS empty,
       count(*) FILTER (WHERE http_status = 200 AND NOT objects) AS malformed,
       count(*) FILTER (WHERE arrived > first_seen) AS redeliveries,
       coalesce(sum(CASE WHEN objects THEN json_array_length(j) END), 0)::BIGINT AS records
FROM s GROUP BY 1
"""

LANDING_TABLE = "landing_feedback"
REJECTED_FILES_TABLE = "rejected_csv_files"


def landing_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the landing table, append the records of every accepted payload
    row (redeliveries included), quarantine the rejected rows; return the rows
    of this source.  Other sources' rows stay in the table.

    The load runs as a drain-and-stop stream over the payload table: its
    checkpoint records which input was committed, and each micro-batch
    writes into its own folder (rewritten if the batch is replayed), so a
    load stopped at any point and started again with the same folders
    neither loses nor repeats a payload row."""
    source = streams.payload_source(spark, data_dir)
    load = f"api-{source_key(spark, source)}"
    folder = landing.create_landing_table(spark, LANDING_TABLE)
    # Progress lies beside the table, so that both are there or neither.
    loaded = streams.run_landing_ingest(spark, source, f"{table_folder(spark, LANDING_TABLE)}/_progress/{load}", f"{folder}/{load}")
    spark.catalog.refreshTable(LANDING_TABLE)
    return loaded


def csv_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the exported CSV files to the landing table, each whole or not at
    all; quarantine the others with the reason.  Returns the rows added."""
    files = read_table(spark, data_dir, "feedback_csv_files")
    load = f"csv-{source_key(spark, table_path(data_dir, 'feedback_csv_files'))}"
    return landing.load_csv_files(files, LANDING_TABLE, load, REJECTED_FILES_TABLE)


def keyed_feedback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accepted deliveries into a stored table in which a batch's
    latest delivery replaces its earlier ones; return the table's records."""
    path = job_path(spark, "keyed-feedback", table_path(data_dir, "feedback_payloads"))
    keyed.merge_deliveries(read_table(spark, data_dir, "feedback_payloads"), path)
    return keyed.current_records(spark, path)


def rejected_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload rows the load rejects, with reason http_error, malformed or unknown_field."""
    return payloads.rejected_payloads(read_table(spark, data_dir, "feedback_payloads"))


def json_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every parseable 200 body, with batch id, arrival and position."""
    return payloads.payload_records(read_table(spark, data_dir, "feedback_payloads"))


def csv_to_json_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV exports to JSON Lines (grouped by export day) and return
    the records read back from the JSON."""
    path = scratch_path(spark, "csv-json")
    csv_files.csv_to_json(read_table(spark, data_dir, "feedback_csv_files"), path)
    schema = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("record_no", T.IntegerType())]
                          + list(LANDING_SCHEMA.fields))
    back = spark.read.schema(schema).json(path)
    return back.select("file_id", "record_no", *LANDING_COLUMNS)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported file: header check, record count, bad records, widest record."""
    return csv_files.file_audit(read_table(spark, data_dir, "feedback_csv_files"))


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing rows as headered CSV and read them back under the fixed schema."""
    path = scratch_path(spark, "csv-roundtrip")
    csv_files.write_csv(read_table(spark, data_dir, "feedback_log").select(*LANDING_COLUMNS), path)
    return csv_files.read_csv(spark, path, encoding="UTF-8")


def feedback_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feedback rows as gzipped JSON Lines partitioned by feedback month
    (rows without a date in their own partition); return them read back."""
    path = scratch_path(spark, "json-export")
    rows = read_table(spark, data_dir, "feedback_log").select(*LANDING_COLUMNS)
    rows = rows.withColumn("feedback_month", F.date_format("feedback_date", "yyyy-MM"))
    csv_files.write_json_records(rows, path, "feedback_month", compression="gzip")
    return spark.read.schema(LANDING_SCHEMA).json(path).select(*LANDING_COLUMNS)


def payload_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries per arrival day: volume, failures, empty and malformed
    bodies, redeliveries and records received."""
    status = payloads.with_body_status(read_table(spark, data_dir, "feedback_payloads"))
    # Only the number of records goes through the window, not the bodies.
    status = status.select("batch_id", "received_at", "http_status", "reason", F.size("records").alias("size"))
    first_seen = F.min("received_at").over(Window.partitionBy("batch_id"))
    status = status.withColumn("redelivered", F.col("received_at") > first_seen)
    ok = F.col("http_status") == 200
    counted = ok & (F.col("reason").isNull() | (F.col("reason") == payloads.UNKNOWN_FIELD))
    return status.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("batch_id").alias("distinct_batches"),
        F.count_if(~ok | F.col("http_status").isNull()).alias("failed"),
        F.count_if(ok & F.col("reason").isNull() & (F.col("size") == 0)).alias("empty"),
        F.count_if(ok & (F.col("reason") == payloads.MALFORMED)).alias("malformed"),
        F.count_if(F.col("redelivered")).alias("redeliveries"),
        F.coalesce(F.sum(F.when(counted, F.col("size"))), F.lit(0)).cast("long").alias("records"),
    )


def late_feedback_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after their feedback date accepted records arrive, per arrival day."""
    recs = payloads.accepted_records(read_table(spark, data_dir, "feedback_payloads"))
    recs = recs.where(F.col("feedback_date").isNotNull()).withColumn(
        "lag", F.datediff(F.to_date("received_at"), F.col("feedback_date"))
    )
    return recs.groupBy(F.to_date("received_at").alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag") > LATE_AFTER_DAYS).alias("late_records"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") < 0).alias("future_records"),
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that the API's deliveries carry, their types, and since when."""
    return feed_fields.field_types(read_table(spark, data_dir, "feedback_payloads"))
