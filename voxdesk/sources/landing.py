"""The typed 32-column landing table and loads into it.

The landing table is a Parquet folder with the fixed landing schema.  Loads
append by column name (columns matched case-insensitively, missing ones
null, unknown ones and invalid values an error) and never de-duplicate: a batch
delivered twice is present twice, as in the source system.  The named landing
table takes in any number of sources; each load has a folder of its own there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxdesk.schema import DECLARED_LANDING_SCHEMA, LANDING_COLUMNS, LANDING_SCHEMA, LANDING_TYPES
from voxdesk.session import exists, growing_table, point_table, replace_table, scratch_path, write_whole
from voxdesk.sources import csv_files
from voxdesk.sources.payloads import ACCEPTED_RECORDS_SQL, explode_records, typed_value, with_body_status

QUARANTINE_COLUMNS = ["batch_id", "received_at", "reason"]

# The landing rows a load of the payload table appends, in DuckDB SQL.
LANDING_TABLE_LOAD_SQL = ACCEPTED_RECORDS_SQL


def ensure_landing_table(spark: SparkSession, path: str) -> None:
    """Create the empty typed landing table at `path` if it does not exist."""
    if not exists(spark, path):
        spark.createDataFrame([], LANDING_SCHEMA).write.mode("ignore").parquet(path)


def normalize_columns(df: DataFrame, case: str = "upper") -> DataFrame:
    """Rename every column to upper or lower case (the source system stores
    names upper-cased; Spark resolves names case-insensitively either way)."""
    if case not in ("upper", "lower"):
        raise ValueError("case must be 'upper' or 'lower'")
    return df.toDF(*[c.upper() if case == "upper" else c.lower() for c in df.columns])


def conform_by_name(df: DataFrame) -> DataFrame:
    """Project `df` onto the landing columns by name, case-insensitively.

    Missing columns become typed nulls; a column that is repeated or is not a
    landing column raises ValueError.  Values are converted to the landing
    types; reading a value that is not valid for its column raises."""
    df = normalize_columns(df, "lower")
    extra = [c for c in df.columns if c not in LANDING_TYPES or df.columns.count(c) > 1]
    if extra:
        raise ValueError(f"columns not in the landing table, or repeated: {extra}")

    def converted(name: str, dtype: T.DataType):
        if name not in df.columns:
            return F.lit(None).cast(dtype)
        value = F.col(name)
        new = typed_value(value, dtype) if isinstance(df.schema[name].dataType, T.StringType) else value.try_cast(dtype)
        invalid = F.raise_error(F.concat(F.lit(f"not a valid {name}: "), value.cast("string"))).cast(dtype)
        return F.when(value.isNotNull() & new.isNull(), invalid).otherwise(new)

    return df.select(*(converted(name, dtype).alias(name) for name, dtype in LANDING_TYPES.items()))


def append_by_name(df: DataFrame, path: str) -> None:
    """Append rows to the landing table at `path`, matching columns by name.
    No de-duplication; an empty frame appends nothing."""
    ensure_landing_table(df.sparkSession, path)
    conform_by_name(df).write.mode("append").parquet(path)


def load_payloads(payloads: DataFrame, landing_path: str, quarantine_path: str) -> None:
    """Append the records of every accepted payload row to the landing table
    and the rejected payload rows, with their reason, to the quarantine."""
    ensure_landing_table(payloads.sparkSession, landing_path)
    # Bodies are parsed once and kept (spilling to disk) for the two writes.
    status = with_body_status(payloads).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = status.where(F.col("reason").isNull())
        explode_records(accepted, []).select(*LANDING_COLUMNS).write.mode("append").parquet(landing_path)
        status.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode("append").parquet(quarantine_path)
    finally:
        status.unpersist()


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landing table at `path`, under the fixed schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Typed landing rows of JSON record files (each file one JSON array of
    flat objects, as the API delivers them), with the file as `source_file`
    and the object's position as record_pos.  Field names match
    case-insensitively; a file that is not an array of objects gives no rows."""
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("source_file"), F.col("value").alias("body"),
        F.lit(200).alias("http_status"))
    status = with_body_status(files)
    return explode_records(status.where(F.col("reason").isNull()), ["source_file"])


def load_feedback_files(spark: SparkSession, path: str, landing_path: str) -> int:
    """Append the records of the JSON record files under `path` to the
    landing table; an empty or rejected file appends nothing.  Returns the
    number of rows appended."""
    rows = read_json_records(spark, path).select(*LANDING_COLUMNS).persist()
    try:
        n = rows.count()
        if n:
            append_by_name(rows, landing_path)
        return n
    finally:
        rows.unpersist()


def create_landing_table(spark: SparkSession, name: str, path: str | None = None) -> str:
    """Create the catalog table `name` with the declared landing columns, types
    and text lengths unless it exists, and return its folder.  Given a `path`,
    the table shows all Parquet files there."""
    if path is None:
        return growing_table(spark, name, DECLARED_LANDING_SCHEMA)
    ensure_landing_table(spark, path)
    point_table(spark, name, path, DECLARED_LANDING_SCHEMA)
    return path


REJECTED_FILES_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("file_path", T.StringType()),
                                      T.StructField("reason", T.StringType())])


def load_csv_files(files: DataFrame, table: str, load: str, rejected_table: str) -> DataFrame:
    """Add the exported CSV files to the landing table `table` as the load `load`.

    The files' records are written as JSON record files and loaded from those.
    A file loads whole or not at all: one with any of the faults in
    `csv_files.FAULTS` goes to `rejected_table`, with the first of them.  The
    load appears in one step, and a load that is there already is not repeated.
    Returns the rows it added."""
    spark = files.sparkSession
    added = f"{create_landing_table(spark, table)}/{load}"
    if not exists(spark, added):
        staged = scratch_path(spark, "csv-records")
        csv_files.write_json_records(csv_files.checked_records(files), staged)
        about = "file_id bigint, file_path string, record_no int, fault int"
        records = spark.read.schema(f"{about}, {', '.join(f'{c} string' for c in LANDING_COLUMNS)}").json(staged)

        rejected = f"{growing_table(spark, rejected_table, REJECTED_FILES_SCHEMA)}/{load}"
        if not exists(spark, rejected):
            reason = F.get(F.array(*(F.lit(r) for r in csv_files.FAULTS)), F.min("fault"))
            write_whole(records.where("fault IS NOT NULL").groupBy("file_id", "file_path").agg(reason.alias("reason")), rejected)
            spark.catalog.refreshTable(rejected_table)
        whole = records.where("record_no > 0").join(spark.read.schema(REJECTED_FILES_SCHEMA).parquet(rejected), ["file_id", "file_path"], "left_anti")
        write_whole(conform_by_name(whole.select(*LANDING_COLUMNS)), added)
        spark.catalog.refreshTable(table)
    return read_landing(spark, added)


def dedupe_landing_table(spark: SparkSession, name: str) -> DataFrame:
    """Replace the landing table `name` by its distinct rows (all 32 columns
    equal, nulls equal) and return them."""
    return replace_table(spark.table(name).select(*LANDING_COLUMNS).distinct(), name)
