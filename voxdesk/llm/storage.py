"""Written intermediate tables, and gapless numbering within groups."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxdesk.session import scratch_path

ROWS_PER_BLOCK = 500_000
LEAST_BLOCKS = 64


_temporary: list[str] = []


def materialize(df: DataFrame, name: str, keep: bool = True) -> DataFrame:
    """Write `df` as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage: what follows survives lost executors without running
    the steps before it again, and reads the same rows each time.  Without
    `keep`, the table goes with the `temporary_tables` around the call."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    if not keep:
        _temporary.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On leaving, delete the tables that were written inside without `keep`.
    Results that leave must not read them."""
    before = len(_temporary)
    try:
        yield
    finally:
        for path in _temporary[before:]:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        del _temporary[before:]


def remainder_of_id(doc_id: Column | str, divisor: int) -> Column:
    """crc32 of the id as text, modulo `divisor`; a null id counts as empty text."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % divisor


def number_within(df: DataFrame, group: str, order: list[str], name: str, rows: int) -> DataFrame:
    """Add `name`: 0, 1, 2, ... without gaps within each value of `group`.

    A group may hold any share of the `rows` rows, so it is split into hashed
    blocks: rows are numbered within their block, and each block starts where
    the one before it ends.  `df` must return the same rows each time it is
    read (a written table), and `order` must tell apart any two rows whose
    numbers may not be exchanged."""
    blocks = max(LEAST_BLOCKS, -(-rows // ROWS_PER_BLOCK))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_block").count()
        .select(F.col(group).alias("_group"), F.col("_block").alias("_start_block"),
                F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*order)) - 1
    return (
        dealt.withColumn("_inside", inside)
        .join(starts, (F.col(group).eqNullSafe(F.col("_group"))) & (F.col("_block") == F.col("_start_block")))
        .withColumn(name, (F.col("_start") + F.col("_inside")).cast("long"))
        .drop("_block", "_inside", "_group", "_start_block", "_start")
    )
