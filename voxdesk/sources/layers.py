"""Tables that are updated by key without rewriting what stays.

A table is a folder of layers.  An update adds a layer with all rows, as they
are from now on, of every key that it changes.  Readers take each key's rows
from the newest layer that has any.  So an update costs what it changes, and a
layer is there in full or not at all.  One update runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxdesk.operators.quality import small
from voxdesk.session import file_system, write_whole


def count_layers(spark: SparkSession, path: str) -> int:
    files, folder = file_system(spark, path)
    return sum(f.getPath().getName().startswith("layer=") for f in files.listStatus(folder)) if files.exists(folder) else 0


def add_layer(rows: DataFrame, path: str) -> None:
    """Add `rows` as the newest layer of the table at `path`."""
    write_whole(rows, f"{path}/layer={count_layers(rows.sparkSession, path)}")


def read_layers(spark: SparkSession, path: str, key: str) -> DataFrame:
    """The current rows of the table at `path`.  Rows with a null key replace
    none and are never replaced."""
    rows = spark.read.parquet(path)
    if count_layers(spark, path) > 1:
        # Keys of the first layer alone have nothing to be compared with.
        newest = rows.where("layer > 0").where(F.col(key).isNotNull()).groupBy(key).agg(F.max("layer").alias("_newest"))
        rows = rows.join(small(newest.checkpoint()), key, "left").where("_newest IS NULL OR layer = _newest")
    return rows.drop("layer", "_newest")
