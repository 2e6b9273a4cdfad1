"""Session settings and shared storage locations.

Jobs that write intermediate or output tables need a folder every executor
can reach.  They use the folder the cluster names in ``spark.checkpoint.dir``
(or the SparkContext's checkpoint directory), or else the warehouse directory;
never a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

# Settings a feedback job wants on any cluster: adaptive execution with skew
# splitting, UTC session time, and Arrow for the few pandas steps.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for a run over `input_bytes` of feedback data.

    Scans are split into `target_bytes` pieces; shuffles start with enough
    partitions to keep each near that size (adaptive execution then merges
    small ones and splits skewed ones, such as a product holding a tenth of
    all rows)."""
    partitions = max(200, -(-input_bytes // target_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def build_session(master: str = "local[*]", app_name: str = "voxdesk", shuffle_partitions: int = 8,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    This is the folder that spark.checkpoint.dir names, or else the
    SparkContext's checkpoint directory.  Where neither is set, a folder in the
    warehouse directory serves, which executors share too."""
    context = spark.sparkContext._jsc.sc().getCheckpointDir()
    d = spark.conf.get("spark.checkpoint.dir", None) or (context.get() if context.isDefined() else None)
    d = d or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if context.isEmpty():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def prepare_session(spark: SparkSession) -> None:
    """What jobs rely on: times in UTC, as the tables state them, and a folder
    for checkpoints."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_dir(spark)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or set `fallback` when none is set."""
    if not spark.conf.get("spark.checkpoint.dir", None) and spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(fallback)
        spark.conf.set("spark.checkpoint.dir", fallback)
    return checkpoint_dir(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of `path`, and the path for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = file_system(spark, path)
    return files.exists(hadoop_path)


def source_key(spark: SparkSession, source: str) -> str:
    """A short name for `source`, the same each time.  A single file that is
    written anew counts as another source."""
    files, path = file_system(spark, source)
    status = files.getFileStatus(path)
    version = status.getModificationTime() if status.isFile() else 0
    return hashlib.sha256(f"{source}@{version}".encode()).hexdigest()[:16]


def job_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which the job `name` keeps its progress over `source`.

    It is the same each time, so a job that was stopped goes on where it
    stopped."""
    return f"{checkpoint_dir(spark)}/{name}-{source_key(spark, source)}"


def write_whole(df: DataFrame, path: str) -> None:
    """Write `df` to the new folder `path`, which appears when all rows are
    written; a write that fails leaves nothing there."""
    spark = df.sparkSession
    parent, _, name = path.rpartition("/")
    aside = f"{parent}/.{name}-{uuid.uuid4().hex[:12]}"  # readers skip such names
    df.write.option("compression", "zstd").parquet(aside)
    files, target = file_system(spark, path)
    if files.exists(target) or not files.rename(file_system(spark, aside)[1], target):
        raise FileExistsError(f"another write was first at {path}")


# Named tables ------------------------------------------------------------------
#
# Each version of a table is a folder of its own under the warehouse, and the
# catalog's table points at the newest.  A session whose catalog does not know
# a table yet finds it there by name.

# Versions of a table that this process wrote and keeps, besides the newest.
OLDER_VERSIONS = 3
_written: dict[str, list[str]] = {}


def table_folder(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_tables/{name}"


def new_version(spark: SparkSession, name: str) -> str:
    """Where the next version of a table goes; later versions sort later."""
    return f"{table_folder(spark, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, name: str) -> str | None:
    """The folder of the newest version of a table, if there is any."""
    files, folder = file_system(spark, table_folder(spark, name))
    found = [f.getPath() for f in files.listStatus(folder)] if files.exists(folder) else []
    return max((str(p) for p in found if not p.getName().startswith(("_", "."))), default=None)


def named_table(spark: SparkSession, name: str) -> DataFrame:
    """The table `name`, also if another session wrote it."""
    if not spark.catalog.tableExists(name):
        path = newest_version(spark, name)
        if path is None:
            raise LookupError(f"no table {name} in this warehouse")
        point_table(spark, name, path, spark.read.option("recursiveFileLookup", "true").parquet(path).schema)
    return spark.table(name)


def growing_table(spark: SparkSession, name: str, schema: StructType) -> str:
    """Create the table `name` with the declared `schema` unless it exists.
    Returns its folder; what is written to new folders in there adds to it."""
    if spark.catalog.tableExists(name):
        return table_location(spark, name)
    path = newest_version(spark, name)
    if path is None:
        path = new_version(spark, name)
        text = lambda kind: StringType() if isinstance(kind, VarcharType) else kind
        write_whole(spark.createDataFrame([], StructType([StructField(f.name, text(f.dataType)) for f in schema])), path)
    point_table(spark, name, path, schema)
    return path


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the table `name` by the rows of `df`, which may read it.

    The rows are written in full to a new version; then the table's location
    changes in one step.  If writing fails, the old table stays as it is.
    Frames that read one of the last few versions remain readable; of the
    versions that this process wrote, older ones are deleted.  Returns the new
    rows."""
    spark = df.sparkSession
    path = new_version(spark, name)
    write_whole(df, path)
    new = spark.read.parquet(path)
    point_table(spark, name, path, new.schema)
    _written.setdefault(table_folder(spark, name), []).append(path)
    _delete_versions(spark, name, OLDER_VERSIONS)
    return new


def _delete_versions(spark: SparkSession, name: str, older: int) -> None:
    """Of the versions of a table that this process wrote, delete all but the
    newest and `older` ones before it."""
    versions = _written.get(table_folder(spark, name), [])
    while len(versions) > 1 + older:
        files, old = file_system(spark, versions.pop(0))
        files.delete(old, True)


def forget_older_versions(spark: SparkSession, name: str) -> list[str]:
    """Delete the older versions of a table that this process wrote.  Returns
    the folders of those that others left, which stay."""
    _delete_versions(spark, name, 0)
    files, folder = file_system(spark, table_folder(spark, name))
    found = sorted(str(f.getPath()) for f in files.listStatus(folder) if not f.getPath().getName().startswith(("_", ".")))
    return found[:-1]


def point_table(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Let the catalog table `name` show all Parquet files under `path`.

    A table whose columns change is defined anew."""
    kinds = lambda fields: [(f.name, "string" if isinstance(f.dataType, VarcharType) else f.dataType.simpleString()) for f in fields]
    if spark.catalog.tableExists(name) and kinds(spark.table(name).schema) == kinds(schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The folder that the catalog table `name` shows."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def table_path(data_dir: str, name: str) -> str:
    """Where a data folder has its table `name`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read one Parquet table `name` of a data folder.  Every job over tables
    starts here, so this also prepares the session."""
    prepare_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def spread(df):
    """Give CPU-heavy narrow work at least one partition per core.

    A table stored as a few large row groups scans as a few tasks; parsing or
    scoring it would then use a few cores.  When the input has fewer
    partitions than the session's default parallelism, rows are dealt
    round-robin over that many partitions; a large input (already split into
    many partitions) is left untouched, so no shuffle is added at scale."""
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
