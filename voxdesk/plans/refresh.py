"""Incremental refresh of customer_feedback and the whole feedback chain.

The published table grows by layers (`voxdesk.sources.layers`).  A refresh works
out the metrics of the products that new rows name and adds a layer with all of
these products' rows; nothing else is written.  Within a layer, files hold few
products each, so that a refresh skips most files when it looks for old rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxdesk.operators.products import attach_product_metrics, product_metrics
from voxdesk.operators.quality import small
from voxdesk.plans.publishing import publish_customer_feedback, write_analysis, write_outbox
from voxdesk.schema import LANDING_COLUMNS, PUBLISHED_COLUMNS
from voxdesk.session import read_table, scratch_path
from voxdesk.sources import csv_files, landing, payloads
from voxdesk.sources.layers import add_layer, read_layers


def publish_layer(raw: DataFrame, path: str) -> None:
    """Add customer_feedback over the rows `raw` as a layer of the table at
    `path`.  A frequent product is dealt to several tasks and files."""
    add_layer(_dealt_by_product(raw, product_metrics(raw)), path)


def _dealt_by_product(raw: DataFrame, metrics: DataFrame) -> DataFrame:
    """`raw` with its metrics, which need not travel with the rows."""
    return attach_product_metrics(raw.hint("rebalance", "product_name"), metrics).sortWithinPartitions("product_name")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The layered customer_feedback table, 39 columns."""
    return read_layers(spark, path, "product_name").select(*PUBLISHED_COLUMNS)


def refresh_published(spark: SparkSession, path: str, new_rows: DataFrame) -> int:
    """Merge new landing rows into the published table at `path`.

    Returns how many rows were new; without any, nothing is written."""
    # Written once: deriving the new rows may mean parsing them.
    arrived = scratch_path(spark, "new-rows")
    new_rows.select(*LANDING_COLUMNS).write.parquet(arrived)
    new_rows = spark.read.parquet(arrived)
    n = new_rows.count()
    if n:
        named = small(new_rows.where("product_name IS NOT NULL").select("product_name").distinct().checkpoint())
        old = read_published(spark, path).join(named, "product_name", "left_semi").select(*LANDING_COLUMNS)
        metrics = product_metrics(old.unionByName(new_rows)).checkpoint()
        # Old rows are in the order of their products already and stay in it.
        add_layer(attach_product_metrics(old, metrics).unionByName(_dealt_by_product(new_rows, metrics)), path)
    return n


def feedback_refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load API payloads and CSV exports into a landing table, publish
    customer_feedback, score it and fill the outbox; return the outbox."""
    root = scratch_path(spark, "refresh")
    landing_path = f"{root}/landing"
    landing.load_payloads(read_table(spark, data_dir, "feedback_payloads"), landing_path, f"{root}/quarantine")
    landing.append_by_name(csv_files.csv_records(read_table(spark, data_dir, "feedback_csv_files"))
                           .select(*LANDING_COLUMNS), landing_path)
    raw = landing.read_landing(spark, landing_path)
    published = publish_customer_feedback(raw)
    analysis = write_analysis(published, read_table(spark, data_dir, "sentiment_lexicon"))
    return write_outbox(analysis)
