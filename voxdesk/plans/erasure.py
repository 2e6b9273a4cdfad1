"""Erasing customers from all feedback tables.

Each table is checked and rewritten on its own, so a run that was stopped
between two tables is finished by starting it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxdesk.functions.text import normal_key
from voxdesk.operators.products import product_metrics
from voxdesk.operators.quality import small
from voxdesk.plans.publishing import ANALYSIS_TABLE, PUBLISHED_TABLE, RAW_TABLE, STAGE_VIEW
from voxdesk.schema import METRIC_COLUMNS
from voxdesk.session import forget_older_versions, named_table, replace_table


def _with_metrics_of(rows: DataFrame, metrics: DataFrame) -> DataFrame:
    """`rows` with new metrics for the products that `metrics` names."""
    new = small(metrics.select("product_name", F.struct(*METRIC_COLUMNS).alias("_new")))
    joined = rows.join(new, "product_name", "left")
    metric = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
    return joined.select(*(metric(c) if c in METRIC_COLUMNS else c for c in rows.columns))


def erase_customers(spark: SparkSession, requests: DataFrame) -> list[str]:
    """Erase every row of the customers in `requests` (column customer_email)
    from the landing, published and analysis tables.

    Emails match whatever their case and edge white space; rows without one
    stay.  Products that lose rows get new metrics, and all other rows keep
    their values and scores.  A table without a matching row is not rewritten, so
    repeated requests and unknown customers change nothing.

    Older versions of the tables are deleted if this process wrote them.
    Returns the folders of those that earlier runs left: they may still hold
    erased rows, and whoever keeps the warehouse must delete them."""
    # Worked out once, as every table is compared with them.
    asked = small(requests.select(normal_key("customer_email").alias("_asked")).where("_asked IS NOT NULL").distinct().checkpoint())
    of_asked = lambda name, how: named_table(spark, name).join(asked, normal_key("customer_email") == F.col("_asked"), how)
    if not of_asked(RAW_TABLE, "left_semi").isEmpty():
        replace_table(of_asked(RAW_TABLE, "left_anti"), RAW_TABLE)
    left = forget_older_versions(spark, RAW_TABLE)

    # Products of the rows to erase, by table; a null stands for rows without a product.
    losing = {name: small(of_asked(name, "left_semi").select("product_name").distinct().checkpoint()) for name in (PUBLISHED_TABLE, ANALYSIS_TABLE)}
    touched = small(losing[PUBLISHED_TABLE].union(losing[ANALYSIS_TABLE]).where("product_name IS NOT NULL").distinct())
    metrics = product_metrics(named_table(spark, RAW_TABLE).join(touched, "product_name", "left_semi")).checkpoint()
    for name, products in losing.items():
        if not products.isEmpty():
            replace_table(_with_metrics_of(of_asked(name, "left_anti"), metrics.join(products, "product_name", "left_semi")), name)
        left += forget_older_versions(spark, name)
    # It may show the landing rows as they were.
    spark.catalog.dropTempView(STAGE_VIEW)
    return left
