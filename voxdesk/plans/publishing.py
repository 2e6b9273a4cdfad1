"""Publishing chain: landing rows -> customer_feedback -> analysis -> outbox.

Each step replaces one named table of the catalog in full, and the next step
reads the rows written, as the tables would be shared between teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxdesk.operators.products import BUILD_CUSTOMER_FEEDBACK_SQL, product_metrics, stage_feedback
from voxdesk.operators.reports import outbox_rows, report_messages, review_chunks
from voxdesk.operators.scoring import analyze_feedback, review_sentiment as score_reviews
from voxdesk.operators import archive, insights, sharing
from voxdesk.schema import LANDING_COLUMNS, METRIC_FIELDS, SCORE_FIELDS, extend_schema, table_columns
from voxdesk.session import named_table, read_table, replace_table

STAGE_VIEW = "stage_src_customer_feedback"
PUBLISHED_TABLE = "customer_feedback"
ANALYSIS_TABLE = "scored_feedback"
OUTBOX_TABLE = "report_outbox"
SHAREABLE_TABLE = "shareable_feedback"
PAST_REPORTS_TABLE = "past_reports"
# The landing table under its own name, as the staging view reads it.
RAW_TABLE = "feedback_log"

NAMED_TABLE_AUDIT_SQL = """
WITH s AS (SELECT count(*) AS rows, count(DISTINCT product_name) AS products, sum(customer_support_rating)::BIGINT AS total FROM feedback_log)
SELECT stage, rows, column_count, products, total AS support_rating_sum
FROM s, (VALUES ('landing', 32), ('staged', 39), ('published', 39), ('analysis', 42)) v(stage, column_count)
"""


def publish_customer_feedback(raw: DataFrame, table: str = PUBLISHED_TABLE, view_name: str = STAGE_VIEW) -> DataFrame:
    """Stage the landing rows with their product metrics, expose the staged
    rows as a view, and replace the published table by them."""
    staged = stage_feedback(raw)
    staged.createOrReplaceTempView(view_name)
    return replace_table(staged, table)


def write_analysis(published: DataFrame, lexicon: DataFrame, table: str = ANALYSIS_TABLE) -> DataFrame:
    """Score the published rows and replace the analysis table in one write."""
    return replace_table(analyze_feedback(published, lexicon), table)


def write_outbox(analysis: DataFrame, table: str = OUTBOX_TABLE) -> DataFrame:
    """Compose the four report messages and replace the outbox by their
    ordered chunks.  Nothing is sent over the network."""
    messages = report_messages(insights.report_input(analysis))
    return replace_table(outbox_rows(messages).coalesce(1), table)


# Jobs over a folder of tables -------------------------------------------------

def product_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven metrics per product name of the landing table."""
    return product_metrics(read_table(spark, data_dir, "feedback_log"))


def build_customer_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer_feedback from the landing table; returns the table."""
    raw = read_table(spark, data_dir, "feedback_log")
    return publish_customer_feedback(raw)


def feedback_analysis_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customer_feedback, then write and return the 42-column analysis."""
    published = build_customer_feedback(spark, data_dir)
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    return write_analysis(published, lexicon)


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run scoring, then compose the reports and return the outbox rows."""
    analysis = feedback_analysis_scoring(spark, data_dir)
    return write_outbox(analysis)


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score, category and scaled score of each distinct review text."""
    return score_reviews(read_table(spark, data_dir, "feedback_log"), read_table(spark, data_dir, "sentiment_lexicon"))


def report_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.report_input(read_table(spark, data_dir, "feedback_log"))


def low_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.low_feedback(insights.report_input(read_table(spark, data_dir, "feedback_log")))


def worst_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.worst_performers(insights.report_input(read_table(spark, data_dir, "feedback_log")))


def best_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.best_performers(insights.report_input(read_table(spark, data_dir, "feedback_log")))


def training_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.training_plan(insights.report_input(read_table(spark, data_dir, "feedback_log")))


def complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.complaint_counts(insights.report_input(read_table(spark, data_dir, "feedback_log")))


def issue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.issue_breakdown(insights.report_input(read_table(spark, data_dir, "feedback_log")))


def report_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four report messages computed from the landing table's report columns."""
    return report_messages(insights.report_input(read_table(spark, data_dir, "feedback_log")))


def message_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """3,000-character delivery slices of every distinct review text."""
    return review_chunks(read_table(spark, data_dir, "feedback_log"))


def recent_complaint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved and unresolved complaints in the last 30 days of feedback."""
    return insights.recent_complaint_counts(read_table(spark, data_dir, "feedback_log"))


def staff_training_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tier of each staff member from their mean support rating."""
    return insights.staff_training_needs(read_table(spark, data_dir, "feedback_log"))


def analysis_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of each column of the analysis table, derived
    from the landing table's own schema plus metrics and scores."""
    landed = read_table(spark, data_dir, "feedback_log").select(*LANDING_COLUMNS).schema
    return spark.createDataFrame(table_columns(extend_schema(landed, METRIC_FIELDS + SCORE_FIELDS)), "position int, name string, type string")


def open_named_tables(spark: SparkSession) -> dict[str, str]:
    """Make the tables of the last audited refresh known to this session, which
    may be a later one.  Returns the name of each stage's table.

    Staged rows are a view over the landing table: they always show its present
    rows and take no space."""
    names = {"landing": RAW_TABLE, "staged": STAGE_VIEW, "published": PUBLISHED_TABLE, "analysis": ANALYSIS_TABLE}
    for stage, name in names.items():
        if stage != "staged":
            named_table(spark, name)
    # In full, since a temporary view may have the same name.
    names["staged"] = f"{spark.catalog.currentDatabase()}.{STAGE_VIEW}"
    spark.sql(f"CREATE OR REPLACE VIEW {names['staged']} AS {BUILD_CUSTOMER_FEEDBACK_SQL}")
    return names


def audit_named_tables(spark: SparkSession) -> DataFrame:
    """Rows, columns, products and the sum of support ratings of each stage's
    table, read by name.  All but the number of columns must agree."""
    found = None
    for stage, name in open_named_tables(spark).items():
        rows = spark.table(name)
        facts = rows.agg(F.count("*").alias("rows"), F.lit(len(rows.columns)).alias("column_count"),
                         F.count_distinct("product_name").alias("products"), F.sum("customer_support_rating").alias("support_rating_sum"))
        facts = facts.select(F.lit(stage).alias("stage"), "*")
        found = facts if found is None else found.unionByName(facts)
    return found


def publish_named_tables(spark: SparkSession, data_dir: str) -> None:
    """Replace the landing, published and analysis tables by what the data
    folder holds."""
    replace_table(read_table(spark, data_dir, "feedback_log").select(*LANDING_COLUMNS), RAW_TABLE)
    published = publish_customer_feedback(named_table(spark, RAW_TABLE))
    write_analysis(published, read_table(spark, data_dir, "sentiment_lexicon"))


def named_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all named tables, then reconcile the stages by name."""
    publish_named_tables(spark, data_dir)
    return audit_named_tables(spark)


def report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tables of all past reports back from the outbox.

    The table `past_reports` gets the text of every message, and the reason for
    each that had to be left out."""
    return archive.report_tables(replace_table(archive.report_texts(read_table(spark, data_dir, "outbox_chunks")), PAST_REPORTS_TABLE))


def shareable_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scored feedback without personal data as a table of its own."""
    scored = analyze_feedback(stage_feedback(read_table(spark, data_dir, "feedback_log")), read_table(spark, data_dir, "sentiment_lexicon"))
    return replace_table(sharing.without_personal_data(scored, sharing.pseudonym_secret(spark)), SHAREABLE_TABLE)
