"""Report messages, HTML tables, delivery chunks and the outbox.

Every message is composed with DataFrame operations: each piece of a message
(a heading with counts, an HTML table) is a one-row aggregate, pieces are
unioned with their position and folded into one string, and messages are
unioned into one small frame.  Only the rankings' k rows and the issue labels
reach the fold, so nothing grows with the feedback table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxdesk.functions.scores import training_recommendation
from voxdesk.operators import insights
from voxdesk.schema import MAIN_CHANNEL, TRAINING_CHANNEL

CHUNK_SIZE = 3000

# Fixed heading lines of the four report messages.
FEEDBACK_HEADING = "📉 **Feedback Analysis**:\nTop 5 Staff with Low Feedback:\n"
INSIGHTS_HEADING = "📊 **Customer Insights**:\n"
RESOLVED_LINE = "Total Recently Resolved Complaints: "
UNRESOLVED_LINE = "Total Unresolved Complaints: "
STAFF_HEADING = "🏅 **Staff Performance**:\n🔴 Worst Performers (Needs Investigation):\n"
BEST_HEADING = "\n\n🟢 Best Performers (Appreciate):\n"
TRAINING_HEADING = "**Training Recommendations:**\n"

MESSAGE_CHUNKS_SQL = """
SELECT t AS product_review_text, (i + 1)::INTEGER AS chunk_seq, substring(t, i * 3000 + 1, 3000) AS chunk
FROM (SELECT DISTINCT product_review_text AS t FROM feedback_log WHERE length(product_review_text) > 0),
     range(0, (length(t) + 2999) // 3000) r(i)
"""

TABLE_OPEN = '<table border="1" class="dataframe table table-bordered">'


def _duck_table(rows_sql: str, order: str, cells: list[tuple[str, str, str]]) -> str:
    """DuckDB expression folding `rows_sql` into an HTML table like html_table."""
    def cell(expr: str, kind: str) -> str:
        if kind == "double":
            text = f"regexp_replace(regexp_replace(printf('%.6f', {expr}), '0+$', ''), '\\.$', '.0')"
        else:
            text = f"CAST({expr} AS VARCHAR)"
        esc = f"replace(replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;')"
        return f"'<td>' || coalesce({esc}, 'None') || '</td>'"

    header = "".join(f"<th>{label}</th>" for _, label, _ in cells)
    row = " || ".join(cell(expr, kind) for expr, _, kind in cells)
    return (f"(SELECT '{TABLE_OPEN}<thead><tr style=\"text-align: center;\">{header}</tr></thead><tbody>' || "
            f"coalesce(string_agg('<tr>' || {row} || '</tr>', '' ORDER BY {order}), '') || '</tbody></table>' "
            f"FROM ({rows_sql}))")


def html_escape(c: Column) -> Column:
    """Escape &, <, > and double quotes for HTML cell text."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def cell_text(c: Column, dtype: str) -> Column:
    """Text of a table cell: integers as digits, doubles with up to six
    decimals (trailing zeros dropped, at least one kept), nulls as None."""
    if dtype == "double":
        s = F.regexp_replace(F.format_string("%.6f", c), r"0+$", "")
        s = F.when(s.endswith("."), F.concat(s, F.lit("0"))).otherwise(s)
    else:
        s = c.cast("string")
    return F.coalesce(html_escape(s), F.lit("None"))


def html_table(rows: DataFrame, order_col: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Fold ordered rows into one HTML table; a one-row frame with column `text`.

    `columns` pairs each input column with its header label.  No rows give a
    header-only table."""
    types = dict(rows.dtypes)
    header = "".join(f"<th>{label}</th>" for _, label in columns)
    tds = [F.concat(F.lit("<td>"), cell_text(F.col(c), types[c]), F.lit("</td>")) for c, _ in columns]
    tr = F.concat(F.lit("<tr>"), *tds, F.lit("</tr>"))
    body = rows.select(F.struct(F.col(order_col).alias("o"), tr.alias("tr")).alias("r")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("r")), lambda x: x["tr"]), "").alias("body")
    )
    return body.select(
        F.concat(
            F.lit(TABLE_OPEN + '<thead><tr style="text-align: center;">' + header + "</tr></thead><tbody>"),
            F.coalesce(F.col("body"), F.lit("")),
            F.lit("</tbody></table>"),
        ).alias("text")
    )


def literal_piece(spark_df: DataFrame, text: str) -> DataFrame:
    """A one-row frame holding fixed text, derived from `spark_df`'s session."""
    return spark_df.sparkSession.range(1).select(F.lit(text).alias("text"))


def fold_pieces(pieces: list[DataFrame]) -> DataFrame:
    """Concatenate one-row `text` frames in list order into one row."""
    tagged = [p.select(F.lit(i).alias("part"), F.col("text")) for i, p in enumerate(pieces)]
    unioned = tagged[0]
    for t in tagged[1:]:
        unioned = unioned.unionByName(t)
    return unioned.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("part", "text"))), lambda x: x["text"]), ""
        ).alias("text")
    )


def report_messages(report: DataFrame) -> DataFrame:
    """The four report messages: message_seq, channel, text."""
    # The rankings have a few rows each; held as such, three tables share one scan.
    held = lambda rows: report.sparkSession.createDataFrame(rows.collect(), rows.schema)
    low = held(insights.low_feedback(report))
    worst = low.select("rank", "staff_email", "feedback_score")
    best = insights.best_performers(report)
    plan = low.select("rank", "staff_email", "feedback_score",
                      training_recommendation("feedback_score").alias("training_recommendation"))
    counts = insights.complaint_counts(report)
    issues = insights.issue_breakdown(report).withColumn(
        "o", F.row_number().over(Window.orderBy(F.col("percentage").desc(), F.col("product_issue_type").asc()))
    )

    m1 = fold_pieces([
        literal_piece(report, FEEDBACK_HEADING),
        html_table(low, "rank", [("staff_email", "STAFF_EMAIL"), ("feedback_score", "FEEDBACK_SCORE")]),
    ])
    counts_text = counts.select(
        F.concat(
            F.lit(INSIGHTS_HEADING + RESOLVED_LINE), F.col("total_resolved").cast("string"),
            F.lit("\n" + UNRESOLVED_LINE), F.col("total_unresolved").cast("string"), F.lit("\n"),
        ).alias("text")
    )
    m2 = fold_pieces([
        counts_text,
        html_table(issues, "o", [("product_issue_type", "Product Issue"), ("percentage", "Percentage")]),
    ])
    m3 = fold_pieces([
        literal_piece(report, STAFF_HEADING),
        html_table(worst, "rank", [("staff_email", "STAFF_EMAIL"), ("feedback_score", "FEEDBACK_SCORE")]),
        literal_piece(report, BEST_HEADING),
        html_table(best, "rank", [("staff_email", "Staff Name"), ("avg_feedback_score", "Avg. Feedback Score")]),
    ])
    m4 = fold_pieces([
        literal_piece(report, TRAINING_HEADING),
        html_table(plan, "rank", [
            ("staff_email", "Staff Name"), ("feedback_score", "Feedback Score"),
            ("training_recommendation", "Training Recommendation"),
        ]),
    ])
    out = None
    for seq, channel, m in [(1, MAIN_CHANNEL, m1), (2, MAIN_CHANNEL, m2), (3, MAIN_CHANNEL, m3),
                            (4, TRAINING_CHANNEL, m4)]:
        row = m.select(F.lit(seq).cast("int").alias("message_seq"), F.lit(channel).alias("channel"), "text")
        out = row if out is None else out.unionByName(row)
    return out


def _report_messages_sql() -> str:
    low = insights.LOW_FEEDBACK_SQL
    best = insights.BEST_PERFORMERS_SQL
    plan = insights.TRAINING_PLAN_SQL
    issues = ("SELECT product_issue_type, 100.0e0 * count(*) / sum(count(*)) OVER () AS percentage "
              "FROM feedback_log WHERE product_issue_type IS NOT NULL GROUP BY product_issue_type")
    counts = insights.COMPLAINT_COUNTS_SQL
    t1 = _duck_table(low, "rank", [("staff_email", "STAFF_EMAIL", "string"), ("feedback_score", "FEEDBACK_SCORE", "int")])
    t2 = _duck_table(issues, "percentage DESC, product_issue_type",
                     [("product_issue_type", "Product Issue", "string"), ("percentage", "Percentage", "double")])
    t4 = _duck_table(best, "rank", [("staff_email", "Staff Name", "string"),
                                   ("avg_feedback_score", "Avg. Feedback Score", "double")])
    t5 = _duck_table(plan, "rank", [("staff_email", "Staff Name", "string"), ("feedback_score", "Feedback Score", "int"),
                                   ("training_recommendation", "Training Recommendation", "string")])

    def lit(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    m2 = (f"(SELECT {lit(INSIGHTS_HEADING + RESOLVED_LINE)} || total_resolved || {lit(chr(10) + UNRESOLVED_LINE)} "
          f"|| total_unresolved || {lit(chr(10))} FROM ({counts})) || {t2}")
    return f"""
SELECT 1 AS message_seq, 'main' AS channel, {lit(FEEDBACK_HEADING)} || {t1} AS text
UNION ALL SELECT 2, 'main', {m2}
UNION ALL SELECT 3, 'main', {lit(STAFF_HEADING)} || {t1} || {lit(BEST_HEADING)} || {t4}
UNION ALL SELECT 4, 'training', {lit(TRAINING_HEADING)} || {t5}
"""


def chunk_text(df: DataFrame, text_col: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Cut `text_col` into consecutive slices of at most `size` code points.

    Adds chunk_seq (1-based) and chunk; empty or null text gives no rows.
    Slices concatenate back to the text exactly."""
    t = F.col(text_col)
    starts = F.sequence(F.lit(1), F.length(t), F.lit(size))
    nonempty = df.where(t.isNotNull() & (F.length(t) > 0))
    exploded = nonempty.select("*", F.posexplode(starts).alias("_pos", "_start"))
    return exploded.withColumns({
        "chunk_seq": (F.col("_pos") + 1).cast("int"),
        "chunk": F.substring(t, F.col("_start"), size),
    }).drop("_pos", "_start")


def review_chunks(raw: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Slices of every distinct non-empty review text."""
    texts = raw.select("product_review_text").where(F.length("product_review_text") > 0).distinct()
    return chunk_text(texts, "product_review_text", size).select("product_review_text", "chunk_seq", "chunk")


def outbox_rows(messages: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """Outbox rows: channel, message_seq, chunk_seq and the JSON payload {"text": chunk}."""
    chunks = chunk_text(messages, "text", size)
    return chunks.select(
        "channel",
        F.col("message_seq").cast("int").alias("message_seq"),
        "chunk_seq",
        F.to_json(F.struct(F.col("chunk").alias("text"))).alias("payload"),
    )


# DuckDB statements of the four messages and of their outbox chunks.
REPORT_MESSAGES_SQL = _report_messages_sql()

NOTIFICATION_OUTBOX_SQL = """
WITH m AS (""" + REPORT_MESSAGES_SQL + """)
SELECT channel, message_seq::INTEGER AS message_seq, (i + 1)::INTEGER AS chunk_seq,
       to_json({'text': substring(text, i * 3000 + 1, 3000)})::VARCHAR AS payload
FROM m, range(0, (length(text) + 2999) // 3000) r(i)
"""
