"""A first look at every column of the landing table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxdesk.functions.text import WHITESPACE
from voxdesk.schema import LANDING_FIELDS


def _column_sql(position: int, name: str, kind: T.DataType, width: int | None) -> str:
    text = isinstance(kind, T.StringType)
    number = f"strftime({name}, '%Y%m%d')" if isinstance(kind, T.DateType) else name
    return f"""
SELECT '{name}' AS column_name, {position} AS position, count(*) FILTER (WHERE {name} IS NULL) AS nulls,
       {f"count(*) FILTER (WHERE trim({name}, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '')" if text else "NULL"} AS blanks,
       count(DISTINCT {name}) AS distinct_values,
       (SELECT {name}::VARCHAR FROM feedback_log WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name}::VARCHAR LIMIT 1) AS top_value,
       coalesce((SELECT count(*) FROM feedback_log WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY 1 DESC LIMIT 1), 0) AS top_rows,
       {f"max(length({name}))" if text else "NULL"} AS longest,
       {f"count(*) FILTER (WHERE length({name}) > {width or 'NULL'})" if text else "NULL"} AS over_length,
       {"NULL" if text else f"min({number}::DOUBLE)"} AS lowest, {"NULL" if text else f"max({number}::DOUBLE)"} AS highest
FROM feedback_log"""


LANDING_PROFILE_SQL = "\nUNION ALL".join(_column_sql(i, *field) for i, field in enumerate(LANDING_FIELDS, 1))


def _as_text(name: str, kind: T.DataType) -> Column:
    # Adding zero makes -0.0 and 0.0 the same text.
    return (F.col(name) + F.lit(0.0) if isinstance(kind, T.DoubleType) else F.col(name)).cast("string")


def landing_profile(raw: DataFrame) -> DataFrame:
    """One row per landing column: nulls, distinct values and the most frequent
    one (of several, the first as text); for texts also blanks, the greatest
    length and values above the declared length; for numbers and dates (as
    YYYYMMDD) the lowest and highest.  An empty table gives zeros and nulls.

    One scan counts the distinct values of all columns; everything else is read
    off these counts."""
    cells = F.posexplode(F.array(*(_as_text(name, kind) for name, kind, _ in LANDING_FIELDS))).alias("place", "value")
    counts = raw.select(cells).groupBy("place", "value").agg(F.count("*").alias("n"))
    columns = raw.sparkSession.createDataFrame(
        [(i, name, isinstance(kind, T.StringType), isinstance(kind, T.DateType), width) for i, (name, kind, width) in enumerate(LANDING_FIELDS)],
        "place int, column_name string, is_text boolean, is_date boolean, width int")
    value, text = F.col("value"), F.col("is_text")
    length = F.length("value")
    number = F.when(~text, F.when(F.col("is_date"), F.replace(value, F.lit("-"), F.lit(""))).otherwise(value).try_cast("double"))
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    # The counts stay where they are: dealt by column, all values of one would meet in one task.
    facts = counts.join(F.broadcast(columns), "place").groupBy("place").agg(
        rows(value.isNull()).alias("nulls"), rows(F.btrim(value, F.lit(WHITESPACE)) == "").alias("blanks"),
        F.count("value").alias("distinct_values"), F.min(F.when(value.isNotNull(), F.struct((-F.col("n")).alias("less"), "value"))).alias("top"),
        F.max(length).alias("longest"), rows(length > F.col("width")).alias("over_length"),
        F.min(number).alias("lowest"), F.max(number).alias("highest"))
    number_of = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return columns.join(F.broadcast(facts), "place", "left").select(
        "column_name", (F.col("place") + 1).alias("position"), number_of("nulls"), F.when(text, number_of("blanks")).alias("blanks"),
        number_of("distinct_values"), F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_rows"),
        F.when(text, F.col("longest")).alias("longest"), F.when(text, number_of("over_length")).alias("over_length"), "lowest", "highest")
