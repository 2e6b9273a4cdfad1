"""The tables of past reports, read back from the outbox.

Each report run overwrites the data that its tables were made from, so the
messages in the outbox are all that is left of them.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

NO_TEXT = "payload without text"
MISSING_SLICE = "missing slice"


class _TableReader(HTMLParser):
    """Collects the cells of each table row of a text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.rows: list[list[str]] = []
        self.in_cell = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "tr":
            self.rows.append([])
            self.in_cell = False
        elif tag in ("td", "th") and self.rows:
            self.rows[-1].append("")
            self.in_cell = True

    # A slash at the end of a start tag means nothing in HTML.
    handle_startendtag = handle_starttag

    def handle_endtag(self, tag: str) -> None:
        if tag in ("td", "th", "tr", "table"):
            self.in_cell = False

    def handle_data(self, data: str) -> None:
        if self.in_cell:
            self.rows[-1][-1] += data


def table_rows(text: str) -> list[list[str]]:
    """The cells of every table row in an HTML text, in order: their text
    without tags, with character references resolved."""
    reader = _TableReader()
    reader.feed(text)
    reader.close()
    return reader.rows


@F.pandas_udf(ArrayType(ArrayType(StringType())))
def _table_rows(texts: pd.Series) -> pd.Series:
    return texts.map(table_rows)


def _payload_text(payload: Column) -> Column:
    """The text of a payload like {"text": "..."}; null for anything else."""
    # In brackets, a payload is one element; with anything after its end it is more, or no JSON.
    parsed = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    value = F.try_variant_get(parsed, "$[0].text", "variant")
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(alone & (F.schema_of_variant(value) == "STRING"), F.try_variant_get(value, "$", "string"))


def report_texts(chunks: DataFrame) -> DataFrame:
    """One row per report message of the outbox: run_id, message_seq,
    composed_at (that of its first slice), text, and left_out, the reason why
    the message cannot be read back, or null.

    Of slices that were queued again, the last one counts.  All slices of a
    message are brought together in one shuffle."""
    slices = chunks.repartition("run_id", "message_seq").groupBy("run_id", "message_seq", "chunk_seq").agg(
        F.max_by(F.struct("composed_at", "payload"), "chunk_id").alias("last"))
    slices = slices.select("run_id", "message_seq", "chunk_seq", "last.composed_at", _payload_text(F.col("last.payload")).alias("text"))
    messages = slices.groupBy("run_id", "message_seq").agg(
        F.min_by("composed_at", "chunk_seq").alias("composed_at"),
        F.array_sort(F.collect_list(F.struct("chunk_seq", "text"))).alias("slices"),
        (F.count_if(F.col("chunk_seq") >= 1) < F.max("chunk_seq")).alias("gap"), F.count_if(F.col("text").isNull()).alias("unreadable"))
    left_out = F.when(F.col("gap"), MISSING_SLICE).when(F.col("unreadable") > 0, NO_TEXT)
    return messages.select("run_id", "message_seq", "composed_at",
                           F.when(left_out.isNull(), F.array_join("slices.text", "")).alias("text"), left_out.alias("left_out"))


def report_tables(messages: DataFrame) -> DataFrame:
    """Every table row, headers included, of the messages that `report_texts`
    could read, with its position in the message."""
    found = messages.where("left_out IS NULL").withColumn("rows", _table_rows("text"))
    return found.select("run_id", "message_seq", F.posexplode("rows").alias("pos", "cells"), "composed_at").select(
        "run_id", "message_seq", (F.col("pos") + 1).alias("row_pos"), "composed_at", "cells")
