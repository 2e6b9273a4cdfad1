"""Exported CSV files stored as rows (file_id, file_path, encoding, written_at, content).

Each file's bytes are decoded with the charset its row names (ISO-8859-1 when
none is given) and split with column expressions, which follow CSV quoting
(doubled quotes, quoted commas and line breaks), LF or CRLF line ends, and a
header whose names may come in any order and case.  Work is spread by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxdesk.functions.binding import bind
from voxdesk.schema import LANDING_COLUMNS, LANDING_FIELDS, LANDING_SCHEMA, LANDING_TYPES
from voxdesk.session import spread
from voxdesk.sources.payloads import typed_value

DEFAULT_ENCODING = "ISO-8859-1"

# A CSV file with line breaks in its fields, or a compressed one, is read by one task.
ROWS_PER_FILE = 100_000

# Characters that stand for line ends and commas between fields while a file is
# split.  Unicode keeps them for such internal use; a text that holds them all
# the same has them escaped first.
RECORD_END, FIELD_END, ESCAPE = "\ufdd0", "\ufdd1", "\ufdd2"


def _escaped(text: Column) -> Column:
    for n, c in enumerate((ESCAPE, RECORD_END, FIELD_END)):
        text = F.replace(text, F.lit(c), F.lit(f"{ESCAPE}{n}"))
    return text


def _field_text(field: Column) -> Column:
    """A field without its quotes; null if empty."""
    inside = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(F.startswith(field, F.lit('"')), inside).otherwise(field)
    plain = value
    for n, c in ((2, FIELD_END), (1, RECORD_END), (0, ESCAPE)):
        plain = F.replace(plain, F.lit(f"{ESCAPE}{n}"), F.lit(c))
    return F.nullif(F.when(F.contains(field, F.lit(ESCAPE)), plain).otherwise(value), F.lit(""))


def _records(text: Column) -> Column:
    """The records of a file's text as arrays of raw fields; null if a quote is
    left open.

    Cut at its quotes, the text has what stands outside them in the pieces
    0, 2, 4, ...: only there do line ends and commas separate anything."""

    def marked(piece: Column, i: Column) -> Column:
        ends = F.regexp_replace(piece, "\r?\n", RECORD_END)
        return F.when(i % 2 == 0, F.replace(ends, F.lit(","), F.lit(FIELD_END))).otherwise(piece)

    def split(pieces: Column) -> Column:
        lines = F.split(F.array_join(F.transform(pieces, marked), '"'), RECORD_END)
        records = F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.split(line, FIELD_END))
        return F.when(F.size(pieces) % 2 == 1, records)

    return bind(F.split(_escaped(text), '"'), split)


def split_csv_files(files: DataFrame) -> DataFrame:
    """One marker row per file (record_no 0) and one row per CSV record with
    its fields keyed by lower-cased header name (empty field = null; of two
    columns with one name the first counts).  A file that does not parse has
    only its marker row, with parses false."""
    charset = F.coalesce("encoding", F.lit(DEFAULT_ENCODING))
    text = F.regexp_replace(F.call_function("decode", F.col("content"), charset), "^\ufeff", "")
    landing = F.array(*(F.lit(c) for c in LANDING_COLUMNS))

    def described(records: Column) -> Column:
        header = F.coalesce(F.transform(F.get(records, 0), lambda h: F.lower(F.trim(F.coalesce(_field_text(h), F.lit(""))))),
                            F.array().cast("array<string>"))
        return F.struct(records.isNotNull().alias("parses"), header.alias("header"), F.when(F.size(records) > 0, records).otherwise(
            F.array(F.array().cast("array<string>"))).alias("records"))

    parsed = spread(files).select(
        "file_id", "file_path", F.date_format("written_at", "yyyy-MM-dd").alias("export_day"),
        bind(_records(text), described).alias("file"))
    header_ok = (F.size("file.header") == len(LANDING_COLUMNS)) & (F.size(F.array_intersect("file.header", landing)) == len(LANDING_COLUMNS))
    # The header is record 0, which marks the file.
    rows = parsed.select("file_id", "file_path", "export_day", "file.parses", header_ok.alias("header_ok"), F.size("file.header").alias("header_fields"),
                         F.col("file.header").alias("header"), F.posexplode("file.records").alias("record_no", "values"))
    named = F.filter(
        F.transform("header", lambda h, i: F.struct(h.alias("key"), _field_text(F.get("values", i)).alias("value"), i.alias("i"))),
        lambda e: (e["i"] < F.size("values")) & (F.array_position("header", e["key"]) == e["i"] + 1))
    fields = F.map_from_entries(F.transform(named, lambda e: F.struct(e["key"], e["value"])))
    is_record = F.col("record_no") > 0
    return rows.select("file_id", "file_path", "export_day", "parses", "header_ok", "header", "header_fields", "record_no",
                       F.when(is_record, F.size("values")).alias("n_fields"), F.when(is_record, fields).alias("fields"))


def all_parsed(split: DataFrame) -> DataFrame:
    """`split`, which raises when it reads a file that does not parse."""
    broken = F.raise_error(F.concat(F.lit("CSV file does not parse, a quote is left open: "), F.coalesce("file_path", F.lit("?"))))
    return split.withColumn("record_no", F.when(F.col("parses"), F.col("record_no")).otherwise(broken.cast("int")))


def typed_records(split: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """file_id, record_no, `keep` and the 32 typed landing columns of every record."""
    cols = [typed_value(F.col("fields")[name], dtype).alias(name) for name, dtype, _ in LANDING_FIELDS]
    return split.where(F.col("record_no") > 0).select("file_id", "record_no", *keep, *cols)


def csv_records(files: DataFrame) -> DataFrame:
    """Typed records of all exported CSV files; raises on one that does not parse."""
    return typed_records(all_parsed(split_csv_files(files)))


def write_json_records(records: DataFrame, path: str, partition_col: str | None = None, compression: str = "none") -> None:
    """Write one flat JSON object per row, nulls kept as explicit fields.

    Every object repeats all field names, so large exports gain much from
    `compression` (gzip)."""
    writer = records.write.mode("overwrite").option("ignoreNullFields", "false")
    writer = writer.option("compression", compression).option("maxRecordsPerFile", ROWS_PER_FILE)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.json(path)


# Why a file cannot be loaded, in the order in which reasons count.
FAULTS = ["does_not_parse", "repeated_column", "unknown_column", "too_many_fields", "invalid_value", "text_too_long"]


def checked_records(files: DataFrame) -> DataFrame:
    """file_id, file_path, record_no, fault and the landing columns as text, for
    the header (record 0) and every record of each file.

    `fault` is the place in FAULTS of the first reason not to load the row, else
    null.  A record with fewer fields than the header lacks none."""
    split = split_csv_files(files)
    known = F.array(*(F.lit(c) for c in LANDING_COLUMNS))
    value = lambda name: F.col("fields")[name]
    invalid = [value(n).isNotNull() & typed_value(value(n), t).isNull() for n, t, _ in LANDING_FIELDS if t.simpleString() != "string"]
    too_long = [F.length(value(n)) > width for n, _, width in LANDING_FIELDS if width]
    any_of = lambda checks: F.exists(F.array(*checks), lambda c: F.coalesce(c, F.lit(False)))
    faults = [~F.col("parses"), F.size(F.array_distinct("header")) < F.size("header"), F.size(F.array_except("header", known)) > 0,
              F.col("n_fields") > F.col("header_fields"), any_of(invalid), any_of(too_long)]
    first = F.coalesce(*(F.when(fault, F.lit(i)) for i, fault in enumerate(faults)))
    return split.select("file_id", "file_path", "record_no", first.alias("fault"), *(value(c).alias(c) for c in LANDING_COLUMNS))


def csv_to_json(files: DataFrame, path: str) -> None:
    """Convert exported CSV files to JSON Lines, grouped in output folders by
    the day the file was written."""
    write_json_records(typed_records(all_parsed(split_csv_files(files)), keep=("export_day",)), path, "export_day")


def file_audit(files: DataFrame) -> DataFrame:
    """Per file: header_ok, records, bad_records and max_fields.

    A record is bad when an integer, double or date field holds text that is
    not a valid value of its type, or when its field count differs from the
    header's.  A file that does not parse has header_ok false and no records."""
    split = split_csv_files(files)
    typed_checks = []
    for name, dtype, _ in LANDING_FIELDS:
        if name in LANDING_TYPES and dtype.simpleString() != "string":
            raw = F.col("fields")[name]
            typed_checks.append(raw.isNotNull() & typed_value(raw, dtype).isNull())
    type_bad = typed_checks[0]
    for c in typed_checks[1:]:
        type_bad = type_bad | c
    is_record = F.col("record_no") > 0
    bad = is_record & (type_bad | (F.col("n_fields") != F.col("header_fields")))
    return split.groupBy("file_id").agg(
        F.first("header_ok").alias("header_ok"),
        F.count_if(is_record).alias("records"),
        F.count_if(bad).alias("bad_records"),
        F.coalesce(F.max("n_fields"), F.lit(0)).cast("int").alias("max_fields"),
    )


def read_csv(spark, path: str, schema=LANDING_SCHEMA, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Read headered CSV files written by `write_csv` under a fixed schema.

    Quoted fields may hold commas, quotes (doubled) and line breaks; edge
    spaces are kept; only an empty field is null (the text NA is a value)."""
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Write headered CSV with every field in quotes but nulls, so that commas,
    quotes, line breaks and edge spaces are kept; doubles keep full precision.
    A file holds at most ROWS_PER_FILE rows."""
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("header", "true")
        .option("quoteAll", "true")
        .option("escape", '"')
        .option("quote", '"')
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
