"""Feedback batches delivered by the API as JSON bodies.

A payload row carries one HTTP response: batch_id, received_at, source_url,
http_status and body.  A body is accepted when the status is 200 and it
parses as a JSON array of objects whose field names, compared
case-insensitively, are all landing columns.

Parsing is `from_json` into ``array<map<string,string>>``: every JSON value
arrives as its text (numbers as digits, nested values as JSON), so field
names can be matched case-insensitively and values typed afterwards with
`try_cast`.  Bodies are parsed in place and exploded into records; nothing is
shuffled, so the work spreads over as many tasks as the payload table has
splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxdesk.schema import LANDING_COLUMNS, LANDING_FIELDS
from voxdesk.functions.binding import bind
from voxdesk.session import spread

HTTP_ERROR = "http_error"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"

REJECTED_PAYLOADS_SQL = """
WITH p AS (
  SELECT batch_id, received_at, http_status, body,
         try(json(body)) AS j
  FROM feedback_payloads
)
SELECT batch_id, received_at AT TIME ZONE 'UTC' AS received_at,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN j IS NULL OR json_type(j) <> 'ARRAY'
                 OR json_array_length(j) <> len(list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
              THEN 'malformed'
            ELSE 'unknown_field' END AS reason
FROM p
WHERE http_status <> 200
   OR j IS NULL OR json_type(j) <> 'ARRAY'
   OR json_array_length(j) <> len(list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
   OR len(list_filter(flatten(list_transform(json_extract(j, '$[*]'),
                                             lambda x: CASE WHEN json_type(x) = 'OBJECT' THEN json_keys(x) END)),
                      lambda k: lower(k) NOT IN ({columns}))) > 0
""".format(columns=", ".join(f"'{c}'" for c in LANDING_COLUMNS))


def _duck_field(name: str, dtype: T.DataType) -> str:
    v = f"m['{name}']"
    if isinstance(dtype, T.StringType):
        return f"{v} AS {name}"
    if isinstance(dtype, T.DateType):
        return f"TRY_CAST(TRY_STRPTIME({v}, '%Y-%m-%d') AS DATE) AS {name}"
    return f"TRY_CAST({v} AS {'INTEGER' if isinstance(dtype, T.IntegerType) else 'DOUBLE'}) AS {name}"


_KNOWN = ", ".join(f"'{c}'" for c in LANDING_COLUMNS)

# DuckDB statement of the payload parse: records(batch_id, received_at,
# record_pos, accepted, the 32 typed columns) of every 200 response whose body
# is a JSON array of objects; `accepted` is false when a field is unknown.
PAYLOAD_RECORDS_CTE = """
WITH p AS (
  SELECT batch_id, received_at AT TIME ZONE 'UTC' AS received_at, http_status, try(json(body)) AS j
  FROM feedback_payloads
),
ok AS (
  SELECT batch_id, received_at, json_extract(j, '$[*]') AS objs FROM p
  WHERE http_status = 200 AND j IS NOT NULL AND json_type(j) = 'ARRAY'
    AND json_array_length(j) = len(list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
),
flagged AS (
  SELECT *, len(list_filter(flatten(list_transform(objs, lambda x: json_keys(x))),
                            lambda k: lower(k) NOT IN ({known}))) = 0 AS accepted
  FROM ok
),
rec AS (
  SELECT batch_id, received_at, accepted, unnest(objs) AS o,
         unnest(generate_series(0, len(objs) - 1)) AS record_pos
  FROM flagged
),
kv AS (
  SELECT batch_id, received_at, accepted, record_pos::INTEGER AS record_pos,
         map_from_entries(list_transform(json_keys(o), lambda k: {{'key': lower(k),
                          'value': json_extract_string(o, '$."' || k || '"')}})) AS m
  FROM rec
),
records AS (
  SELECT batch_id, received_at, record_pos, accepted, {fields} FROM kv
)
""".format(known=_KNOWN, fields=", ".join(_duck_field(n, t) for n, t, _ in LANDING_FIELDS))

JSON_PAYLOAD_INGEST_SQL = PAYLOAD_RECORDS_CTE + "SELECT * EXCLUDE (accepted) FROM records"

ACCEPTED_RECORDS_SQL = PAYLOAD_RECORDS_CTE + "SELECT {cols} FROM records WHERE accepted".format(
    cols=", ".join(LANDING_COLUMNS))


def typed_value(value: Column, dtype: T.DataType) -> Column:
    """Convert a JSON or CSV field's text to a landing type; text that is not
    a valid value becomes null.  Whole numbers may be written like 4.0."""
    if isinstance(dtype, T.StringType):
        return value
    if isinstance(dtype, T.DateType):
        return F.try_to_date(value, "yyyy-MM-dd")
    if isinstance(dtype, T.IntegralType):
        number = value.try_cast("double")
        return F.coalesce(value.try_cast(dtype), F.when(number == F.floor(number), number.try_cast(dtype)))
    return value.try_cast(dtype)


def _objects(value_type: str) -> Column:
    """A successful payload's body as an array of maps from field names to
    values of `value_type`; null when the body is no JSON array."""
    # In brackets, a body is one element; with anything after its end it is more, or no JSON.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    body = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<array<map<string,{value_type}>>>", strict)
    return bind(F.when(F.col("http_status") == 200, body), lambda bodies: F.when(F.size(bodies) == 1, F.get(bodies, 0)))


def parsed_bodies(payloads: DataFrame, value_type: str) -> DataFrame:
    """received_at and `records`, the body's objects as maps with values of
    `value_type`; null when the body is not an array of objects."""
    whole = bind(_objects(value_type), lambda parsed: F.when(~F.exists(parsed, lambda o: o.isNull()), parsed))
    return spread(payloads).select("received_at", whole.alias("records"))


def with_body_status(payloads: DataFrame) -> DataFrame:
    """Add `records` (the parsed array, null when the body is not an array of
    objects) and `reason` (null when the payload is accepted).

    Each body is parsed once per row: the parse is bound as a lambda
    variable that both results read."""
    known = F.array(*[F.lit(c) for c in LANDING_COLUMNS])
    status = F.col("http_status")

    def classify(parsed: Column) -> Column:
        is_objects = parsed.isNotNull() & ~F.exists(parsed, lambda o: o.isNull())
        unknown = F.exists(parsed, lambda o: F.exists(F.map_keys(o), lambda k: ~F.array_contains(known, F.lower(k))))
        reason = (
            F.when(status.isNull() | (status != 200), F.lit(HTTP_ERROR))
            .when(~is_objects, F.lit(MALFORMED))
            .when(unknown, F.lit(UNKNOWN_FIELD))
        )
        return F.struct(F.when(is_objects, parsed).alias("records"), reason.alias("reason"))

    df = spread(payloads).withColumn("_status", bind(_objects("string"), classify))
    return df.withColumns({"records": F.col("_status.records"), "reason": F.col("_status.reason")}).drop("_status")


def _field(obj: Column, name: str) -> Column:
    """Value of field `name` of a parsed object, names compared case-insensitively.

    Lower- and upper-case names are direct map lookups; only when both miss
    (a missing field, a JSON null, or a mixed-case name) are the object's
    entries scanned."""
    scan = F.get(F.filter(F.map_entries(obj), lambda e: F.lower(e["key"]) == F.lit(name)), 0)["value"]
    return F.coalesce(obj[F.lit(name)], obj[F.lit(name.upper())], scan)


def explode_records(status: DataFrame, keep: list[str]) -> DataFrame:
    """One row per object of the parsed bodies: `keep` columns, record_pos
    (0-based) and the 32 typed landing columns."""
    exploded = status.where(F.col("records").isNotNull()).select(
        *keep, F.posexplode("records").alias("record_pos", "obj")
    )
    cols = [typed_value(_field(F.col("obj"), name), dtype).alias(name) for name, dtype, _ in LANDING_FIELDS]
    return exploded.select(*keep, F.col("record_pos").cast("int").alias("record_pos"), *cols)


def payload_records(payloads: DataFrame) -> DataFrame:
    """Typed records of every 200 response whose body is a JSON array of
    objects (unknown fields ignored), with batch_id, received_at, record_pos."""
    return explode_records(with_body_status(payloads), ["batch_id", "received_at"])


def accepted_records(payloads: DataFrame) -> DataFrame:
    """Typed records of the payloads the landing load accepts."""
    status = with_body_status(payloads).where(F.col("reason").isNull())
    return explode_records(status, ["batch_id", "received_at"])


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows the load rejects, with the first reason that applies."""
    return with_body_status(payloads).where(F.col("reason").isNotNull()).select("batch_id", "received_at", "reason")
