"""Which fields the API's deliveries carry, and in which type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxdesk.schema import LANDING_COLUMNS
from voxdesk.sources.payloads import parsed_bodies

MISSING = "missing"

PAYLOAD_FIELD_DRIFT_SQL = """
WITH p AS (SELECT received_at AT TIME ZONE 'UTC' AS received_at, try(json(body)) AS j FROM feedback_payloads WHERE http_status = 200),
o AS (
  SELECT received_at, unnest(json_extract(j, '$[*]')) AS o FROM p
  WHERE json_type(j) = 'ARRAY' AND json_array_length(j) = len(list_filter(json_extract(j, '$[*]'), lambda x: json_type(x) = 'OBJECT'))
),
named AS (SELECT received_at, o, unnest(list_distinct(json_keys(o))) AS field FROM o),
typed AS (
  SELECT received_at, field, CASE json_type(o, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS json_type
  FROM named
  UNION ALL
  SELECT received_at, c, 'missing' FROM o, (SELECT unnest([{columns}]) AS c) WHERE NOT list_contains(list_transform(json_keys(o), lambda k: lower(k)), c)
)
SELECT field, json_type, lower(field) IN ({columns}) AS known, count(*) AS records, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM typed GROUP BY ALL
""".format(columns=", ".join(f"'{c}'" for c in LANDING_COLUMNS))


def _json_type(value: Column) -> Column:
    """The JSON type of a variant value."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number"))


def field_types(payloads: DataFrame) -> DataFrame:
    """Per field name as sent and JSON type: how many delivered records have it,
    and when the first and last of them arrived.  Landing columns that records
    lack in every spelling have the type `missing`.

    Only answers with status 200 whose body is an array of objects count.  A
    body in which a nested object repeats a name is not read."""
    bodies = parsed_bodies(payloads, "variant").where(F.col("records").isNotNull())
    landing = F.array(*[F.lit(c) for c in LANDING_COLUMNS])
    records = bodies.select("received_at", F.explode("records").alias("record"))
    names = F.transform(F.map_keys("record"), F.lower)
    present = F.transform(F.map_entries("record"), lambda e: F.struct(e["key"].alias("field"), _json_type(e["value"]).alias("json_type")))
    absent = F.transform(F.array_except(landing, names), lambda c: F.struct(c.alias("field"), F.lit(MISSING).alias("json_type")))
    fields = records.select("received_at", F.explode(F.concat(F.array_distinct(present), absent)).alias("f"))
    return fields.groupBy("f.field", "f.json_type").agg(
        F.count("*").alias("records"), F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at")).select(
        "field", "json_type", F.array_contains(landing, F.lower("field")).alias("known"), "records", "first_received_at", "last_received_at")
