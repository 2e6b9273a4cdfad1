"""Scored feedback without personal data, for people outside the support desk.

Customers, orders and staff appear as keyed pseudonyms: HMAC-SHA256 (RFC 2104)
of the identity, worked out with built-in functions.  The secret reaches the
plan as a subquery over a one-row table, so neither explain() nor Spark's logs
show it.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxdesk.functions.text import normal_key
from voxdesk.schema import ANALYSIS_COLUMNS
from voxdesk.session import file_system

SECRET_SETTING = "spark.voxdesk.pseudonym.secret"
PERSONAL_COLUMNS = ["customer_name", "customer_email", "staff_name", "staff_email", "order_id", "product_review_text"]
BLOCK_BYTES = 64


def pseudonym(identity: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA256 of a text in lower-case hex, given the padded keys; null for null."""
    digest = lambda x: F.unhex(F.sha2(x, 256))
    return F.lower(F.hex(digest(F.concat(outer, digest(F.concat(inner, identity.cast("binary")))))))


def without_personal_data(scored: DataFrame, secret: bytes) -> DataFrame:
    """The analysis rows with customer_key, order_key and staff_key in place of
    names, emails, order ids and review texts.

    Emails that differ in case or edge white space have one key, and so have
    order ids that differ in case.  Another secret gives other keys."""
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = (secret if len(secret) <= BLOCK_BYTES else hashlib.sha256(secret).digest()).ljust(BLOCK_BYTES, b"\0")
    pads = scored.sparkSession.createDataFrame([tuple(bytearray(b ^ x for b in key) for x in (0x36, 0x5C))], "a binary, b binary")
    inner, outer = pads.select("a").scalar(), pads.select("b").scalar()
    identities = {"customer_key": normal_key("customer_email"), "order_key": F.lower("order_id"), "staff_key": normal_key("staff_email")}
    return scored.select(*(pseudonym(identity, inner, outer).alias(name) for name, identity in identities.items()),
                         *(c for c in ANALYSIS_COLUMNS if c not in PERSONAL_COLUMNS))


def pseudonym_secret(spark: SparkSession) -> bytes:
    """The secret that the setting SECRET_SETTING names, or else one made at
    random on first use and kept in the warehouse, readable by its owner alone."""
    given = spark.conf.get(SECRET_SETTING, None)
    if given:
        return given.encode()
    jvm = spark.sparkContext._jvm
    files, path = file_system(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_keys/pseudonyms")
    if not files.exists(path):
        out = files.create(path, False)
        files.setPermission(path, jvm.org.apache.hadoop.fs.permission.FsPermission("600"))
        out.write(bytearray(secrets.token_hex(32).encode()))
        out.close()
    stream = files.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
