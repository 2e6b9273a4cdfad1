"""Evaluate a derived value once per row inside a larger expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body) -> Column:
    """Evaluate `value` once per row and pass it to `body` as a lambda
    variable.

    Catalyst may copy an expression into a pushed-down filter or a merged
    projection.  A derived column referenced several times is then derived
    again at each use; a bound lambda variable is derived once per copy."""
    return F.element_at(F.transform(F.array(value), body), 1)
