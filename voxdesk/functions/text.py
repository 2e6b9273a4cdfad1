"""Text normalisation helpers shared by the scoring, quality and profile jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token boundaries: runs of white space.  Punctuation (the ASCII set) is
# stripped from both ends of a token; what remains, emoji included, is kept.
WHITESPACE_RE = r"\s+"
EDGE_PUNCT_RE = r"^\p{Punct}+|\p{Punct}+$"
# The same stripping applied to a whole text at once: punctuation runs that
# start or end a white-space-separated token.  Runs are taken whole and only from
# their first mark on, so that a long run costs time in line with its length.
TOKEN_EDGE_PUNCT_RE = r"(?<=^|\s)\p{Punct}++|(?<!\p{Punct})\p{Punct}++(?=\s|$)"
# What \s stands for.
WHITESPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_tokens(text: Column | str) -> Column:
    """Tokens of a text in their original case: split on white space, edge
    punctuation stripped, empty tokens dropped.  Null text gives null.

    Punctuation is stripped with one pass over the whole text rather than one
    regular expression per token."""
    stripped = F.regexp_replace(_col(text), TOKEN_EDGE_PUNCT_RE, "")
    return F.filter(F.split(stripped, WHITESPACE_RE), lambda t: t != F.lit(""))


def lower_tokens(text: Column | str) -> Column:
    """raw_tokens, lower-cased (the text is lower-cased once, before splitting)."""
    return raw_tokens(F.lower(_col(text)))


def is_all_caps(text: Column | str) -> Column:
    """True when the text has an upper-case letter and no lower-case one."""
    t = _col(text)
    return (t == F.upper(t)) & (t != F.lower(t))


def normal_key(c: Column | str) -> Column:
    """Lower-cased identity key without edge white space (emails, staff, order ids)."""
    return F.lower(F.btrim(_col(c), F.lit(WHITESPACE)))


def canonical_label(c: Column | str, labels: list[str]) -> Column:
    """The label among `labels` equal to the value after trimming and case
    folding, in the label's own spelling; null when none matches."""
    key = F.lower(F.trim(_col(c)))
    expr = None
    for label in labels:
        cond = key == F.lit(label.lower())
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def normal_text(c: Column | str) -> Column:
    """Lower-cased text with runs of white space made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(_col(c)), WHITESPACE_RE, " "))


def code_point_length(c: Column | str) -> Column:
    """Number of Unicode code points (an emoji counts as one)."""
    return F.length(_col(c))
