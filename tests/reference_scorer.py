"""A plain-Python scorer written straight from the rules, used to check the
Spark scorer text by text."""

from __future__ import annotations

import math
import re
import string
from decimal import ROUND_HALF_UP, Decimal

PUNCT = re.escape(string.punctuation)
EDGE = re.compile(f"^[{PUNCT}]+|[{PUNCT}]+$")


def tokens(text: str) -> list[str]:
    out = []
    for part in re.split(r"[ \t\n\x0b\f\r]+", text):
        t = EDGE.sub("", part)
        if t:
            out.append(t)
    return out


def all_caps(s: str) -> bool:
    return s == s.upper() and s != s.lower()


def round4(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def score(text: str | None, lexicon: dict[str, tuple[str, float]]) -> float | None:
    if text is None:
        return None
    toks = tokens(text)
    low = [t.lower() for t in toks]
    text_caps = all_caps(text)
    but = low.index("but") if "but" in low else -1
    total = 0.0
    for i, t in enumerate(toks):
        entry = lexicon.get(low[i])
        if entry is None or entry[0] != "valence":
            total += 0.0
            continue
        v = entry[1]
        if all_caps(t) and not text_caps:
            v = v + 0.733 if v > 0 else v - 0.733
        for d, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - d >= 0:
                p = lexicon.get(low[i - d])
                if p is not None and p[0] in ("booster", "dampener"):
                    m = p[1] * scale
                    v = v - m if v < 0 else v + m
        for d in (1, 2, 3):
            if i - d >= 0:
                p = lexicon.get(low[i - d])
                if p is not None and p[0] == "negation":
                    v = v * p[1]
        if but >= 0:
            if i < but:
                v = v * 0.5
            elif i > but:
                v = v * 1.5
        total += v
    bangs = min(text.count("!"), 4)
    if total > 0:
        total += bangs * 0.292
    elif total < 0:
        total -= bangs * 0.292
    return round4(total / math.sqrt(total * total + 15.0))
