"""Small tables for the corpus operators, with awkward rows.  All texts are made up."""

from __future__ import annotations

import random

# Other columns carry names that operators use for their own results.
SCHEMA = "doc_id long, text string, lang string, score double, row string, document string, size int, kept boolean"


def documents(spark, rows):
    """Documents from (doc_id, text) or (doc_id, text, lang)."""
    full = [(r[0], r[1], r[2] if len(r) > 2 else None, 0.5, "x", "y", 1, True) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(words: int, seed: int, syllables: str = "ka lo mi ter un sol dri pa ne vo") -> str:
    """Made-up words."""
    draw = random.Random(seed)
    parts = syllables.split()
    return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 4))) for _ in range(words))


def awkward(spark):
    """Null and empty texts, a null id, repeated rows, ties, one long text."""
    long = prose(20_000, 1)
    return documents(spark, [
        (1, "Alpha beta  gamma\tdelta epsilon zeta.", "en"), (1, "Alpha beta  gamma\tdelta epsilon zeta.", "en"),
        (2, None, "en"), (3, "", None), (4, " \n\t ", "en"), (None, "Alpha beta gamma delta epsilon zeta.", None),
        (5, long, "en"), (6, "12 34 !!", "en"), (7, "É è ß 😀 漢字", "fr"), (8, "one", "en"),
    ])


def same_rows(a, b) -> bool:
    return sorted(map(repr, a)) == sorted(map(repr, b))
