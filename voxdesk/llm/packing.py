"""Packing of tokenized documents into fixed-length training sequences.

Pieces have whole lengths from 1 to the capacity, so a packing needs no more
than the number of pieces of each length.  The plan is made on those counts:
large pieces, above a third of the capacity, are matched so that at most two
share a sequence, and smaller ones go to the tightest gap that holds them.
The plan is a list of patterns ("340 sequences hold 1500 + 540 + 8").  Spark
then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxdesk.llm.storage import materialize, number_within
from voxdesk.llm.tokenization import token_pieces


def plan_patterns(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences to fill: (how many alike, the lengths in each), nothing left over.

    Takes and leaves whole groups of equal pieces and equal gaps, so the work
    depends on the capacity and not on the number of pieces."""
    left = {n: c for n, c in counts.items() if c > 0}
    if any(n < 1 or n > capacity for n in left):
        raise ValueError("piece lengths must lie between 1 and the capacity")
    large = sorted((n for n in left if 3 * n > capacity), reverse=True)
    # Open sequences by the gap they still have: lengths in them, and how many.
    gaps: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))

    def take(n: int, how_many: int) -> None:
        left[n] -= how_many
        if not left[n]:
            del left[n]

    for n in large:
        while left.get(n):
            partner = next((m for m in large if m in left and m <= capacity - n), None)
            if partner is None or (partner == n and left[n] == 1):
                partner = next((m for m in large if m in left and m <= capacity - n and m != n), None)
            if partner is None:
                gaps[capacity - n][n,] += left[n]
                take(n, left[n])
                continue
            pairs = left[n] // 2 if partner == n else min(left[n], left[partner])
            gaps[capacity - n - partner][n, partner] += pairs
            take(n, pairs)
            take(partner, pairs)

    for n in sorted(left, reverse=True):
        while left.get(n):
            gap = min((g for g, held in gaps.items() if g >= n and held), default=None)
            if gap is None:
                each = min(capacity // n, left[n])
                alike = left[n] // each
                gaps[capacity - each * n][(n,) * each] += alike
                take(n, alike * each)
                continue
            pattern, open_now = next(iter(gaps[gap].items()))
            each = min(gap // n, left[n])
            alike = min(open_now, left[n] // each)
            gaps[gap][pattern] -= alike
            if not gaps[gap][pattern]:
                del gaps[gap][pattern]
            gaps[gap - each * n][pattern + (n,) * each] += alike
            take(n, alike * each)
    return [(alike, pattern) for held in gaps.values() for pattern, alike in held.items()]


def place_ranges(patterns: list[tuple[int, tuple[int, ...]]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first number, last number,
    first sequence, offset).  Piece number first + i lies in sequence
    first sequence + i."""
    ranges, used, sequence = [], defaultdict(int), 0
    for alike, pattern in patterns:
        offset = 0
        for n in pattern:
            ranges.append((n, used[n], used[n] + alike - 1, sequence, offset))
            used[n] += alike
            offset += n
        sequence += alike
    return ranges


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, separator: int = 0,
                   doc_id: str = "doc_id", text: str = "text", keep_ids: bool = True) -> DataFrame:
    """Pack all documents into as few sequences of `capacity` tokens as it can.

    Each document is its ids followed by `separator`; only longer ones are cut,
    into pieces of `capacity`.  Returns per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id, offset, and with `keep_ids` the ids themselves
    (little-endian unsigned 32-bit numbers).

    A null or empty text is a piece holding the separator alone.  Repeated
    rows and ids are packed each on their own; an empty table gives an empty
    result, and other columns are ignored."""
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer_file, capacity, separator, doc_id, text)
    pieces = materialize(pieces if keep_ids else pieces.drop("ids"), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ranges = place_ranges(plan_patterns(counts, capacity))
    # One lookup row per length: its ranges in order of their first number.
    by_length: dict[int, list] = defaultdict(list)
    for n, first, last, sequence, offset in ranges:
        by_length[n].append((first, last, sequence, offset))
    places = spark.createDataFrame(
        [(n, first, last, sequence, offset) for n, rows in by_length.items() for first, last, sequence, offset in rows],
        "_length bigint, _first bigint, _last bigint, _sequence bigint, offset bigint")
    numbered = number_within(pieces.drop("ids"), "length", ["row"], "_number", sum(counts.values()))
    fits = (F.col("length") == F.col("_length")) & F.col("_number").between(F.col("_first"), F.col("_last"))
    # The plan has at most a few entries per length and pattern, whatever the number of pieces.
    placed = (numbered.join(F.broadcast(places), fits)
              .withColumn("sequence_id", F.col("_sequence") + F.col("_number") - F.col("_first")))
    if keep_ids:
        placed = placed.join(pieces.select("row", "ids"), "row")
    return placed.select(*(c for c in pieces.columns if c != "row"), "sequence_id", "offset")
