"""Near-duplicate documents by ProbMinHash over five-word shingles.

Every shingle of a text sends out arrivals of a Poisson process whose rate is
the shingle's weight; each arrival falls on one of the text's registers, and a
register keeps the shingle that came first.  Arrivals stop as soon as none can
come first any more.  Two texts agree in a register with the probability that
is their probability Jaccard similarity (Ertl, 2020).  Texts that agree in all
registers of a band become candidates, and the exact Jaccard similarity of
their shingles decides.  That similarity does not count repeats, so a text that
repeats shingles also has bands in which each of them weighs the same.

Copies with the same words are one text from the start.  In each band's
bucket, all texts are first compared with one of them; only where that leaves
several groups are texts of different groups compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxdesk.llm.graphs import connected_components, pair_tiles, small, smallest_reachable
from voxdesk.llm.storage import materialize, temporary_tables
from voxdesk.llm.words import Words, mix, portions, span_keys, split_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5
REGISTERS = BANDS * BAND_ROWS
TILE_ROWS = 1_024
SHINGLES_AT_A_TIME = 4_096
HASH_BITS = 44


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner text, 44-bit hash and count of each different shingle, text by text.

    A text of fewer than five words is one shingle."""
    counts = words.counts
    sums = np.zeros(len(words.keys), np.uint64)
    for i in range(SHINGLE_WORDS):
        later = np.zeros(len(sums), np.uint64)
        later[: len(sums) - i] = words.keys[i:]
        inside = np.arange(len(sums)) + i < words.bounds[1:][words.owners]
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, later, np.uint64(0))
    place = np.arange(len(sums)) - words.bounds[:-1][words.owners]
    full = place < np.maximum(counts - SHINGLE_WORDS + 1, 1)[words.owners]
    keys = (words.owners[full].astype(np.uint64) << np.uint64(HASH_BITS)) | (mix(sums[full]) >> np.uint64(64 - HASH_BITS))
    keys, repeats = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & np.uint64((1 << HASH_BITS) - 1), repeats


def signatures(owners: np.ndarray, hashes: np.ndarray, repeats: np.ndarray, texts: int) -> np.ndarray:
    """Registers of each text: which shingle arrived there first.

    A register holds the arrival time in its upper half, as the bits of a
    positive float, which sort like the number, and the shingle in its lower."""
    registers = np.full(texts * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    rate = 1 + np.log(repeats)
    clock, seed = np.zeros(len(hashes)), mix(hashes + np.uint64(1))
    name = (seed & np.uint64(0xFFFFFFFF))
    step = 0
    while len(owners):
        step += 1
        draw = mix(seed + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        clock = clock - np.log(((draw >> np.uint64(24)).astype(np.float64) + 1) / 2.0**40) / rate
        register = ((draw & np.uint64(0xFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(24)
        arrival = (clock.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | name
        np.minimum.at(registers, owners * REGISTERS + register.astype(np.int64), arrival)
        last = registers.reshape(texts, REGISTERS).max(1)
        going = arrival < last[owners]
        owners, clock, seed, name, rate = (x[going] for x in (owners, clock, seed, name, rate))
    return (registers & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(texts, REGISTERS)


def band_keys(found: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band."""
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(found), 1))
    for i in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + found[:, i::BAND_ROWS].astype(np.uint64))
    return key.view(np.int64)


def candidate_bands(owners: np.ndarray, hashes: np.ndarray, repeats: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The different band keys text by text, and where each text's keys begin and end.

    The more alike the shingles of a text weigh, the more bands are the same
    in its weighted registers and in those of equal weights."""
    weighted = band_keys(signatures(owners, hashes, repeats, texts))
    repeating = np.unique(owners[repeats > 1])
    theirs = np.isin(owners, repeating)
    equal = band_keys(signatures(np.searchsorted(repeating, owners[theirs]), hashes[theirs], np.ones(theirs.sum()), len(repeating)))
    changed = equal != weighted[repeating]
    keys = np.concatenate([weighted.ravel(), equal[changed]])
    of_text = np.concatenate([np.repeat(np.arange(texts), BANDS), np.repeat(repeating, changed.sum(1))])
    order = np.argsort(of_text, kind="stable")
    return keys[order], np.searchsorted(of_text[order], np.arange(texts + 1))


def describe(docs: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """`columns` of the documents with row (unique), node (key of the text's
    words; null if it has none), bands and shingles."""
    packed = docs.select(F.col(text).alias("text"), F.struct(*(F.col(f"`{c}`") for c in columns)).alias("document"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in portions(batches):
            words, texts = split_words(batch.column(0)), len(batch)
            owners, hashes, repeats = shingles(words)
            keys, ends = candidate_bands(owners, hashes, repeats, texts)
            some = words.counts > 0
            nodes = np.zeros(texts, np.uint64)
            nodes[some] = span_keys(words.keys, words.bounds[:-1][some], words.bounds[1:][some])
            bands = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys))
            cut = np.searchsorted(owners, np.arange(texts + 1))
            short = pa.array((hashes >> np.uint64(HASH_BITS - 32)).astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + texts)), pa.array(nodes.view(np.int64), mask=~some), bands,
                 pa.ListArray.from_arrays(pa.array(cut, pa.int32()), short),
                 batch.column(1)],
                names=["row", "node", "bands", "shingles", "document"])
            row += texts

    kind = packed.schema["document"].dataType.simpleString()
    return packed.mapInArrow(described, "row bigint, node bigint, bands array<bigint>, "
                                        f"shingles array<int>, document {kind}")


def of_nodes(nodes: DataFrame, described: DataFrame, *columns: str) -> DataFrame:
    """node and `columns` of the texts in `nodes`; one of a text's copies speaks for it."""
    wanted = nodes.count()
    rows = described.select("node", "row").join(small(nodes, wanted, 8), "node").groupBy("node").agg(F.min("row").alias("row"))
    rows = materialize(rows, "speakers", keep=False)
    return materialize(described.select("row", *columns).join(small(rows, wanted, 16), "row").select("node", *columns), "spoken", keep=False)


def verified(pairs: DataFrame, described: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose shingles have the similarity."""
    pairs = materialize(pairs.distinct(), "pairs", keep=False)
    sets = of_nodes(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), described, "shingles")
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"of_{name}"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"))


def links_between_groups(members: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links that join different groups of one bucket, at most one per text.

    The shingles that several texts share make a matrix of texts by shingles;
    its product with itself counts what every two texts have in common."""
    members = members.sort_values("node", ignore_index=True)
    texts, sizes = len(members), members["shingles"].map(len).to_numpy()
    kinds, kind, count = np.unique(np.concatenate(members["shingles"].to_numpy()), return_inverse=True, return_counts=True)
    several = count[kind] > 1
    column, owner = (np.cumsum(count > 1) - 1)[kind[several]], np.repeat(np.arange(texts), sizes)[several]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((texts, texts), np.float32)
    for first in range(0, int((count > 1).sum()), SHINGLES_AT_A_TIME):
        here = slice(*np.searchsorted(column, [first, first + SHINGLES_AT_A_TIME]))
        holds = np.zeros((texts, SHINGLES_AT_A_TIME), np.float32)
        holds[owner[here], column[here] - first] = 1
        common += holds @ holds.T
    _, group = np.unique(members["root"], return_inverse=True)
    i, j = np.nonzero(common > 0)
    near = (i < j) & (group[i] != group[j])
    i, j = i[near], j[near]
    near = common[i, j] >= similarity * (sizes[i] + sizes[j] - common[i, j])
    root = smallest_reachable(texts, i[near], j[near])
    joined, nodes = root != np.arange(texts), members["node"].to_numpy()
    return pd.DataFrame({"a": nodes[joined], "b": nodes[root[joined]]})


def group_texts(described: DataFrame, similarity: float) -> DataFrame:
    """node and root for all texts that have a near-duplicate with other words."""
    members = described.where("node IS NOT NULL").select("node", F.explode("bands").alias("bucket"))
    buckets = materialize(members.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("last"))
                          .where("b < last").drop("last"), "buckets", keep=False)
    shared = materialize(members.join(small(buckets, buckets.count(), 16), "bucket").distinct(), "bucket-members", keep=False)
    links = materialize(verified(shared.where("node <> b").select(F.col("node").alias("a"), "b"), described, similarity), "near-links", keep=False)
    roots = connected_components(links)

    grouped = shared.select("bucket", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = materialize(grouped, "grouped-members", keep=False)
    # Buckets of two texts have been compared in full.
    open_buckets = (grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"))
                    .where("low < high AND n > 2").select("bucket"))
    rest = materialize(grouped.join(open_buckets, "bucket"), "open-members", keep=False)
    texts = of_nodes(rest.select("node").distinct(), described, "shingles")
    more = (pair_tiles(rest.join(texts, "node"), "bucket", "node", TILE_ROWS).groupBy("bucket", "tile_a", "tile_b")
            .applyInPandas(lambda members: links_between_groups(members, similarity), "a bigint, b bigint"))
    return materialize(connected_components(links.unionByName(more)), "text-groups", keep=False)


def find_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                         columns: list[str] | None = None) -> DataFrame:
    """One row per document: document (its `columns`, or else all of them),
    group_id (the smallest id in its group) and kept, true for one document of
    each group.

    Texts belong together if the Jaccard similarity of their five-word
    shingles reaches `similarity`, directly or through others; case and white
    space do not count.  Texts without a word (null, empty or blank) are alone
    in their groups.  Repeated rows and ids form groups like other copies, of
    which one row stays.  Ids may be null; they come last.  An empty table
    gives an empty result."""
    spark = docs.sparkSession
    columns = docs.columns if columns is None else list(dict.fromkeys([doc_id, *columns]))
    with temporary_tables(spark):
        described = materialize(describe(docs, text, columns), "described-texts", keep=False)
        placed = place_texts(described, doc_id, similarity)
        return materialize(described.select("row", "document").join(placed, "row").select("document", "group_id", "kept"), "near-duplicates")


def place_texts(described: DataFrame, doc_id: str, similarity: float) -> DataFrame:
    """row, group_id and kept for every document."""
    with temporary_tables(described.sparkSession):
        roots = group_texts(described.drop("document"), similarity)
        own = F.col(f"document.`{doc_id}`")
        rows = described.select("row", "node", own.alias("id")).join(small(roots, roots.count(), 16), "node", "left")
        # Texts without words get a group of their own by their row.
        rows = materialize(rows.select("row", "id", F.coalesce("root", "node").alias("root"),
                                       F.when(F.col("node").isNull(), F.col("row")).alias("alone")), "document-groups", keep=False)
        first = rows.groupBy("root", "alone").agg(
            F.min(F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("group_id"), F.col("row").alias("keeper"))).alias("first"))
        first = first.select(F.col("root").alias("_root"), F.col("alone").alias("_alone"), "first.group_id", "first.keeper")
        placed = rows.join(first, F.col("root").eqNullSafe(F.col("_root")) & F.col("alone").eqNullSafe(F.col("_alone")))
        return materialize(placed.select("row", "group_id", (F.col("row") == F.col("keeper")).alias("kept")), "placed-documents")
