"""Mix the sources of a corpus to target weights, and deal the mix to shards.

Documents are cut into blocks of at most a few hundred words.  Each source has
a random order of its blocks and gives as many of them, from the front, as its
target needs; a source whose target exceeds its size starts over at the front.

How many blocks of each source every shard gets is drawn by a splitting tree:
a node gives its left half of the shards their share of its blocks, whose
sources follow the multivariate hypergeometric law, as if the node's blocks had
been shuffled.  Shards then take consecutive stretches of each source's order,
so they never share a block, and only sort what they hold.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxdesk.llm.graphs import small
from voxdesk.llm.storage import ROWS_PER_BLOCK, materialize

WORDS = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 400
# numpy draws from at most this many items at once.
MOST_DRAWN = 900_000_000


def target_words(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words of each source in a mix of `share` times all words.

    Sources share by weight, but none gives more than `most` times its size;
    what is left over is shared by weight among the others."""
    targets, left, still = [0.0] * len(sizes), share * sum(sizes), set(range(len(sizes)))
    while still:
        unit = left / sum(weights[i] for i in still)
        full = {i for i in still if unit * weights[i] > most * sizes[i]}
        for i in full or still:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        still -= full
    return targets


def drawn(blocks: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each kind are among `n` random ones of `blocks`."""
    unit = 1 + int(blocks.sum()) // MOST_DRAWN  # more are drawn in bundles
    taken = rng.multivariate_hypergeometric(blocks // unit, n // unit, method="marginals") * unit
    taken[np.argmax(blocks - taken)] += n - taken.sum()
    return taken


def deal(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks by source and shard; shards differ by at most a few blocks."""
    if shards == 1:
        return blocks[:, None]
    half = shards // 2
    left = drawn(blocks, int(blocks.sum()) * half // shards, rng)
    return np.hstack([deal(left, half, rng), deal(blocks - left, shards - half, rng)])


def running_totals(blocks: DataFrame, rows: int) -> DataFrame:
    """Add before (words) and rank (blocks) of what stands before each block in
    the order of its source.

    A source may hold most blocks, so its order is cut into stretches that are
    added up on their own and start where the one before ends."""
    bits = max(6, (rows // ROWS_PER_BLOCK).bit_length() + 1)
    cut = blocks.withColumn("stretch", F.shiftright("spot", 64 - bits))
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut.groupBy("number", "stretch").agg(F.sum("words").alias("words"), F.count("*").alias("blocks"))
    starts = sums.select("number", "stretch", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("words", "blocks")))
    inside = Window.partitionBy("number", "stretch").orderBy("spot", "first", "words")
    before = F.coalesce(F.sum("words").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (cut.withColumn("before", before).withColumn("rank", F.row_number().over(inside) - 1).join(starts, ["number", "stretch"])
            .withColumn("before", F.col("before") + F.col("words_before")).withColumn("rank", F.col("rank") + F.col("blocks_before"))
            .drop("stretch", "words_before", "blocks_before"))


def mix_sources(docs: DataFrame, shards: int = 16, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
                seed: int = 1, doc_id: str = "doc_id", text: str = "text", source: str = "source", keep: tuple[str, ...] = ()) -> DataFrame:
    """What a mix of `share` times all words takes from every document.

    Returns doc_id, source, the columns `keep`, size (words), source_size,
    target (words that its source is to give), taken (words that the mix takes,
    repeats counted) and parts: for each block taken its shard, its place in
    the shuffled shard, and its first word and number of words in the document.

    Sources, sorted by code point with null last, weigh `weights` in turn.  A
    source gives its target to the word, so the last block may be taken in part;
    no document is taken more than `most` times.  The same documents give the
    same mix on every run, however they are stored.

    A null or blank text has no words and gives nothing.  Repeated rows are each
    a document of their own, also those without an id.  An empty table gives an
    empty result.  The driver holds a few numbers per source and shard."""
    spark = docs.sparkSession
    counted = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
                          F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORDS)).cast("bigint").alias("size"),
                          F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)).alias("key"), *(F.col(c).alias(f"keep_{c}") for c in keep))
    rows = materialize(counted, "mix-documents")

    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.sum(F.ceil(F.col("size") / BLOCK_WORDS)).alias("blocks")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(totals))], share, most)
    plan = spark.createDataFrame([(r["source"], i, r["size"], r["blocks"], t, round(t)) for i, (r, t) in enumerate(zip(totals, targets))],
                                 "name string, number int, source_size bigint, source_blocks bigint, target double, goal bigint")
    plan = small(plan, len(totals), 100)
    known = rows.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    block = F.explode(F.sequence(F.lit(0), F.ceil(F.col("size") / BLOCK_WORDS) - 1))
    blocks = known.where("size > 0").select("row", "number", "key", "size", block.alias("first")).select(
        "row", "number", F.xxhash64("key", "first").alias("spot"), (F.col("first") * BLOCK_WORDS).alias("first"),
        F.least(F.lit(BLOCK_WORDS), F.col("size") - F.col("first") * BLOCK_WORDS).cast("bigint").alias("words"))
    ordered = running_totals(blocks, sum(r["blocks"] for r in totals)).join(plan.drop("name", "target"), "number")

    # Round r through a source takes what its goal leaves after r times all words.
    rounds = F.explode(F.sequence(F.lit(0), F.lit(most - 1)))
    left = F.col("goal") - F.col("source_size") * F.col("round") - F.col("before")
    taken = (ordered.withColumn("round", rounds).withColumn("words", F.least("words", left)).where("words > 0")
             .select("row", "number", "first", "words", (F.col("source_blocks") * F.col("round") + F.col("rank")).alias("place"),
                     F.xxhash64("spot", "round").alias("shuffled")))
    taken = materialize(taken, "mix-blocks")

    quotas = np.zeros(len(totals), np.int64)
    for r in taken.groupBy("number").count().collect():  # one row a source
        quotas[r["number"]] = r["count"]
    ends = np.cumsum(deal(quotas, shards, np.random.default_rng(seed)), axis=1) if len(quotas) else np.zeros((0, shards))
    bounds = small(spark.createDataFrame([(i, e) for i, e in enumerate(ends.tolist())], "number int, ends array<bigint>"), len(ends), 8 * shards)
    shard = F.size(F.filter("ends", lambda end: end <= F.col("place")))
    parts = taken.join(bounds, "number").groupBy("row").agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct(
        shard.alias("shard"), F.col("shuffled").alias("place"), "first", "words"))).alias("parts"))
    return known.join(parts, "row", "left").select(
        F.col("doc_id").alias(doc_id), F.col("source").alias(source), *(F.col(f"keep_{c}").alias(c) for c in keep), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), F.coalesce("parts", F.array()).alias("parts"))


def passage(text: Column, first: Column, words: Column) -> Column:
    """`words` words of a text from the word `first` on, with the white space before each."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORDS}"), F.lit(0)), first + 1, words), "")


def write_mixture(mixed: DataFrame, path: str, text: str = "text") -> None:
    """Write the passages of a mix, which must have kept `text`, to one folder a
    shard under the new folder `path`, each shard in its shuffled order."""
    cut = passage(F.col(text), F.col("part.first").cast("int"), F.col("part.words").cast("int"))
    passages = mixed.withColumn("part", F.explode("parts")).select("part.shard", "part.place", cut.alias("text"))
    passages.repartition("shard").sortWithinPartitions("shard", "place").select("shard", "text").write.partitionBy("shard").parquet(path)
