"""Nearest vectors by a hierarchical k-means tree, searched best bin first.

The tree is fitted to a bounded sample and holds every vector in a leaf.  A
query walks it with a priority queue: of all branches seen so far, it follows
the one whose centre is nearest, and so meets the leaves in the order of their
promise.  How many leaves a search visits is calibrated: for some queries the
true neighbours are found by comparing with every vector, and the visits are
widened until they cover the share asked for.  A search that has met too few
vectors by then goes on until it has enough.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxdesk.llm.storage import materialize
from voxdesk.llm.vectors import comparable, directions, stacked

SAMPLE_ROWS = 40_000  # vectors the tree is fitted to
BRANCHES = 8
LEAF_ROWS = 1_000  # aimed at; a leaf needs at least LEAF_SAMPLE of the sample
LEAF_SAMPLE = 16
CALIBRATION_QUERIES = 200
RECALL = 0.97
TILE_ROWS, TILE_QUERIES = 8_192, 1_024


@dataclass
class Tree:
    """Inner nodes have centres and children; leaves have a number."""

    leaf: int = -1
    centres: np.ndarray | None = None
    children: list["Tree"] = field(default_factory=list)


def cluster(x: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centres of length one, and the nearest for each row."""
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(12):
        nearest = (x @ centres.T).argmax(1)
        sums = np.stack([np.bincount(nearest, column, k) for column in x.T], 1)
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres, (x @ centres.T).argmax(1)


def grow(sample: np.ndarray, rows: int) -> tuple[Tree, int]:
    """A tree whose leaves hold about LEAF_ROWS of `rows` vectors, and their number."""
    rng, leaves = np.random.default_rng(5), 0

    def split(x: np.ndarray) -> Tree:
        nonlocal leaves
        if len(x) > BRANCHES * LEAF_SAMPLE and len(x) / len(sample) * rows > LEAF_ROWS:
            centres, nearest = cluster(x, BRANCHES, rng)
            parts = [x[nearest == k] for k in range(BRANCHES)]
            if max(map(len, parts)) < len(x):
                return Tree(centres=centres, children=[split(p) for p in parts])
        leaves += 1
        return Tree(leaf=leaves - 1)

    return split(sample), leaves


def assign(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf of each vector, by the nearest centre at every node."""
    result = np.empty(len(x), np.int32)
    waiting = [(tree, np.arange(len(x)))]
    while waiting:
        node, rows = waiting.pop()
        if node.centres is None:
            result[rows] = node.leaf
        elif len(rows):
            nearest = (x[rows] @ node.centres.T).argmax(1)
            waiting += [(child, rows[nearest == k]) for k, child in enumerate(node.children)]
    return result


def best_bins(tree: Tree, query: np.ndarray, visits: int, held: dict[int, int] | None = None, least: int = 0) -> list[int]:
    """The first `visits` leaves of a best-bin-first search, and as many more as
    it takes to meet `least` rows, where `held` has the rows of each leaf."""
    found: list[int] = []
    met = 0
    queue: list[tuple[float, int, Tree]] = [(-1.0, 0, tree)]
    pushed = 1
    while queue and (len(found) < visits or met < least):
        _, _, node = heapq.heappop(queue)
        if node.centres is None:
            found.append(node.leaf)
            met += held.get(node.leaf, 0) if held else 0
            continue
        for near, child in zip((node.centres @ query).tolist(), node.children):
            heapq.heappush(queue, (-near, pushed, child))
            pushed += 1
    return found


def nearest_rows(queries: np.ndarray, query_ids: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k rows of x nearest to each query, itself left out; ties to smaller ids."""
    parts = []
    rough = queries @ x.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    take = min(k, len(ids))
    edge = np.partition(rough, len(ids) - take, axis=1)[:, len(ids) - take] if take else np.zeros(len(queries))
    for q in range(len(queries)):
        rows = np.flatnonzero((rough[q] >= edge[q] - 1e-9) & np.isfinite(rough[q]))
        exact = (x[rows] * queries[q]).sum(1)
        order = np.lexsort((ids[rows], -exact))[:k]
        parts.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[rows[order]], "score": exact[order]}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def compare_with_all(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """True nearest rows of a bounded set of queries, by comparing with every row."""
    x, ids = directions(stacked(queries["vector"])), queries["vec_id"].to_numpy()

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield nearest_rows(x, ids, directions(stacked(batch["vector"])), batch["vec_id"].to_numpy(), k)

    return _top(rows.mapInPandas(nearest, "query_id bigint, vec_id bigint, score double"), k)


def calibrated_visits(tree: Tree, leaves: int, indexed: DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that this share of the true neighbours is met."""
    queries = indexed.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(CALIBRATION_QUERIES).select("vec_id", "vector").toPandas()
    truth = compare_with_all(indexed, queries.drop_duplicates("vec_id"), k).select("query_id", "vec_id").toPandas()
    if not len(truth):
        return leaves
    places = {r.vec_id: r.leaf for r in indexed.join(F.broadcast(indexed.sparkSession.createDataFrame(
        truth[["vec_id"]].drop_duplicates())), "vec_id").select("vec_id", "leaf").collect()}
    x = dict(zip(queries["vec_id"], directions(stacked(queries["vector"]))))
    order = {q: {leaf: n for n, leaf in enumerate(best_bins(tree, x[q], leaves))} for q in truth["query_id"].unique()}
    needed = sorted(order[q][places[v]] + 1 for q, v in zip(truth["query_id"], truth["vec_id"]))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """The k vectors of largest cosine for every row where `is_query` holds.

    Candidates are all rows but those of the query's own id.  Returns query_id,
    rank from 1, vec_id and score, ties to the smaller vec_id; fewer than k
    where there are fewer candidates.

    The tree learns from SAMPLE_ROWS vectors and indexes every one.  Vectors
    that are null or zero, hold a null or non-finite component, have no id, or
    differ in size from most others take no part.  Repeated rows count once.
    An empty table gives an empty result; other columns are ignored."""
    usable = vectors.where(comparable(vector) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = materialize(usable.distinct(), "search-vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size, total = (sizes[0]["size"], sizes[0]["count"]) if sizes else (1, 0)
    rows = rows.where(F.size("vector") == size)
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1e6 * min(1.0, 1.1 * SAMPLE_ROWS / max(total, 1)))
    sample = rows.where(share).limit(SAMPLE_ROWS).select("vec_id", "vector").toPandas().sort_values("vec_id")
    tree, leaves = grow(directions(stacked(sample["vector"])), total) if len(sample) else (Tree(leaf=0), 1)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=assign(tree, directions(stacked(batch["vector"]))))

    indexed = materialize(rows.mapInPandas(index, "vec_id bigint, vector array<double>, asks boolean, leaf int"), "vector-index")
    visits = calibrated_visits(tree, leaves, indexed, k, recall)
    held = {r["leaf"]: r["count"] for r in indexed.groupBy("leaf").count().collect()}

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaves=[best_bins(tree, q, visits, held, k + own)
                                           for q, own in zip(directions(stacked(batch["vector"])), batch["own"])])

    # Rows of the query's own id are no candidates, so it must meet k besides them.
    own = indexed.groupBy("vec_id").agg(F.count("*").alias("own"))
    asking = (indexed.where("asks").select("vec_id", "vector").join(own, "vec_id")
              .mapInPandas(walk, "vec_id bigint, vector array<double>, own bigint, leaves array<int>")
              .select("vec_id", "vector", F.explode("leaves").alias("leaf")))
    asking = materialize(asking, "search-visits")
    # Every leaf's rows and queries are dealt to tiles; each tile of queries meets each tile of rows.
    tiles = lambda df, most, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    counts = tiles(indexed, TILE_ROWS, "row_tiles").join(tiles(asking, TILE_QUERIES, "query_tiles"), "leaf")
    counts = F.broadcast(counts)  # one row per leaf, and the sample bounds the leaves
    spot = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    sides = (
        indexed.join(counts, "leaf").select("leaf", spot("row_tiles").alias("row_tile"), every("query_tiles").alias("query_tile"), "vec_id", "vector", F.lit(False).alias("asks"))
        .unionByName(asking.join(counts, "leaf").select("leaf", every("row_tiles").alias("row_tile"), spot("query_tiles").alias("query_tile"), "vec_id", "vector", F.lit(True).alias("asks")))
    )

    def meet(tile: pd.DataFrame) -> pd.DataFrame:
        asks = tile["asks"].to_numpy()
        if asks.all() or not asks.any():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, ids = directions(stacked(tile["vector"])), tile["vec_id"].to_numpy()
        return nearest_rows(x[asks], ids[asks], x[~asks], ids[~asks], k)

    found = sides.groupBy("leaf", "row_tile", "query_tile").applyInPandas(meet, "query_id bigint, vec_id bigint, score double")
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
