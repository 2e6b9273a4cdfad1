"""Near-duplicate vectors by tiled comparison in PCA order.

Vectors are turned so that their first coordinates hold most of their length.
Similar vectors then lie close in those coordinates, so vectors meet only with
those of their own and the next cells of a coarse grid over the first two.
Where tiles of vectors meet, products are summed up over the leading
coordinates first; what the rest can still add is at most the product of the
lengths left over, and a pair is dropped once that cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxdesk.llm.graphs import connected_components, pair_tiles, smallest_reachable
from voxdesk.llm.storage import materialize
from voxdesk.llm.vectors import comparable, directions, stacked

TILE_ROWS = 2_048
LEADING = (8, 16, 32)
MARGIN = 1e-9


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of all vectors of this size, the one along which they are longest
    first.  Tasks send sums of products, size * size numbers altogether."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                x = directions(stacked(batch["vector"]))
                total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(size * size), "value": total.ravel()})

    sums = (vectors.where(F.size("vector") == size).select("vector")
            .mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(size * size)
    total[sums["cell"]] = sums["value"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def similar_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of rows of x and y, all of length one, whose product may
    reach the threshold.  Leading coordinates come first."""
    size = x.shape[1]
    stops = [s for s in LEADING if s < size] + [size]
    left = lambda v, stop: np.sqrt((v[:, stop:] ** 2).sum(1))
    found = []
    for at in range(0, len(x), 512):
        block = x[at : at + 512]
        done = stops[0]
        sums = block[:, :done] @ y[:, :done].T
        i, j = np.nonzero(sums + np.outer(left(block, done), left(y, done)) >= threshold - MARGIN)
        sums = sums[i, j]
        for stop in stops[1:]:
            for part in np.array_split(np.arange(len(i)), max(1, len(i) // 200_000)):
                sums[part] += np.einsum("ij,ij->i", block[i[part], done:stop], y[j[part], done:stop])
            going = sums + left(block, stop)[i] * left(y, stop)[j] >= threshold - MARGIN
            i, j, sums, done = i[going], j[going], sums[going], stop
        found.append((i + at, j))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def link_vectors(vectors: DataFrame, threshold: float = 0.98, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine reaches the threshold (above 0).

    Returns one row per input row: vec_id, n_links (other rows linked with it
    directly), component_id (the smallest vec_id reachable by links) and kept
    (whether that is its own).

    A vector that is null, zero or holds a null or non-finite component, or
    that has no label, is linked with nothing; nor are vectors of different
    sizes.  Equal vectors are compared once and counted each; so are rows that
    repeat an id.  An empty table gives an empty result; other columns are
    ignored."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = comparable("vector") & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = materialize(rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
                           .withColumn("node", F.xxhash64("label", "vector")), "distinct-vectors")
    sizes = distinct.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size = sizes[0]["size"] if sizes else 1
    axes = principal_axes(distinct, size)
    turned = lambda x: directions(x) @ axes if x.shape[1] == size else directions(x)
    # Vectors this similar differ by no more than this in any coordinate.
    width = float(np.sqrt(2 - 2 * threshold) + 1e-6)

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                x = np.floor(turned(stacked(same["vector"]))[:, :2] / width).astype(int)
                yield same.assign(cell_1=x[:, 0], cell_2=x[:, -1])

    schema = "node bigint, copies bigint, label string, vector array<double>"
    placed = (distinct.select("node", "copies", F.col("label").cast("string").alias("label"), F.col("vector").cast("array<double>").alias("vector"))
              .mapInPandas(cells, f"{schema}, cell_1 int, cell_2 int"))
    # A window is a cell and the next one in both directions; a pair counts in the window of its lower cells.
    either = lambda c: F.explode(F.array(F.col(c) - 1, F.col(c)))
    windows = (placed.withColumn("low_1", either("cell_1")).withColumn("low_2", either("cell_2"))
               .withColumn("window", F.concat_ws(":", F.size("vector"), "low_1", "low_2", "label")))

    def compare(met: pd.DataFrame) -> pd.DataFrame:
        met = met.sort_values("node", ignore_index=True)
        a = np.flatnonzero(met["tile"] == met["tile_a"])
        b = np.flatnonzero(met["tile"] == met["tile_b"])
        original = directions(stacked(met["vector"]))
        x = original @ axes if original.shape[1] == size else original
        i, j = similar_pairs(x[a], x[b], threshold)
        i, j = a[i], b[j]
        here = (i < j) if met["tile_a"][0] == met["tile_b"][0] else np.ones(len(i), bool)
        for cell, low in (("cell_1", "low_1"), ("cell_2", "low_2")):
            c = met[cell].to_numpy()
            here &= np.minimum(c[i], c[j]) == met[low][0]
        i, j = i[here], j[here]
        exact = np.concatenate([np.einsum("ij,ij->i", original[i[p]], original[j[p]]) >= threshold
                                for p in np.array_split(np.arange(len(i)), max(1, len(i) // 200_000))])
        i, j = i[exact], j[exact]
        copies, nodes = met["copies"].to_numpy(), met["node"].to_numpy()
        links = np.bincount(i, copies[j], len(met)) + np.bincount(j, copies[i], len(met))
        root = smallest_reachable(len(met), i, j)
        some = links > 0
        return pd.DataFrame({"node": nodes[some], "links": links[some].astype(np.int64), "root": nodes[root[some]]})

    met = pair_tiles(windows, "window", "node", TILE_ROWS).groupBy("window", "tile_a", "tile_b")
    found = materialize(met.applyInPandas(compare, "node bigint, links bigint, root bigint"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    whole = distinct.select("label", "vector", "node", "copies", "first_id").join(parts, "node", "left").withColumn("root", F.coalesce("root", "node"))
    whole = materialize(whole.join(links, "node", "left"), "vector-parts")
    smallest = whole.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = whole.join(smallest, "root").select(
        "node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    own = rows.select("vec_id", F.when(usable, F.xxhash64("label", "vector")).alias("node"))
    placed = own.join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return placed.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
