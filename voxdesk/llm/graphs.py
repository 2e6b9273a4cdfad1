"""Connected components, and pairs of tiles for comparing rows within groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxdesk.llm.storage import materialize

# A side of up to this many bytes is sent to all executors; a larger one is shuffled.
BROADCAST_BYTES = 32 << 20


def small(df: DataFrame, rows: int, row_bytes: int) -> DataFrame:
    """`df` with a broadcast hint if its `rows` rows fit the bound."""
    return F.broadcast(df) if rows * row_bytes <= BROADCAST_BYTES else df


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node reachable, for every node of `links` (a, b).

    Alternates large-star and small-star steps (Kiveris et al., 2014), which
    hang neighbours onto ever smaller nodes until only stars are left; every
    step keeps at most as many links as there were.  The links are written
    after each round, so that a lost executor costs one round; call this within
    `temporary_tables` and write its result there, or the links stay."""
    directed = lambda d: d.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(directed(links), "links", keep=False)
    state = lambda d: tuple(d.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = directed(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        star = large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(directed(star.select("e.*")), "links", keep=False)
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()


def pair_tiles(rows: DataFrame, key: str, order: str, tile_rows: int) -> DataFrame:
    """Deal the rows of each `key` to tiles so that any two of them meet in one.

    Adds tile_a <= tile_b, the tiles that meet, and tile, the row's own.  A key
    with up to `tile_rows` rows is one tile; a larger one is cut by the hash of
    `order` into n tiles, and each row goes to the n meetings of its tile.  The
    meetings of one key spread over all tasks; none holds more than two tiles
    at a time."""
    sizes = rows.groupBy(key).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("_tiles"))
    tile = F.pmod(F.xxhash64(order), F.col("_tiles")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("_tiles") - 1), lambda o: F.struct(
        F.least("tile", o).alias("tile_a"), F.greatest("tile", o).alias("tile_b")))
    return (rows.join(sizes, key).withColumn("tile", tile)
            .withColumn("_meeting", F.explode(meetings)).select(*rows.columns, "tile", "_meeting.*")
            .repartition(key, "tile_a", "tile_b"))


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n rows the first row it is linked with, directly or not."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
