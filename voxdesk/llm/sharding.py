"""Shards of near-equal bytes by k-d tree partitioning.

Documents are points in a space of metadata: how long the text is, how much
of it lies outside ASCII, and how many lines it has.  A node of the tree that
is to become k shards is cut across its widest dimension where the bytes
reach the share of its left half.  The cut is an exact weighted quantile,
found by histograms that narrow down on it; only a few thousand sums per node
reach the driver, whatever the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxdesk.llm.storage import materialize, number_within

COORDINATE_BITS = 20
TEXT_BITS = 42
BIN_BITS = 12
DIMENSIONS = ("_length", "_foreign", "_lines")
# A cut may miss the even share by this part of a shard.
SLACK = 0.002
# Copies of one text stay together unless they weigh more than this part of a shard.
LARGEST_GROUP = 0.04


@dataclass
class Node:
    """A box that becomes the shards first, first + 1, ... (`shards` of them)."""

    first: int
    shards: int
    dimension: str = ""
    cut: int = 0
    copy_cut: int = 0
    halves: tuple["Node", "Node"] | None = None

    def place(self) -> Column:
        """The first shard of the open node or leaf that a document falls into."""
        if self.halves is None:
            return F.lit(self.first)
        key = F.col(self.dimension)
        left = (key < self.cut) | ((key == self.cut) & (F.col("_copy") < self.copy_cut))
        return F.when(left, self.halves[0].place()).otherwise(self.halves[1].place())


@dataclass
class Search:
    """Where the cut of one node lies: in [low, low + 2**bits) of its key."""

    node: Node
    goal: float
    slack: float
    column: str
    low: int = 0
    bits: int = COORDINATE_BITS + TEXT_BITS
    before: int = 0
    done: bool = False

    def settle(self, value: int) -> None:
        self.done = True
        if self.column == "_copy":
            self.node.copy_cut = value
        else:
            self.node.cut = value

    def narrow(self, bins: list[tuple[int, int, int]]) -> None:
        """Take the sums (bin, bytes, rows) and close in on the bin that holds the goal."""
        step = max(0, self.bits - BIN_BITS)
        for index, weight, rows in sorted(bins):
            if self.before + weight < self.goal:
                self.before += weight
                continue
            start = self.low + (index << step)
            one_text = not step and self.column != "_copy"
            if weight <= (self.slack * LARGEST_GROUP / SLACK if one_text else self.slack) or rows == 1:
                nearer_after = self.before + weight - self.goal < self.goal - self.before
                self.settle(start + (1 << step) if nearer_after else start)
            elif step:
                self.low, self.bits = start, step
            elif self.column != "_copy":
                # One text with copies heavier than the slack: divide the copies by their ids.
                self.node.cut = start
                self.column, self.low, self.bits = "_copy", 0, COORDINATE_BITS + TEXT_BITS
            else:
                self.settle(start)
            return
        self.settle(self.low + (1 << self.bits))


def _coordinate(share: Column) -> Column:
    top = (1 << COORDINATE_BITS) - 1
    return F.least(F.greatest(share, F.lit(0.0)) * top, F.lit(float(top))).cast("long")


def metadata_points(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, size in bytes, crc32 of the text, and its keys.

    A key holds the coordinate in its upper bits and a hash of the text below,
    so equal texts have equal keys and different texts can be told apart."""
    body = F.coalesce(F.col(text), F.lit(""))
    size = F.octet_length(body).cast("long")
    lines = F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit("")))
    text_hash = F.shiftrightunsigned(F.xxhash64(body), 64 - TEXT_BITS)
    key = lambda share: F.shiftleft(_coordinate(share), TEXT_BITS) + text_hash
    return docs.select(
        F.col(doc_id).alias("doc_id"),
        (size + 8).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        key(F.log2(size + 1.0) / 32).alias("_length"),
        key((size - F.length(body)) / F.greatest(size, F.lit(1))).alias("_foreign"),
        key(F.log2(lines + 1.0) / 32).alias("_lines"),
        F.shiftrightunsigned(F.xxhash64(F.col(doc_id)), 2).alias("_copy"),
    )


def grow_tree(points: DataFrame, shards: int) -> Node:
    """Cut the box of all points until there are `shards` leaves of near-equal bytes."""
    root = Node(0, shards)
    widths: dict[str, float] = {}
    open_nodes = [root] if shards > 1 else []
    while open_nodes:
        by_first = {n.first: n for n in open_nodes}
        placed = points.withColumn("_node", root.place()).where(F.col("_node").isin(list(by_first)))
        sums = [F.sum("size").alias("bytes")]
        for d in DIMENSIONS:
            coordinate = F.shiftright(F.col(d), TEXT_BITS)
            sums.append((F.max(coordinate) - F.min(coordinate)).alias(d))
        boxes = {r["_node"]: r for r in placed.groupBy("_node").agg(*sums).collect()}
        searches = []
        for first, node in by_first.items():
            box = boxes.get(first)
            total = box["bytes"] if box else 0
            for d in DIMENSIONS:
                widths.setdefault(d, max(1, box[d]) if box else 1)
            node.dimension = max(DIMENSIONS, key=lambda d: box[d] / widths[d] if box else 0)
            left = node.shards // 2
            searches.append(Search(node, total * left / node.shards, SLACK * total / node.shards, node.dimension))
        while active := [s for s in searches if not s.done]:
            bins: dict[int, list] = {s.node.first: [] for s in active}
            index = F.lit(None).cast("long")
            for s in active:
                here = F.col("_node") == s.node.first
                if s.column == "_copy":
                    here &= F.col(s.node.dimension) == s.node.cut
                offset = F.col(s.column) - s.low
                here &= (offset >= 0) & (offset < (1 << s.bits))
                index = F.when(here, F.shiftright(offset, max(0, s.bits - BIN_BITS))).otherwise(index)
            found = (placed.withColumn("_bin", index).where("_bin IS NOT NULL")
                     .groupBy("_node", "_bin").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")))
            for r in found.collect():
                bins[r["_node"]].append((r["_bin"], r["bytes"], r["rows"]))
            for s in active:
                s.narrow(bins[s.node.first])
        for node in open_nodes:
            left = node.shards // 2
            node.halves = (Node(node.first, left), Node(node.first + left, node.shards - left))
        open_nodes = [h for n in open_nodes for h in n.halves if h.shards > 1]
    return root


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every document to a shard of near-equal bytes.

    Give the number of `shards`, or `target_bytes` to take as many as keep a
    shard near that size.  Returns doc_id, size (UTF-8 bytes of the text plus
    8 for the id), text_crc32, shard, and slot: the document's place in its
    shard, from 0 without gaps.

    A null text counts as empty.  Copies of a text share a shard unless they
    weigh more than LARGEST_GROUP of one; then their ids may divide them.  Rows
    that repeat an id are placed each on its own.  An empty table gives an
    empty result; other columns are ignored."""
    points = materialize(metadata_points(docs, doc_id, text), "shard-points")
    total = points.agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    if shards is None:
        if not target_bytes or target_bytes < 1:
            raise ValueError("give the number of shards or a positive target_bytes")
        shards = max(1, -(-total["bytes"] // target_bytes))
    tree = grow_tree(points, shards)
    placed = points.select("doc_id", "size", "text_crc32", tree.place().cast("int").alias("shard"))
    return number_within(placed, "shard", ["doc_id", "size", "text_crc32"], "slot", total["rows"])


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, doc_id: str = "doc_id") -> None:
    """Write `docs` (unique ids) to one folder per shard under `path`."""
    where = assigned.select(F.col("doc_id").alias("_id"), F.col("shard"))
    docs.drop("shard").join(where, F.col(doc_id) == F.col("_id")).drop("_id").write.partitionBy("shard").parquet(path)
