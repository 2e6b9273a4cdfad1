"""How text filters overlap: what each one removes, in every order of running.

Each document passes or fails each of k filters, so the documents of a part of
the corpus fill a tensor of counts with k axes of length two.  Every question
about an order of filters selects "pass", "fail" or "all" along each axis and
sums what is left, which is a contraction of that tensor.
"""

from __future__ import annotations

from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxdesk.functions.binding import bind
from voxdesk.llm.storage import materialize

SPACES = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKUP = r"[#$%&*|]"
MEASURES = ["documents", "good", "toxic"]


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails the filters on length, repeated words, capitals and markup."""
    words = bind(F.filter(F.split(text, SPACES), lambda w: w != ""),
                 lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    few = lambda w: F.array(w["all"] < LEAST_WORDS, 100 * w["distinct"] < LEAST_DISTINCT_PERCENT * w["all"])
    first = bind(words, few)
    return [first[0], first[1], 100 * capitals > MOST_CAPITALS_PERCENT * F.length(text), F.rlike(text, F.lit(MARKUP))]


def failing_documents(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """part, fails and the marks good and toxic of every document.

    `fails` has one boolean a filter: under 100 words; under 80 % distinct words;
    over 10 % capital letters; a character of markup; and the same text as a
    document with a smaller id.  A null text counts as empty, a null part as the
    empty string.  A document without an id repeats none and is repeated by
    none.  `labels` marks documents by quality and toxic; of repeated labels any
    that says 1 counts."""
    content = F.coalesce(F.col(text), F.lit(""))
    # The text goes no further than this step; a digest stands for it.
    rows = materialize(docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(content, 256)).alias("digest"), F.array(*text_failures(content)).alias("fails")), "filter-failures")
    # Joined on digest and id, so the copies of one text spread over all tasks.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("original", F.lit(True))
    marks = labels.groupBy(F.col(doc_id).alias("id")).agg(
        *(F.coalesce(F.bool_or(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    marked = rows.join(first, ["digest", "id"], "left").join(marks, "id", "left")
    copy = F.col("id").isNotNull() & F.col("original").isNull()
    return marked.select("part", F.concat("fails", F.array(copy)).alias("fails"),
                         *(F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")))


def contractions(counts: np.ndarray, names: str) -> pd.DataFrame:
    """Every order and step of the filters `names`, from counts by measure and
    axis.  Along each axis, 0 means pass and 1 fail."""
    k = len(names)
    orders = np.array(list(permutations(range(k))))
    order, step = np.divmod(np.arange(len(orders) * k), k)
    when = np.argsort(orders)[order]  # the step at which each filter runs
    this, earlier, every = when == step[:, None], when < step[:, None], np.ones((len(order), k), bool)

    axes = ascii_lowercase[:k]
    formula = f"z{axes},{','.join('y' + a for a in axes)}->zy"

    def select(passes: np.ndarray, fails: np.ndarray) -> np.ndarray:
        ways = np.stack([~fails, ~passes], -1).astype(np.int64)
        return np.einsum(formula, counts, *np.moveaxis(ways, 1, 0), optimize=True)

    removed = select(earlier, this)
    runs = orders[order, step]
    over_orders = np.zeros(k, np.int64)
    np.add.at(over_orders, runs, removed[0])
    return pd.DataFrame({
        "filter_order": ["".join(names[i] for i in orders[o]) for o in order], "step": step + 1,
        "kept": select(earlier | this, ~every)[0], "removed": removed[0],
        "redundant": select(~every, this)[0] - removed[0], "unique_fails": select(~this, this)[0],
        "good_lost": removed[1], "toxic_lost": removed[2], "shapley": over_orders[runs]})


def audit_filters(failing: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters `names` and step of that order.

    kept: documents left after this step; removed: those it removes; redundant:
    those that fail its filter but were removed earlier; unique_fails: those
    that fail no other filter; good_lost and toxic_lost: the removed ones with
    these marks; shapley: what its filter removes, summed over all orders.

    `failing` is a table as `failing_documents` returns, with one boolean a
    filter.  Steps that remove nothing have their row too; an empty table gives
    an empty result."""
    k = len(names)
    cell = sum((F.col("fails")[i].cast("int") * (1 << (k - 1 - i)) for i in range(k)), F.lit(0))
    cells = failing.groupBy("part", cell.alias("cell")).agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))

    def audit(found: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(MEASURES), 1 << k), np.int64)
        counts[:, found["cell"]] = found[MEASURES].to_numpy().T
        table = contractions(counts.reshape(-1, *(2,) * k), names)
        table.insert(0, "part", found["part"].iloc[0])
        return table

    longs = ", ".join(f"{c} bigint" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return cells.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {longs}")
