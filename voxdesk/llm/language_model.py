"""Text likelihood under a hidden Markov model learned from the corpus.

Latent states emit word classes: each frequent word is a class of its own,
and the other words fall into classes by their ending.  Within its class a
word has its smoothed share of the corpus, so the model needs counts of all
words but keeps a bounded table of parameters:

    P(words) = P(classes under the model) * product of P(word) / P(its class)

Texts are written once as sequences of classes.  Baum-Welch runs over all of
the training part until its likelihood hardly rises: every pass sums the
expected counts of all partitions and re-estimates the parameters from the sums.
Scoring runs the scaled forward recursion over each whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxdesk.llm.chains import forward_backward
from voxdesk.llm.storage import materialize
from voxdesk.llm.words import Words, ending_keys, portions, split_words

STATES = 12
FREQUENT_WORDS = 511
ENDINGS = 1536
# Passes over the corpus end when one raises the log likelihood of a word by less.
LEAST_RISE = 0.01
# At most this many words' counts go to every task with its code (16 bytes
# each); the counts of all others are joined.
SHIPPED_WORDS = 200_000
# The states start from one text, or so many words of a longer one, for each
# class that marks texts out.  Rare languages thus have texts among them.
SEED_WORDS, SEED_PASSES = 2_000, 8
END = np.iinfo(np.int64).min  # the key of the end of a text
ROWS_HELD = 1_000_000
TEXTS_DESCRIBED = 500
# Longer portions for scoring, which holds little and steps from word to word.
SCORED_BYTES = 16 << 20


@dataclass
class Classes:
    """Class 0 is the end of a text; then the frequent words; then endings."""

    frequent: np.ndarray  # sorted keys
    log_share: np.ndarray  # log10 of each class's share of the corpus

    @property
    def size(self) -> int:
        return 1 + FREQUENT_WORDS + ENDINGS

    def of(self, words: Words) -> np.ndarray:
        classes = (1 + FREQUENT_WORDS + ending_class(words)).astype(np.int32)
        if len(self.frequent):
            keys = words.keys.view(np.int64)
            place = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1)
            return np.where(self.frequent[place] == keys, place + 1, classes).astype(np.int32)
        return classes


@dataclass
class Model:
    start: np.ndarray  # states at the start of a text
    move: np.ndarray  # state by next state
    emit: np.ndarray  # class by state

    def flat(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.start, self.move, self.emit)])

    def like(self, flat: np.ndarray) -> "Model":
        """A model of the same shape with other numbers."""
        ends = np.cumsum([self.start.size, self.move.size])
        return Model(*(x.reshape(own.shape) for x, own in zip(np.split(flat, ends), (self.start, self.move, self.emit))))


def ending_class(words: Words) -> np.ndarray:
    return (ending_keys(words, 3) % np.uint64(ENDINGS)).astype(np.int64)


def class_sequence(words: Words, classes: Classes) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all words with the end after each text, and the texts' bounds."""
    bounds = words.bounds + np.arange(len(words.bounds))
    sequence = np.zeros(bounds[-1], np.int32)
    inside = np.ones(bounds[-1], bool)
    inside[bounds[1:] - 1] = False
    sequence[inside] = classes.of(words)
    return sequence, bounds


def count_words(texts: DataFrame) -> DataFrame:
    """key, ending (class of the word's ending) and n for every word of `texts`."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        ends = 0

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            keys, endings, n = (np.concatenate(c) for c in zip(*held))
            unique, first, place = np.unique(keys, return_index=True, return_inverse=True)
            return unique, endings[first], np.bincount(place, n, len(unique)).astype(np.int64)

        def rows(keys, endings, n) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(endings), pa.array(n)], names=["key", "ending", "n"])

        for batch in portions(batches):
            words = split_words(batch.column(0))
            ends += len(batch)
            if len(words.keys):
                keys, first, n = np.unique(words.keys.view(np.int64), return_index=True, return_counts=True)
                held.append((keys, ending_class(words)[first], n))
                if sum(len(h[0]) for h in held) > ROWS_HELD:
                    held[:] = [merged()]
                    if len(held[0][0]) > ROWS_HELD // 2:
                        yield rows(*held.pop())
        if held:
            yield rows(*merged())
        if ends:
            yield rows(np.array([END]), np.array([-1]), np.array([ends]))

    partial = texts.mapInArrow(counts, "key bigint, ending bigint, n bigint")
    return partial.groupBy("key").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int):
    """At most `most` of the most frequent words, as pandas, by falling count.

    Counts are grouped by size first, an eighth of a doubling at a time, and
    only the groups that fit in full are fetched: no task sends more."""
    size = F.floor(8 * F.log2(F.col("n").cast("double")))
    least, taken = None, 0
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), key=lambda r: -r["size"]):
        taken += r["count"]
        if taken > most:
            break
        least = r["size"]
    found = counts.where(F.lit(False) if least is None else size >= least).toPandas()
    return found.sort_values(["n", "key"], ascending=[False, True], ignore_index=True)


def expected_counts(model: Model, sequence: np.ndarray, bounds: np.ndarray) -> tuple[Model, float]:
    """Baum-Welch expectations summed over all texts, and their log likelihood."""
    total, fit = Model(*(np.zeros_like(x, np.float64) for x in (model.start, model.move, model.emit))), 0.0
    start, move, emit = (x.astype(np.float32) for x in (model.start, model.move, model.emit))
    for block in forward_backward(bounds, start, move, lambda places: emit[sequence[places]]):
        total.start += block.opening.sum(0)
        total.move += block.pairs
        fit += block.fit
        classes = sequence[block.places]
        for k in range(len(start)):
            total.emit[:, k] += np.bincount(classes, block.posterior[:, k], len(emit))
    return total, fit


def reestimate(counts: Model) -> Model:
    """Parameters from summed counts, each smoothed so that none is zero."""
    share = lambda x, axis, add: (x + add) / (x + add).sum(axis, keepdims=True)
    overall = counts.emit.sum(1, keepdims=True) + 0.1
    emit = counts.emit + overall / overall.sum()
    return Model(share(counts.start, 0, 0.1), share(counts.move, 1, 0.1), emit / emit.sum(0))


def starting_model(sequence: np.ndarray, bounds: np.ndarray, classes: int) -> Model:
    """States seeded by texts that differ in their classes, then refined."""
    rng = np.random.default_rng(7)
    texts = len(bounds) - 1
    shares = np.ones((texts, classes)) / classes
    for i in range(texts):
        shares[i] += np.bincount(sequence[bounds[i] : bounds[i + 1]], minlength=classes)
    shares /= shares.sum(1, keepdims=True)
    roots = np.sqrt(shares)
    chosen = [0] if texts else []
    while texts and len(chosen) < STATES:
        far = np.min(2 - 2 * roots @ roots[chosen].T, axis=1).clip(0)
        chosen.append(int(rng.choice(texts, p=far / far.sum())) if far.sum() > 1e-9 else int(rng.integers(texts)))
    overall = shares.mean(0) if texts else np.full(classes, 1 / classes)
    seeds = shares[chosen] if texts else np.tile(overall, (STATES, 1))
    emit = (0.5 * seeds + 0.5 * overall + rng.random((STATES, classes)) * 1e-4 / classes).T
    flat = np.full(STATES, 1 / STATES)
    model = Model(flat, np.eye(STATES) * 0.9 + 0.1 / STATES, emit / emit.sum(0))
    for _ in range(SEED_PASSES if texts else 0):
        model = reestimate(expected_counts(model, sequence, bounds)[0])
    return model


def class_sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The classes of texts stored as 16-bit numbers, and the texts' bounds."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1] // 2
    return np.frombuffer(data, np.uint16)[bounds[0] : bounds[-1]].astype(np.int32), (bounds - bounds[0]).astype(np.int64)


def baum_welch_pass(sequences: DataFrame, model: Model) -> tuple[Model, float]:
    """One pass over all training texts: counts per partition, summed by Spark.
    Returns the new model, and the log likelihood of all texts under the old."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(model.flat().size + 1)
        for batch in portions(batches):
            found, fit = expected_counts(model, *class_sequences(batch.column(0)))
            total += np.append(found.flat(), fit)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])

    total = np.zeros(model.flat().size + 1)
    for r in sequences.mapInArrow(counts, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n")).toLocalIterator():
        total[r["cell"]] = r["n"]
    return reestimate(model.like(total[:-1])), total[-1]


def train(coded: DataFrame, classes: int, words: int) -> Model:
    """The model of the training rows of `coded`, after as many passes over all
    of them as raise their likelihood."""
    training = coded.where("NOT held_out")
    choice = F.struct(F.col("n_tokens") > SEED_WORDS, F.xxhash64("classes"), "classes")
    seeds = training.where("n_tokens > 1").groupBy("marked_by").agg(F.min_by(F.substring("classes", 1, 2 * SEED_WORDS), choice).alias("classes"))
    seeds = [np.frombuffer(r["classes"], np.uint16) for r in seeds.orderBy("marked_by").collect()]  # at most one a class
    sequence = np.concatenate([np.zeros(0, np.int32), *seeds]).astype(np.int32)
    model = starting_model(sequence, np.cumsum([0, *map(len, seeds)]), classes)
    before = -np.inf
    while words:
        model, fit = baum_welch_pass(training.select("classes"), model)
        if fit - before < LEAST_RISE * words:
            break
        before = fit
    return model


def forward_scores(model: Model, sequence: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 likelihood of each whole sequence by the scaled forward recursion."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    begin, ordered = bounds[:-1][order], lengths[order]
    score = np.zeros(len(order))
    state = np.tile(model.start, (len(order), 1))
    for t in range(int(ordered[0]) if len(ordered) else 0):
        m = int(np.searchsorted(-ordered, -t, "left"))
        state = (state[:m] if t == 0 else state[:m] @ model.move) * model.emit[sequence[begin[:m] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        score[:m] += np.log10(scale)
    result = np.empty(len(order))
    result[order] = score
    return result


def score_texts(docs: DataFrame, held_out: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text under the model learned from rows not `held_out`.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score.  Tokens are words and one end per text; base_score is the log10
    likelihood by smoothed word counts alone, score that of the model.

    A null or empty text is its end alone.  Repeated rows are counted and
    scored each on its own, so are rows without an id.  Without training rows
    every word is unknown and all words are equally likely.  An empty table
    gives an empty result; other columns are ignored."""
    spark = docs.sparkSession
    rows = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"), F.col(held_out).alias("held_out"))
    training = rows.where("NOT held_out").select("text")
    counts = materialize(count_words(training), "word-counts")

    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    train_tokens = sum(r["n"] for r in by_ending)
    room = train_tokens + sum(r["words"] for r in by_ending) + 1
    shipped = most_frequent(counts.where(F.col("key") != int(END)), SHIPPED_WORDS)
    ends = sum(r["n"] for r in by_ending if r["ending"] < 0)

    top = shipped.head(FREQUENT_WORDS).sort_values("key")
    mass = np.ones(1 + FREQUENT_WORDS + ENDINGS)  # room for one unseen word in each class
    mass[0] = ends + 1
    mass[1 : 1 + len(top)] = top["n"] + 1
    for r in by_ending:
        if r["ending"] >= 0:
            mass[1 + FREQUENT_WORDS + r["ending"]] += r["n"] + r["words"]
    np.subtract.at(mass, 1 + FREQUENT_WORDS + top["ending"].to_numpy(), top["n"].to_numpy() + 1)
    classes = Classes(top["key"].to_numpy(), np.log10(mass / room))

    shipped = shipped.sort_values("key")
    tables = spark.sparkContext.broadcast((shipped["key"].to_numpy(), np.log10(shipped["n"].to_numpy() + 1.0), classes))
    end_score, log_room = float(np.log10(ends + 1)), float(np.log10(room))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs, classes = tables.value
        share = 10**classes.log_share
        row = TaskContext.get().partitionId() << 40
        for batch in portions(batches):
            words = split_words(batch.column(0))
            texts, owners, own = len(batch), words.owners, words.keys.view(np.int64)
            sequence, bounds = class_sequence(words, classes)
            marked_by = np.zeros(texts, np.int32)
            for first in range(0, texts, TEXTS_DESCRIBED):
                cut = bounds[first : first + TEXTS_DESCRIBED + 1]
                n = len(cut) - 1
                held = np.bincount(np.repeat(np.arange(n), np.diff(cut)) * classes.size + sequence[cut[0] : cut[-1]], minlength=n * classes.size)
                marked_by[first : first + n] = (held.reshape(n, -1) / np.diff(cut)[:, None] - share).argmax(1)
            if len(keys):
                place = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                known = keys[place] == own
                sums = np.bincount(owners[known], logs[place[known]], texts)
            else:
                known, sums = np.zeros(len(own), bool), np.zeros(texts)
            shares = np.add.reduceat(classes.log_share[sequence], bounds[:-1]) if texts else np.zeros(0)
            rest = np.flatnonzero(~known)
            lists = np.searchsorted(rest, words.bounds)
            coded = pa.Array.from_buffers(pa.binary(), texts, [None, pa.py_buffer((2 * bounds).astype(np.int32)), pa.py_buffer(sequence.astype(np.uint16))])
            yield pa.RecordBatch.from_arrays(
                [coded, pa.array(np.arange(row, row + texts)), batch.column(1), batch.column(2), pa.array(np.diff(bounds)),
                 pa.array(np.bincount(owners[known], minlength=texts)), pa.array(sums.astype(float)), pa.array(shares.astype(float)),
                 pa.array(marked_by), pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(own[rest]))],
                names=["classes", "row", "doc_id", "held_out", "n_tokens", "n_known", "sum", "shares", "marked_by", "rest"])
            row += texts

    id_type = docs.schema[doc_id].dataType.simpleString()
    coded = materialize(rows.mapInArrow(
        code, f"classes binary, row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, "
              "sum double, shares double, marked_by int, rest array<bigint>"), "coded-texts")
    model = train(coded, classes.size, train_tokens)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, SCORED_BYTES):
            scores = forward_scores(model, *class_sequences(batch.column(0)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores)], names=[*batch.schema.names[1:], "states"])

    known = ["row", "doc_id", "held_out", "n_tokens", "n_known", "sum", "shares"]
    scored = coded.select("classes", *known).mapInArrow(
        follow, f"row bigint, doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, sum double, shares double, states double")
    rare = (coded.select("row", F.explode("rest").alias("key")).join(counts.select("key", "n"), "key")
            .groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    base = F.col("sum") + zero("more") + (end_score if ends else 0.0) - F.col("n_tokens") * log_room
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + zero("more_known") + (1 if ends else 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("states") - F.col("shares")).alias("score"))
